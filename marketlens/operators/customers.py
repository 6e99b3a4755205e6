"""Customer and basket analytics: header checks, retention, products bought together, returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions.dates import strict_timestamp
from marketlens.functions.numbers import decimal_text, integer_text
from marketlens.operators.tables import broadcast_if_small, materialize

# Line totals before summing: 18 digits before the point, 10 after it.
LINE_TOTAL = "decimal(28,10)"
# Prices that differ by less are equal.
PRICE_TOLERANCE = 0.005


def reconcile_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """What each order's header declares next to what its lines add up to.

    One row per order id of either table; lines without a readable order id
    share the null one.  Copies of a line, equal in ``orderlineid``, count once.
    """
    found = (
        lines.dropDuplicates(["orderlineid"])
        .groupBy(integer_text("orderid", "long").alias("orderid"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(integer_text("numunits", "long")).alias("units_found"),
            F.round(F.sum(decimal_text("totalprice", LINE_TOTAL)), 2).cast("decimal(38,2)").alias("price_found"),
        )
    )
    declared = orders.select(
        "orderid",
        F.col("numorderlines").alias("lines_declared"),
        F.col("numunit").alias("units_declared"),
        F.col("totalprice").alias("price_declared"),
    )
    same_price = F.abs(F.col("price_declared") - F.col("price_found").cast("double")) < PRICE_TOLERANCE
    return (
        declared.join(found, "orderid", "full")
        .withColumn("lines_found", F.coalesce("n", F.lit(0)))
        .select(
            "orderid",
            "lines_declared",
            "lines_found",
            "units_declared",
            "units_found",
            "price_declared",
            "price_found",
            F.coalesce(
                (F.col("lines_declared") == F.col("lines_found"))
                & (F.col("units_declared") == F.col("units_found"))
                & same_price,
                F.lit(False),
            ).alias("consistent"),
        )
    )


def retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each later one.

    Orders shrink to the distinct months of each customer before the shuffle;
    everything after it is one row per customer and month at most.
    """
    month = F.trunc("orderdate", "month")
    customers = orders.where(F.col("orderdate").isNotNull()).groupBy("customerid").agg(F.collect_set(month).alias("months"))
    active = customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    # Everybody is active in the month of their first order, so that is the cohort's size.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def product_affinity(lines: DataFrame) -> DataFrame:
    """Pairs of products bought in one order: how often, and against chance.

    A basket is the set of products of an order.  Pairs are made inside each
    basket and counted before they are shuffled, so a pair that is bought all
    the time costs one row per task.
    """
    baskets = materialize(lines.groupBy("orderid").agg(F.array_sort(F.collect_set("productid")).alias("products")))
    n_baskets = F.lit(baskets.count())
    counts = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    counts = broadcast_if_small(counts)
    pairs = (
        baskets.select("products", F.posexplode("products").alias("i", "product_a"))
        .select("product_a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    together = F.col("orders_together")
    return (
        pairs.join(counts.toDF("product_a", "n_a"), "product_a")
        .join(counts.toDF("product_b", "n_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            (together / n_baskets).alias("support"),
            (together / F.col("n_a")).alias("confidence_a_b"),
            (together / F.col("n_b")).alias("confidence_b_a"),
            (together / F.col("n_a") / (F.col("n_b") / n_baskets)).alias("lift"),
        )
    )


def match_cancellations(invoices: DataFrame) -> DataFrame:
    """Each cancelled invoice line with the customer's latest earlier purchase of the item.

    Purchases and cancellations of a customer and item are put in order of time
    once, and each cancellation takes the last purchase before it; no pairs are
    made.  Purchases at one time shrink to that of the smallest id beforehand.
    """
    rows = invoices.select(
        "id", "InvoiceNo", "CustomerID", "StockCode", strict_timestamp("InvoiceTimestamp").alias("time")
    )
    cancelled = F.col("InvoiceNo").startswith("C")
    purchases = (
        rows.where(~cancelled)
        .dropna(subset=["CustomerID", "StockCode", "time"])
        .groupBy("CustomerID", "StockCode", "time")
        .agg(F.min(F.struct("id", "InvoiceNo")).alias("first"))
        .select(
            "CustomerID", "StockCode", "time", F.struct("first.id", "first.InvoiceNo", "time").alias("purchase")
        )
    )
    cancellations = rows.where(cancelled).dropDuplicates(["id"])
    events = cancellations.unionByName(purchases, allowMissingColumns=True)
    # Lines without a customer or item match nothing and needn't meet in a task.
    alone = F.when(F.col("CustomerID").isNull() | F.col("StockCode").isNull(), F.col("id"))
    # At equal times the cancellation comes first: its purchase is strictly earlier.
    earlier = (
        Window.partitionBy("CustomerID", "StockCode", alone)
        .orderBy("time", F.col("purchase").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.withColumn("match", F.last("purchase", ignorenulls=True).over(earlier))
        .where(F.col("purchase").isNull())
        .select(
            "id",
            "InvoiceNo",
            F.col("match.id").alias("purchase_id"),
            F.col("match.InvoiceNo").alias("purchase_invoice"),
            F.col("match.time").alias("purchase_time"),
        )
    )
