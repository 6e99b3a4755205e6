"""Sales per state and city, kept up to date as orders and order lines arrive.

The report lives in a folder of versions.  Each applied batch adds one; the ledger,
written last, says which versions count.  A batch that stopped half-way is written
again over its own version, and one that the ledger holds changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import PRICE, decimal_text, integer_text
from marketlens.operators.orders import line_value
from marketlens.operators.tables import persisted

LEDGER = "version long, batch string"
REPORT = "state string, city string, total_sales decimal(38,3), order_lines long"
ORDERS = "orderid long, state string, city string"
# Lines whose order has not arrived, summed per order.
WAITING = "orderid long, sales decimal(38,3), order_lines long"


def _read(spark: SparkSession, store: str, part: str, schema: str, version: int) -> DataFrame:
    if version == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{store}/{part}/version={version}")


def _ledger(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(f"{store}/ledger")


def start_report(spark: SparkSession, store: str) -> None:
    """Makes an empty report in the new folder ``store``."""
    spark.createDataFrame([(0, None)], LEDGER).write.parquet(f"{store}/ledger/entry=0")
    spark.createDataFrame([], ORDERS).write.parquet(f"{store}/orders/version=0")


def order_sums(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Value and number of the lines of known products, per order."""
    read = lines.select(
        "productid",
        integer_text("orderid", "long").alias("orderid"),
        integer_text("numunits").alias("numunits"),
        decimal_text("totalprice", PRICE).alias("line_totalprice"),
    ).where(F.col("orderid").isNotNull())
    known = read.join(products.select(F.col("PRODUCTID").alias("productid")), "productid")
    sales = F.sum(line_value(3)).cast("decimal(38,3)").alias("sales")
    return known.groupBy("orderid").agg(sales, F.count(F.lit(1)).alias("order_lines"))


def apply_batch(spark: SparkSession, store: str, batch: str, orders: DataFrame, lines: DataFrame, products: DataFrame) -> bool:
    """Adds the orders and lines of one named batch to the report; False if it already has them.

    Lines are read once.  Those that come before their order wait for it as one row
    per order.  Every order arrives in one batch only, and one batch is applied at a time.
    """
    ledger = _ledger(spark, store)
    if not ledger.where(F.col("batch") == batch).isEmpty():
        return False
    last = ledger.agg(F.max("version")).first()[0]

    def save(rows: DataFrame, part: str) -> None:
        rows.write.mode("overwrite").parquet(f"{store}/{part}/version={last + 1}")

    arrived = orders.select("orderid", "state", "city")
    save(arrived, "orders")
    every = spark.read.schema(f"{ORDERS}, version long").parquet(f"{store}/orders").where(F.col("version") <= last + 1)
    waiting = _read(spark, store, "waiting", WAITING, last)
    placed = F.struct("state", "city").alias("place")
    # Lines that waited can only belong to an order that arrives now.
    new = order_sums(lines, products).join(every.select("orderid", placed), "orderid", "left")
    old = waiting.join(arrived.select("orderid", placed), "orderid", "left")
    with persisted(new.unionByName(old)) as sums:
        left = sums.where("place IS NULL").groupBy("orderid")
        save(left.agg(F.sum("sales").cast("decimal(38,3)").alias("sales"), F.sum("order_lines").alias("order_lines")), "waiting")
        added = sums.where("place IS NOT NULL").select("place.state", "place.city", F.col("sales").alias("total_sales"), "order_lines")
        total = added.unionByName(_read(spark, store, "report", REPORT, last)).groupBy("state", "city")
        save(total.agg(F.sum("total_sales").cast("decimal(38,3)").alias("total_sales"), F.sum("order_lines").alias("order_lines")), "report")
    entry = spark.createDataFrame([(last + 1, batch)], LEDGER)
    entry.coalesce(1).write.mode("overwrite").parquet(f"{store}/ledger/entry={last + 1}")
    return True


def sales_report(spark: SparkSession, store: str) -> DataFrame:
    """The report after the last applied batch."""
    return _read(spark, store, "report", REPORT, _ledger(spark, store).agg(F.max("version")).first()[0])
