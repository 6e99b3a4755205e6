"""Order analytics: order facts, sales by state and city, per-line state totals.

Inputs are the orders table (declared schema), the order lines (all text) and
the product catalog (all text).  Joins with base tables are plain equi-joins:
Catalyst picks a broadcast join when a side's file size is under the
broadcast threshold (the catalog) and a shuffle join otherwise; adaptive
execution re-plans with runtime sizes and splits skewed partitions.  Derived
per-group totals, whose size the planner cannot know, are saved and counted
before they are broadcast.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import MONEY, PRICE, decimal_text, integer_text
from marketlens.operators.tables import broadcast_if_small


def join_lines_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of lines to orders on the line's order id read as an integer.

    The order's ``totalprice`` is renamed ``order_totalprice`` so the line's
    own total survives as ``line_totalprice``.
    """
    l = lines.select(
        "orderlineid",
        integer_text("orderid", "long").alias("orderid"),
        "productid",
        "numunits",
        F.col("totalprice").alias("line_totalprice"),
    )
    o = orders.select(
        "orderid", F.col("totalprice").alias("order_totalprice"), "state", "city"
    )
    return l.join(o, "orderid", "inner").select(
        "orderlineid",
        "orderid",
        "productid",
        "numunits",
        "line_totalprice",
        "order_totalprice",
        "state",
        "city",
    )


def join_order_facts(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order facts: each line with its order and its product, both inner.

    Numbers in the text columns are parsed once here (units as int, the
    line total as ``decimal(18,2)``) so every report downstream shares them.
    The catalog is a bounded table read from files, so the planner knows
    its size from the file statistics and broadcasts it (a product that
    holds a large share of the lines then never concentrates in one task);
    beyond the broadcast threshold it falls back to a shuffle join whose
    skewed partitions adaptive execution splits.
    """
    l = lines.select(
        "orderlineid",
        "productid",
        integer_text("orderid", "long").alias("orderid"),
        integer_text("numunits").alias("numunits"),
        decimal_text("totalprice", MONEY).alias("line_totalprice"),
    )
    o = orders.select(
        "orderid",
        F.col("totalprice").alias("order_totalprice"),
        "customerid",
        "orderdate",
        "city",
        "state",
        "zipcode",
    )
    p = products.select(
        F.col("PRODUCTID").alias("productid"),
        F.col("PRODUCTGROUPNAME").alias("productgroupname"),
        F.col("PRODUCTGROUPCODE").alias("productgroupcode"),
        F.col("INSTOCKFLAG").alias("instockflag"),
    )
    return (
        l.join(o, "orderid", "inner")
        .join(p, "productid", "inner")
        .select(
            "orderlineid",
            "orderid",
            "productid",
            "numunits",
            "line_totalprice",
            "order_totalprice",
            "customerid",
            "orderdate",
            "city",
            "state",
            "zipcode",
            "productgroupname",
            "productgroupcode",
            "instockflag",
        )
    )


def line_value(scale: int | None = 3) -> Column:
    """Units times the line total, rounded half away from zero to ``scale``
    places before any summing (``None`` keeps the exact product)."""
    v = F.col("numunits") * F.col("line_totalprice")
    return v if scale is None else F.round(v, scale)


def order_sales(lines: DataFrame, orders: DataFrame, products: DataFrame, scale: int | None = 3) -> DataFrame:
    """``state``, ``city`` and ``order_sales`` of every order with a line of a known product.

    Lines are kept only when their product exists (a join that the planner
    broadcasts, the catalog's file size being small), then their rounded values
    are summed per order id, combined map-side.  Only one row per order crosses
    the shuffle into the join with the orders, which is partitioned on the same
    key.  Prices enter with all their places, not cut to whole cents."""
    l = lines.select(
        "productid",
        integer_text("orderid", "long").alias("orderid"),
        integer_text("numunits").alias("numunits"),
        decimal_text("totalprice", PRICE).alias("line_totalprice"),
    ).where(F.col("orderid").isNotNull())
    known = products.select(F.col("PRODUCTID").alias("productid"))
    per_order = l.join(known, "productid").groupBy("orderid").agg(F.sum(line_value(scale)).alias("order_sales"))
    return per_order.join(orders.select("orderid", "state", "city"), "orderid").drop("orderid")


def sales_by_city_from_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, scale: int | None = 3, out_scale: int | None = None
) -> DataFrame:
    """Total sales per (state, city); null is a group of its own.

    Summed from one row per order.  Null line values are ignored; a total is
    null only when every line value is."""
    out_scale = (scale if scale is not None else 2) if out_scale is None else out_scale
    sales = order_sales(lines, orders, products, scale)
    return sales.groupBy("state", "city").agg(F.sum("order_sales").cast(f"decimal(38,{out_scale})").alias("total_sales"))


def state_sales_window(lines: DataFrame, orders: DataFrame, products: DataFrame, scale: int = 3) -> DataFrame:
    """Every order fact line with the total sales of its state.

    Equivalent to ``sum(...) over (partition by state)``, but the totals come
    from one row per order and are joined back on a null-safe key: a window
    would put every line of a state into one task, while these sums combine
    map-side and their result (one row per state) is broadcast back once its
    size is checked.
    """
    totals = broadcast_if_small(
        order_sales(lines, orders, products, scale)
        .groupBy(F.col("state").alias("total_state"))
        .agg(F.sum("order_sales").cast(f"decimal(38,{scale})").alias("state_sales"))
    )
    facts = join_order_facts(lines, orders, products)
    return facts.join(totals, facts["state"].eqNullSafe(totals["total_state"])).select(
        "orderlineid",
        "zipcode",
        F.col("productgroupname").alias("group_name"),
        "state",
        "state_sales",
    )


def order_time_bucket(orders: DataFrame, minutes: int = 10) -> DataFrame:
    """Each order tagged with the tumbling window holding its time; null times drop."""
    w = F.window("orderdate", f"{minutes} minutes")
    return orders.where(F.col("orderdate").isNotNull()).select(
        "orderid",
        "orderdate",
        w.start.alias("window_start"),
        w.end.alias("window_end"),
    )


def order_messages(orders: DataFrame, topic: str = "orders") -> DataFrame:
    """Each order as a keyed JSON message with 11 fields; nulls are written.

    Identifiers, dates and names are JSON strings; the price and counts stay
    numbers.  The order date is written as ``yyyy-MM-dd HH:mm:ss`` UTC.
    """
    body = F.struct(
        F.col("orderid").cast("string").alias("orderid"),
        F.col("customerid").cast("string").alias("customerid"),
        F.col("campaignid").cast("string").alias("campaignid"),
        F.date_format("orderdate", "yyyy-MM-dd HH:mm:ss").alias("orderdate"),
        "city",
        "state",
        "zipcode",
        "paymenttype",
        "totalprice",
        "numorderlines",
        "numunit",
    )
    return orders.select(
        F.lit(topic).alias("topic"),
        F.col("orderid").cast("string").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def product_strings(products: DataFrame) -> DataFrame:
    """String features of each product: characters 2-3 of the group name,
    the group name's length, id and stock flag joined by a pipe, and the
    lower-case group code."""
    gp = F.substring("PRODUCTGROUPNAME", 2, 2)
    return products.select(
        "PRODUCTID",
        gp.alias("product_gp"),
        F.length("PRODUCTGROUPNAME").alias("product_len"),
        F.concat_ws("|", "PRODUCTID", "INSTOCKFLAG").alias("concat_product"),
        F.lower("PRODUCTGROUPCODE").alias("group_code_lower"),
    )


def product_id_valid(products: DataFrame) -> DataFrame:
    """Products whose id, trimmed of spaces, is exactly five ASCII digits."""
    return products.where(F.trim("PRODUCTID").rlike(r"^[0-9]{5}\z"))


def product_id_invalid(products: DataFrame) -> DataFrame:
    """Products whose id holds no run of five ASCII digits."""
    return products.where(~F.col("PRODUCTID").rlike("[0-9]{5}"))
