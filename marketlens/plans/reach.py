"""Distinct customers for any choice of month, state and city.

One small sketch of its customers is stored per month, state and city.  Sketches
merge without counting anyone twice, so every wider total comes from them alone,
and orders that are delivered again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import fresh_path, read_table, use_utc

# A sketch has 2 to this many registers: a standard error of 0.8 %, in at most 8 KB.
# Few customers are counted almost exactly, in a few bytes each.
PRECISION = 14

GROUPS = ("month", "state", "city")
SUMMARIES = "month date, state string, city string, customers binary"


def summaries(orders: DataFrame) -> DataFrame:
    """A sketch of the customers of every month, state and city; orders without a date are left out."""
    dated = orders.where(F.col("orderdate").isNotNull()).withColumn("month", F.trunc("orderdate", "month"))
    return dated.groupBy(*GROUPS).agg(F.hll_sketch_agg("customerid", PRECISION).alias("customers"))


def add_orders(orders: DataFrame, store: str) -> None:
    """Adds orders to the stored summaries, without reading earlier ones."""
    summaries(orders).write.mode("append").parquet(store)


def reach(spark: SparkSession, store: str) -> DataFrame:
    """Customers of every month, state and city, and of all values of any of them.

    A column that covers all its values is null, and its flag ``all_...`` is true."""
    stored = spark.read.schema(SUMMARIES).parquet(store)
    flags = {"month": "all_months", "state": "all_states", "city": "all_cities"}
    total = stored.cube(*GROUPS).agg(
        *((F.grouping(column) == 1).alias(flag) for column, flag in flags.items()),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("n"),
    )
    return total.where("n > 0").select(*GROUPS, *flags.values(), F.col("estimate").alias("customers"))


def customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers by month, state and city, from summaries stored first."""
    use_utc(spark)
    store = fresh_path(spark, "customer-summaries")
    add_orders(read_table(spark, data_dir, "shop_orders"), store)
    return reach(spark, store)
