"""Customers scored by how recently, how often and for how much they ordered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import as_date
from marketlens.operators.tables import materialize

SCORES = 5
# Ranges that values are counted in before any are put in order.
RANGES = 200
VALUE = "decimal(38,2)"


def customer_totals(orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``customerid``, ``days_since`` the last order, number of ``orders`` and amount ``spent`` before a day."""
    day = F.to_date("orderdate")
    price = F.coalesce(F.col("totalprice").try_cast(VALUE), F.lit(0))
    return orders.where(day < as_date(as_of)).groupBy("customerid").agg(
        F.datediff(as_date(as_of), F.max(day)).alias("days_since"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(price).cast(VALUE).alias("spent"),
    )


def values_at(measures: DataFrame, shares: int) -> dict[str, list]:
    """The values that end each of ``shares - 1`` equal shares of a measure's rows, in ascending order.

    ``measures`` has the columns ``measure`` and ``value``.  Values are exact: rows are
    first counted by range, and only the few ranges that hold a wanted place are put in
    order, each in a task of its own, with every different value once.
    """
    cuts = F.percentile_approx(F.col("value").cast("double"), [i / RANGES for i in range(1, RANGES)], 10 * RANGES)
    cuts = materialize(measures.groupBy("measure").agg(cuts.alias("cuts")))  # a row for each measure
    place = F.size(F.filter("cuts", lambda cut: cut < F.col("value").cast("double")))
    counted = measures.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted.join(F.broadcast(cuts), "measure").select("measure", "value", "n", place.alias("range")))

    by_range = Window.partitionBy("measure").orderBy("range")
    ranges = counted.groupBy("measure", "range").agg(F.sum("n").alias("n")).select(
        "measure", "range", (F.sum("n").over(by_range) - F.col("n")).alias("before"), F.sum("n").over(by_range).alias("upto"),
        F.sum("n").over(Window.partitionBy("measure")).alias("total"),
    )
    wanted = ranges.select("*", F.explode(F.sequence(F.lit(1), F.lit(shares - 1))).alias("share"))
    wanted = wanted.withColumn("rank", F.ceil(F.col("share") * F.col("total") / shares)).where("rank > before AND rank <= upto")
    upto = F.sum("n").over(Window.partitionBy("measure", "range", "share").orderBy("value")) + F.col("before")
    ordered = counted.join(F.broadcast(wanted.drop("upto", "total")), ["measure", "range"]).withColumn("upto", upto)
    ends = ordered.where("upto >= rank").groupBy("measure", "share").agg(F.min("value").alias("value"))
    by_measure = ends.groupBy("measure").agg(F.sort_array(F.collect_list("value")).alias("ends"))
    return by_measure.agg(F.map_from_entries(F.collect_list(F.struct("measure", "ends")))).first()[0]


def segment_customers(orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every customer with three scores from 1 to 5, and these as ``segment``.

    A score is 1 plus the fifths of all customers that are worse, so equal customers
    share it.  Orders without a date, or not before ``as_of``, are left out.
    """
    totals = materialize(customer_totals(orders, as_of))
    measures = {"recency": -F.col("days_since"), "frequency": F.col("orders"), "money": F.col("spent")}
    listed = F.array(*(F.struct(F.lit(name).alias("measure"), value.cast(VALUE).alias("value")) for name, value in measures.items()))
    ends = values_at(totals.select(F.inline(listed)), SCORES)

    def score(name: str) -> Column:
        better = (F.when(measures[name] > F.lit(end), 1).otherwise(0) for end in ends.get(name, []))
        return sum(better, F.lit(1)).alias(name)

    scored = totals.select("*", *map(score, measures))
    return scored.withColumn("segment", F.concat(*(F.col(name).cast("string") for name in measures)))
