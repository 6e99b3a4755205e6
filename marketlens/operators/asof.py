"""The latest earlier row of another table, by key and time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Time ranges that the greatest age is cut into.
RANGES = 6


def latest_before(events: DataFrame, known: DataFrame, key: str, time: str, within: dt.timedelta) -> DataFrame:
    """``events`` with ``found``: the latest row of ``known`` with the same ``key`` that
    is at most ``within`` older than the event, or as old; null if there is none.

    ``known`` has the columns ``key``, ``time`` and ``row``, a struct; among equal times
    the greatest ``row`` counts.  Events without key or time find nothing.

    Rows are put in order within one key and time range, not within a whole key, so
    a busy key is spread over tasks.  Later ranges get only the last row of each
    earlier one.
    """
    seconds = max(1, -(-int(within.total_seconds()) // RANGES))
    in_range = F.floor(F.unix_timestamp(time) / seconds)
    known = known.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    known = known.select(key, in_range.alias("range"), F.struct(time, "row").alias("last"))
    later = F.sequence(F.col("range") + 1, F.col("range") + RANGES)
    carried = known.groupBy(key, "range").agg(F.max("last").alias("last")).select(key, F.explode(later).alias("range"), "last")
    searched = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    asked = searched.select(key, in_range.alias("range"), F.col(time).alias("at"), F.struct(*events.columns).alias("event"))
    known = known.union(carried).withColumn("at", F.col(f"last.{time}"))
    # At one time, known rows come before events.
    order = Window.partitionBy(key, "range").orderBy("at", F.col("event").isNotNull(), "last")
    rows = asked.unionByName(known, allowMissingColumns=True).withColumn("last", F.last("last", ignorenulls=True).over(order))
    fits = F.col(f"last.{time}") >= F.col("at") - F.lit(within)
    found = rows.where(F.col("event").isNotNull()).select("event.*", F.when(fits, F.col("last.row")).alias("found"))
    rest = events.where(F.col(key).isNull() | F.col(time).isNull())
    return found.unionByName(rest, allowMissingColumns=True)
