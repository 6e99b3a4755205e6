"""Alerts for hashtags that are used far more often than they recently were."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.text import hashtags
from marketlens.operators.posts import parse_posts
from marketlens.operators.tables import persisted
from marketlens.streaming import sinks

# Share of the usual number of uses that stays from one hour to the next.
DECAY = 0.9
# An hour is a burst from so many uses on, and so many times the usual number.
LEAST_USES, TIMES_USUAL = 5, 3

USES = "hashtag string, hour long, uses long"
# The last final hour in which a hashtag was used.
HISTORY = "hashtag string, last struct<hour:long,uses:long,usual:double>"
BURSTS = "hashtag string, hour_start timestamp, uses long, usual double"
CLOCK = "latest timestamp, batch long"


def hourly_uses(messages: DataFrame) -> DataFrame:
    """Uses of each hashtag per clock hour of the posts' event time."""
    posts = parse_posts(messages, fields=("event_date", "text")).where(F.col("event_date").isNotNull())
    hour = F.floor(F.unix_timestamp("event_date") / 3600).alias("hour")
    return posts.select(F.explode(hashtags("text")).alias("hashtag"), hour).groupBy("hashtag", "hour").agg(F.count(F.lit(1)).alias("uses"))


def follow(last: Column, hours: Column) -> Column:
    """``last`` and ``bursts`` after the given hours, an array of ``hour`` and ``uses`` in order.

    The usual number of uses is a decaying average.  Hours without any use only
    decay, so they are skipped at once."""
    none = F.lit([]).cast("array<struct<hour:long,uses:long,usual:double>>")

    def step(state: Column, hour: Column) -> Column:
        last = state["last"]
        average = DECAY * last["usual"] + (1 - DECAY) * last["uses"]
        usual = F.coalesce(average * F.pow(F.lit(DECAY), hour["hour"] - last["hour"] - 1), F.lit(0.0))
        now = F.struct(hour["hour"].alias("hour"), hour["uses"].alias("uses"), usual.alias("usual"))
        burst = (hour["uses"] >= LEAST_USES) & (hour["uses"] >= TIMES_USUAL * usual)
        bursts = F.when(burst, F.concat(state["bursts"], F.array(now))).otherwise(state["bursts"])
        return F.struct(now.alias("last"), bursts.alias("bursts"))

    return F.aggregate(hours, F.struct(last.alias("last"), none.alias("bursts")), step)


def _listed(rows: DataFrame, state: str) -> DataFrame:
    """One row per burst."""
    found = rows.select("hashtag", F.inline(f"{state}.bursts"))
    return found.select("hashtag", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "uses", "usual")


def watch_hashtags(
    messages: DataFrame, path: str, checkpoint: str, lateness: dt.timedelta = dt.timedelta(days=1), trigger: dict | None = None
) -> StreamingQuery:
    """Starts the job that raises an alert for each hour in which a hashtag bursts.

    Posts reach the stream at most ``lateness`` after they were written.  Until
    then an hour stays open, as a late post can create or undo a burst.  Each
    micro-batch adds the bursts of hours that have become final to ``path/final``,
    and leaves to the next batch the uses in open hours, the bursts among them so far,
    and one row per hashtag with its average.  A repeated batch writes the same again.
    """
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        carried = sinks.Carried(spark, path, batch_id)
        with persisted(batch) as kept:
            seen = kept.select("timestamp").union(carried.before("clock", CLOCK).select("latest"))
            clock = seen.agg(F.max("timestamp").alias("latest"), F.lit(batch_id).cast("long").alias("batch"))
            until = F.floor((F.unix_timestamp("latest") - int(lateness.total_seconds())) / 3600)
            first_open = carried.save(clock, "clock").select(F.coalesce(until, F.lit(0))).first()[0]
            uses = hourly_uses(kept).unionByName(carried.before("uses", USES))
            hours = uses.groupBy("hashtag", "hour").agg(F.sum("uses").alias("uses"))
            hours = hours.groupBy("hashtag").agg(F.sort_array(F.collect_list(F.struct("hour", "uses"))).alias("hours"))
            known = hours.join(carried.before("history", HISTORY), "hashtag", "full")
            final = F.filter(F.coalesce("hours", F.array()), lambda hour: hour["hour"] < first_open)
            still_open = F.filter(F.coalesce("hours", F.array()), lambda hour: hour["hour"] >= first_open)
            followed = known.select("hashtag", still_open.alias("open"), follow(F.col("last"), final).alias("final"))
            with persisted(followed.withColumn("so_far", follow(F.col("final.last"), F.col("open")))) as rows:
                _listed(rows, "final").write.mode("overwrite").parquet(f"{path}/final/batch_id={batch_id}")
                carried.save(_listed(rows, "so_far"), "open")
                carried.save(rows.select("hashtag", F.inline("open")), "uses")
                carried.save(rows.where("final.last IS NOT NULL").select("hashtag", "final.last"), "history")

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or sinks.AVAILABLE_NOW)).start()


def alerts(spark: SparkSession, path: str) -> DataFrame:
    """Every burst so far: final ones, and those of open hours as of the last batch."""
    last = spark.read.schema(CLOCK).parquet(f"{path}/clock").agg(F.max("batch")).first()[0]
    final = spark.read.schema(f"{BURSTS}, batch_id long").parquet(f"{path}/final").where(F.col("batch_id") <= last)
    return final.drop("batch_id").union(spark.read.schema(BURSTS).parquet(f"{path}/open/turn={last % 2}"))
