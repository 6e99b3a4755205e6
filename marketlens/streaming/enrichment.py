"""Posts joined to what another stream last announced for their zip code."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.asof import latest_before
from marketlens.operators.posts import parse_posts
from marketlens.operators.tables import persisted
from marketlens.operators.zipcodes import parse_zipcodes
from marketlens.streaming import sinks

MESSAGE_ID = ("topic", "partition", "offset")
# How long a place announced for a zip code is good for later posts.
PLACE_AGE = dt.timedelta(hours=6)

POSTS = "topic string, partition int, offset long, Zipcode string, timestamp timestamp"
PLACES = "Zipcode string, timestamp timestamp, row struct<topic:string,partition:int,offset:long,City:string,State:string,place_time:timestamp>"
PLACED = "topic string, partition int, offset long, Zipcode string, City string, State string, place_time timestamp"
# The latest time seen in each stream, in microseconds.
CLOCK = "posts_until long, places_until long, batch long"


def post_codes(messages: DataFrame) -> DataFrame:
    """Every post message, unparsed ones too, with its zip code."""
    return parse_posts(messages, keep=(*MESSAGE_ID, "timestamp"), fields=("Zipcode",)).select(*MESSAGE_ID, "Zipcode", "timestamp")


def announced_places(messages: DataFrame) -> DataFrame:
    """Places by zip code; messages without a valid code drop."""
    rows = parse_zipcodes(messages, keep=(*MESSAGE_ID, "timestamp")).where("Zipcode >= 0")
    place = F.struct(*MESSAGE_ID, "City", "State", F.col("timestamp").alias("place_time"))
    return rows.select(F.col("Zipcode").cast("string").alias("Zipcode"), "timestamp", place.alias("row"))


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def enrich_with_places(
    posts: DataFrame, places: DataFrame, path: str, checkpoint: str, delay: dt.timedelta = dt.timedelta(minutes=10), trigger: dict | None = None
) -> StreamingQuery:
    """Starts the job that gives each post the latest place announced for its zip code.

    Each micro-batch writes under ``path``: ``final``, posts whose place can no longer
    change, ``open``, the others with their place so far, and ``places``, those that
    can still fit a post.  It starts from what the batch before left open, and takes
    turns with it between two folders, so a repeated batch writes the same again and
    old places are gone.  Messages of either stream come at most ``delay`` out of
    order; how far one stream is ahead of the other doesn't matter.
    """
    spark = posts.sparkSession
    both = posts.withColumn("is_post", F.lit(True)).unionByName(places.withColumn("is_post", F.lit(False)))

    def write(batch: DataFrame, batch_id: int) -> None:
        carried = sinks.Carried(spark, path, batch_id)
        with persisted(batch) as kept:
            time = F.unix_micros("timestamp")
            seen = kept.select(F.when(F.col("is_post"), time).alias("posts_until"), F.when(~F.col("is_post"), time).alias("places_until"))
            seen = seen.union(carried.before("clock", CLOCK).select("posts_until", "places_until"))
            clock = seen.agg(F.max("posts_until").alias("posts_until"), F.max("places_until").alias("places_until"))
            clock = carried.save(clock.withColumn("batch", F.lit(batch_id).cast("long")), "clock")
            posts_until, places_until, _ = clock.first()

            posts = post_codes(kept.where("is_post")).unionByName(carried.before("open", POSTS))
            known = announced_places(kept.where("NOT is_post")).unionByName(carried.before("places", PLACES))
            with persisted(latest_before(posts, known, "Zipcode", "timestamp", PLACE_AGE)) as found:
                placed = found.select(*MESSAGE_ID, "Zipcode", "found.City", "found.State", "found.place_time", "timestamp")
                # No place that is still to come can be as old as these posts.
                settled = F.col("Zipcode").isNull()
                if places_until is not None:
                    settled = settled | (time < places_until - _micros(delay))
                placed.where(settled).drop("timestamp").write.mode("overwrite").parquet(f"{path}/final/batch_id={batch_id}")
                carried.save(placed.where(~settled), "open")
            if posts_until is not None and places_until is not None:
                # Posts that are open or still to come are no older than this.
                known = known.where(time >= min(posts_until, places_until) - _micros(delay + PLACE_AGE))
            carried.save(known, "places")

    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or sinks.AVAILABLE_NOW)).start()


def placed_posts(spark: SparkSession, path: str) -> DataFrame:
    """Every post so far with its place: final ones, and open ones as of the last batch."""
    last = spark.read.schema(CLOCK).parquet(f"{path}/clock").agg(F.max("batch")).first()[0]
    final = spark.read.schema(f"{PLACED}, batch_id long").parquet(f"{path}/final").where(F.col("batch_id") <= last)
    return final.drop("batch_id").union(spark.read.schema(PLACED).parquet(f"{path}/open/turn={last % 2}"))
