"""Streaming transformations.  Each takes a streaming (or batch) DataFrame of
message envelopes and returns the DataFrame to write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import posts as P
from marketlens.functions.text import hashtags as split_hashtags
from marketlens.operators import posts as post_ops
from marketlens.operators.zipcodes import parse_zipcodes

# How far sliding windows advance.
SLIDE_SECONDS = 15


def values(messages: DataFrame) -> DataFrame:
    """Each message's value as text; nothing parsed."""
    return messages.select(F.col("value").cast("string").alias("value"))


def envelope(messages: DataFrame) -> DataFrame:
    """Topic, key and value as text, with offset and partition."""
    return messages.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "offset",
        "partition",
    )


def offset_audit(batch: DataFrame) -> DataFrame:
    """First offset, end offset (largest + 1) and count per topic and partition
    of one batch; offsets have gaps, so messages are counted."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def merge_offset_audits(audits: DataFrame) -> DataFrame:
    """Per-batch audit rows merged into one row per topic and partition."""
    return audits.groupBy("topic", "partition").agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("messages").cast("long").alias("messages"),
    )


def post_kpis_by_window(messages: DataFrame, delay: str, length: str = "15 minutes") -> DataFrame:
    """Posts, retweeted posts and rate per event-time window of English and
    French posts.  The watermark bounds the state: windows older than the
    latest event time minus ``delay`` are final and dropped from state."""
    posts = post_ops.post_parse(messages, fields=post_ops.KPI_FIELDS).where(F.col("event_date").isNotNull())
    w = F.window("event_date", length)
    kpis = (
        posts.withWatermark("event_date", delay)
        .groupBy(w.alias("w"))
        .agg(*post_ops.kpi_aggregates())
    )
    return kpis.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "posts",
        "retweeted",
        P.rate_percent("retweeted", "posts").alias("rate"),
    )


def hashtag_slices(messages: DataFrame, delay: str, lang: str = "fr", seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Hashtag occurrences of one language per slice of ``seconds``, from which
    :func:`hashtag_windows` makes sliding windows: state and shuffle hold one
    count for each slice, not one for each window that it lies in."""
    posts = post_ops.filter_languages(post_ops.parse_posts(messages, fields=("event_date", "lang", "text")), [lang]).where(
        F.col("event_date").isNotNull()
    )
    tags = posts.select("event_date", F.explode(split_hashtags("text")).alias("hashtag"))
    slices = F.window("event_date", f"{seconds} seconds")
    counts = tags.withWatermark("event_date", delay).groupBy(slices.alias("w"), "hashtag").count()
    return counts.select(F.col("w.start").alias("slice_start"), "hashtag", "count")


def hashtag_windows(slices: DataFrame, length_seconds: int = 180, seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Hashtag occurrences per window that starts with any slice and lasts ``length_seconds``."""
    span = lambda n: F.make_dt_interval(secs=F.lit(n))
    starts = F.sequence(F.col("slice_start") - span(length_seconds - seconds), F.col("slice_start"), span(seconds))
    placed = slices.select(F.explode(starts).alias("window_start"), "hashtag", "count")
    counts = placed.groupBy("window_start", "hashtag").agg(F.sum("count").alias("count"))
    return counts.select("window_start", (F.col("window_start") + span(length_seconds)).alias("window_end"), "hashtag", "count")


def tracked_posts(messages: DataFrame, terms, topic: str = "tracked-posts") -> DataFrame:
    """Posts that mention a tracked term, ready to publish on ``topic``."""
    posts = post_ops.track_terms(post_ops.parse_posts(messages, fields=("id", "text")), terms)
    return posts.select("id", "text", F.lit(topic).alias("topic"))


def deliver_once(messages: DataFrame, delay: str) -> DataFrame:
    """One row per post id, even when the broker redelivers a message or a
    producer resends it.  Copies arrive within ``delay`` of each other by the
    broker's clock, which bounds the de-duplication state."""
    posts = post_ops.parse_posts(messages, keep=("timestamp",)).where(F.col("id").isNotNull())
    return (
        posts.withWatermark("timestamp", delay)
        .dropDuplicatesWithinWatermark(["id"])
        .select("id", "userid", "event_date", "text")
    )


def author_sessions(messages: DataFrame, delay: str, gap: str = "30 minutes") -> DataFrame:
    """Runs of one author's posts in which each comes at most ``gap`` after the one before.

    A session is final, and leaves the state, once the latest event time minus
    ``delay`` has passed its end; until then late posts extend or join sessions."""
    posts = post_ops.parse_posts(messages, fields=("userid", "event_date")).dropna()
    return (
        posts.withWatermark("event_date", delay)
        .groupBy("userid", F.session_window("event_date", gap))
        .agg(F.max("event_date").alias("last_post"), F.count(F.lit(1)).alias("posts"))
        .select("userid", F.col("session_window.start").alias("first_post"), "last_post", "posts")
    )


def open_author_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The sessions that a stream of :func:`author_sessions` still holds in its state."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("value.userid", "value.session_window.start", "value.max", "value.count").toDF(
        "userid", "first_post", "last_post", "posts"
    )


def zipcode_rows(messages: DataFrame) -> DataFrame:
    """Zip-code messages parsed to their four fields."""
    return parse_zipcodes(messages, keep=())


def progress_rows(messages: DataFrame) -> DataFrame:
    """The part of each message that identifies it and carries its payload."""
    return messages.select(
        F.col("topic").cast("string").alias("topic"),
        "partition",
        "offset",
        F.col("value").cast("string").alias("value"),
    )


def good_spool_rows(rows: DataFrame, corrupt_column: str = "_raw") -> DataFrame:
    """Spool rows that fit the schema and carry an id."""
    return rows.where(F.col("id").isNotNull() & F.col(corrupt_column).isNull()).drop(corrupt_column)


def bad_spool_rows(rows: DataFrame, corrupt_column: str = "_raw") -> DataFrame:
    """Spool rows set aside: wrong field count or no id."""
    return rows.where(F.col("id").isNull() | F.col(corrupt_column).isNotNull())
