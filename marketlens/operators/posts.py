"""Social-post operators: parsing, language filter, hashtags, quarter-hour KPIs.

Posts arrive as JSON message values.  They are parsed once with a declared
schema (fields bound by exact name; a bad field is null on its own, a value
that is not a JSON object gives nulls everywhere), then every report works on
the typed columns.  The same functions run on batch tables and on streams.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import posts as P
from marketlens.functions.dates import as_date
from marketlens.functions.text import hashtags as split_hashtags
from marketlens.operators.tables import broadcast_if_small, materialize

KPI_LANGUAGES = ("en", "fr")
# The post fields that the KPIs are made of.
KPI_FIELDS = ("event_date", "id", "lang", "retweetCount")


def parse_posts(messages: DataFrame, value: str = "value", keep=(), fields=P.POST_FIELDS) -> DataFrame:
    """Every message as typed post fields (all 15 unless fewer are asked for),
    copies and failures kept.

    The parsed struct is expanded by a generator (``inline`` of a one-element
    array) rather than a projection: a filter on a post field then stays
    above the parse, so each message is parsed once, where a projection lets
    the optimizer copy the parse into the pushed-down filter."""
    parsed = P.parse_json(F.col(value).cast("string"), T.StructType([P.POST_SCHEMA[f] for f in fields]))
    return messages.select(*keep, F.inline(F.array(parsed)))


def filter_languages(posts: DataFrame, langs=KPI_LANGUAGES) -> DataFrame:
    """Posts whose language is exactly one of ``langs``; null drops."""
    return posts.where(F.col("lang").isin(list(langs)))


def post_parse(messages: DataFrame, langs=KPI_LANGUAGES, fields=P.POST_FIELDS) -> DataFrame:
    """Parsed posts of the KPI languages (English and French by default); ``fields`` must hold ``lang``."""
    return filter_languages(parse_posts(messages, fields=fields), langs)


def hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: space-separated pieces starting with '#'."""
    return posts.select("id", "lang", F.explode(split_hashtags("text")).alias("hashtag"))


def post_payloads(messages: DataFrame) -> DataFrame:
    """For each message that is a JSON object: the text, and text then language."""
    parsed = messages.where(P.is_json_object("value"))
    posts = parse_posts(parsed)
    text, lang = F.col("text"), F.col("lang")
    return posts.select(
        "id",
        text.alias("text_payload"),
        F.when(text.isNotNull() | lang.isNotNull(), F.concat_ws("", text, lang)).alias(
            "full_payload"
        ),
    )


def with_slot(posts: DataFrame) -> DataFrame:
    """Posts with their UTC event day and quarter-hour label."""
    return posts.withColumn("event_day", P.event_day("event_date")).withColumn(
        "slot", P.slot("event_date")
    )


def quarter_hour_label(posts: DataFrame) -> DataFrame:
    """Each post's id and time with its quarter-hour label."""
    return posts.select("id", "event_date", P.slot("event_date").alias("slot"))


def retweet_flags(posts: DataFrame) -> DataFrame:
    """Each post's id and retweet count with its retweet flag."""
    return posts.select("id", "retweetCount", P.retweet_flag("retweetCount").alias("retweet_flag"))


def kpi_aggregates():
    """Posts with an id, and posts with a positive retweet count."""
    return [
        F.count("id").alias("posts"),
        F.sum(P.retweet_flag("retweetCount")).cast("long").alias("retweeted"),
    ]


def with_rate(kpis: DataFrame) -> DataFrame:
    """KPI rows with the retweet rate of their counts."""
    return kpis.withColumn("rate", P.rate_percent("retweeted", "posts"))


def post_kpis(posts: DataFrame) -> DataFrame:
    """Posts, retweeted posts and rate per (event day, quarter hour).

    A null event date forms one group with a null slot."""
    return with_rate(with_slot(posts).groupBy("event_day", "slot").agg(*kpi_aggregates()))


def post_kpi_window(posts: DataFrame) -> DataFrame:
    """Every post with the counts of its (event day, quarter hour).

    Planned as the grouped counts joined back on a null-safe key instead of a
    window: counting is combined map-side and the counts table (one row per
    day and quarter hour) is broadcast back once its size is checked, so a
    busy quarter hour never lands in a single task.  The few fields that both
    sides use are saved first, so each message is parsed once."""
    slotted = materialize(with_slot(posts).select("id", "retweetCount", "event_day", "slot"))
    counts = broadcast_if_small(
        slotted.groupBy("event_day", "slot")
        .agg(*kpi_aggregates())
        .withColumnsRenamed({"event_day": "k_day", "slot": "k_slot"})
    )
    cond = slotted["event_day"].eqNullSafe(counts["k_day"]) & slotted["slot"].eqNullSafe(
        counts["k_slot"]
    )
    return slotted.join(counts, cond, "inner").select(
        "id", "event_day", "slot", "posts", "retweeted"
    )


def sort_by_slot(kpis: DataFrame) -> DataFrame:
    """KPI rows by slot then day, nulls first, numbered from 1.

    Numbered without a global single-task window: rows are ranked by day
    within each slot, and each slot's offset is the number of rows in the
    slots before it.  Slot labels are a fixed set (96 quarter hours and
    null), so the offsets table is tiny and always broadcast.  The KPI rows
    (one per day and quarter hour) are saved once so both uses read them."""
    slot_first = F.col("slot").asc_nulls_first()
    kpis = materialize(kpis)
    sizes = kpis.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(slot_first).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("slot").alias("o_slot"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    ranked = kpis.withColumn(
        "rank_in_slot",
        F.row_number().over(Window.partitionBy("slot").orderBy(F.col("event_day").asc_nulls_first())),
    )
    joined = ranked.join(F.broadcast(offsets), ranked["slot"].eqNullSafe(offsets["o_slot"]), "inner")
    return joined.select(
        (F.col("offset") + F.col("rank_in_slot")).cast("int").alias("position"),
        "event_day",
        "slot",
        "posts",
        "retweeted",
        "rate",
    ).orderBy("position")


def default_event_date(kpis: DataFrame, as_of: dt.date | str) -> DataFrame:
    """After aggregation, a null event day becomes the processing date."""
    return kpis.withColumn("event_day", F.coalesce("event_day", as_date(as_of)))


def track_terms(posts: DataFrame, terms) -> DataFrame:
    """Posts whose lower-cased text has a space-separated piece equal to a term."""
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    pieces = F.split(F.lower("text"), " ", -1)
    return posts.where(F.coalesce(F.arrays_overlap(pieces, wanted), F.lit(False)))
