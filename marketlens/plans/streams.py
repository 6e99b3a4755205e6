"""Streaming queries over the message tables, run to completion.

The messages of ``post_messages`` / ``zipcode_messages`` are read as a
stream from the data folder (a landing folder of message files); on a
cluster the same jobs read a broker through ``streaming.sources``.  Each
query writes through a checkpointed sink under the application's shared
folder and returns what a reader of the sink sees once the input available
now is processed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import posts as post_ops
from marketlens.operators.tables import persisted
from marketlens.operators.zipcodes import share_globally
from marketlens.plans.posts import PARSED_POSTS_SQL, PARSED_ZIPCODES_SQL, POST_KPIS_SQL, POST_PARSE_SQL
from marketlens.schemas import INVOICE_SPOOL
from marketlens.session import fresh_path, use_utc
from marketlens.sources import files
from marketlens.streaming import bursts, enrichment, jobs, sinks, sources

TRACKED_TERMS = ("spark", "data")


# New files that one micro-batch takes at most, so a backlog comes in many.
FILES_PER_BATCH = 1000


def _posts_stream(spark: SparkSession, data_dir: str, table: str = "post_messages") -> DataFrame:
    use_utc(spark)
    return sources.message_table(spark, data_dir, table, max_files_per_trigger=FILES_PER_BATCH)


def _append_and_read(spark: SparkSession, stream: DataFrame, label: str, trigger=None) -> DataFrame:
    out, ckpt = fresh_path(spark, label), fresh_path(spark, f"{label}-checkpoint")
    sinks.run(sinks.append_files(stream, out, ckpt, trigger))
    return spark.read.parquet(out)


def stream_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values as text, on a 2-second processing-time trigger."""
    stream = jobs.values(_posts_stream(spark, data_dir))
    return _append_and_read(spark, stream, "values", {"processingTime": "2 seconds"})


def stream_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, key, value, offset and partition of every message, copies kept."""
    return _append_and_read(spark, jobs.envelope(_posts_stream(spark, data_dir)), "envelope")


def stream_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope rows delivered per batch, with one audit row per topic,
    partition and batch beside them; the audits merged over all batches."""
    out, audit = fresh_path(spark, "envelope-batches"), fresh_path(spark, "offset-audit")

    def write_audit(batch: DataFrame, batch_id: int) -> None:
        jobs.offset_audit(batch).write.mode("overwrite").parquet(f"{audit}/batch_id={batch_id}")

    stream = jobs.envelope(_posts_stream(spark, data_dir))
    query = sinks.batch_folders(
        stream,
        out,
        fresh_path(spark, "audit-checkpoint"),
        output_mode="append",
        also=write_audit,
    )
    sinks.run(query)
    return jobs.merge_offset_audits(spark.read.parquet(audit))


def stream_post_kpis(spark: SparkSession, data_dir: str, delay: str = "1 day") -> DataFrame:
    """Quarter-hour post KPIs by event time, merged across micro-batches."""
    out, ckpt = fresh_path(spark, "post-kpis"), fresh_path(spark, "post-kpis-checkpoint")
    sinks.run(post_kpis_job(_posts_stream(spark, data_dir), out, ckpt, delay))
    return sinks.latest_versions(spark, out, ["window_start"])


def hashtag_window_stream(spark: SparkSession, data_dir: str, delay: str = "1 day") -> DataFrame:
    """French hashtags per sliding 3-minute window advancing by 15 seconds."""
    out, ckpt = fresh_path(spark, "hashtag-windows"), fresh_path(spark, "hashtag-windows-checkpoint")
    sinks.run(hashtag_windows_job(_posts_stream(spark, data_dir), out, ckpt, delay))
    return jobs.hashtag_windows(sinks.latest_versions(spark, out, ["slice_start", "hashtag"]))


def tracked_term_stream(spark: SparkSession, data_dir: str, terms=TRACKED_TERMS) -> DataFrame:
    """Posts whose text holds a tracked term as a whole word (any case),
    shaped for publishing on the tracked-posts topic."""
    stream = jobs.tracked_posts(_posts_stream(spark, data_dir), terms)
    return _append_and_read(spark, stream, "tracked-posts")


def stream_idempotent_delivery(spark: SparkSession, data_dir: str, delay: str = "10 minutes") -> DataFrame:
    """One row per post id although the broker redelivers and producers
    resend messages; copies arrive within ``delay`` by broker time."""
    stream = jobs.deliver_once(_posts_stream(spark, data_dir), delay)
    return _append_and_read(spark, stream, "delivered-posts")


def author_sessions_job(messages: DataFrame, path: str, checkpoint: str, delay: str = "1 day") -> DataFrame:
    """Appends the sessions that have closed to ``path``; returns all, open ones included.

    Started again with the same folders it goes on where it stopped."""
    spark = messages.sparkSession
    sessions = jobs.author_sessions(messages, delay)
    sinks.run(sinks.append_files(sessions, path, checkpoint))
    return spark.read.schema(sessions.schema).parquet(path).union(jobs.open_author_sessions(spark, checkpoint))


def author_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each author's posts, closed after half an hour of silence."""
    out, ckpt = fresh_path(spark, "sessions"), fresh_path(spark, "sessions-checkpoint")
    return author_sessions_job(_posts_stream(spark, data_dir), out, ckpt)


def hashtag_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a hashtag is used far more often than it recently was."""
    out = fresh_path(spark, "hashtag-bursts")
    sinks.run(bursts.watch_hashtags(_posts_stream(spark, data_dir), out, fresh_path(spark, "hashtag-bursts-checkpoint")))
    return bursts.alerts(spark, out)


def post_places(spark: SparkSession, posts: DataFrame, places: DataFrame) -> DataFrame:
    """Every message of the post stream with the place last announced for its zip code."""
    use_utc(spark)
    out = fresh_path(spark, "placed-posts")
    sinks.run(enrichment.enrich_with_places(posts, places, out, fresh_path(spark, "placed-posts-checkpoint")))
    return enrichment.placed_posts(spark, out)


def zipcode_stream_consumer(spark: SparkSession, data_dir: str, view: str = "zipcodes") -> DataFrame:
    """Zip-code messages parsed on a 15-second trigger; the parsed rows are
    shared as a global view and each batch leaves an offset audit."""
    use_utc(spark)
    out, audit = fresh_path(spark, "zipcode-rows"), fresh_path(spark, "zipcode-audit")
    messages = sources.message_table(spark, data_dir, "zipcode_messages")
    stream = messages.select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("value")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as kept:
            jobs.zipcode_rows(kept).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
            jobs.offset_audit(kept).write.mode("overwrite").parquet(f"{audit}/batch_id={batch_id}")

    writer = (
        stream.writeStream.option("checkpointLocation", fresh_path(spark, "zipcode-checkpoint"))
        .foreachBatch(write_batch)
        .trigger(processingTime="15 seconds")
    )
    sinks.run(writer.start())
    qualified = share_globally(spark.read.parquet(out).drop("batch_id"), view)
    return spark.table(qualified)


_PARSED, _KEPT = PARSED_POSTS_SQL, POST_PARSE_SQL

STREAM_VALUES_SQL = "SELECT value FROM post_messages"

STREAM_ENVELOPE_SQL = 'SELECT topic, key, value, "offset", partition FROM post_messages'

STREAM_OFFSET_AUDIT_SQL = """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS messages
FROM post_messages GROUP BY topic, partition
"""

STREAM_POST_KPIS_SQL = f"""
SELECT to_timestamp(b * 900) AS window_start, to_timestamp(b * 900 + 900) AS window_end, posts, retweeted,
       CASE WHEN posts > 0 THEN ((20000 * retweeted + posts) // (2 * posts)) / 100.0 END AS rate
FROM (
  SELECT CAST(floor(epoch(event_date) / 900) AS BIGINT) AS b, count(id) AS posts,
         CAST(sum(CASE WHEN retweetCount > 0 THEN 1 ELSE 0 END) AS BIGINT) AS retweeted
  FROM ({_KEPT}) WHERE event_date IS NOT NULL GROUP BY 1
)
"""

HASHTAG_WINDOW_STREAM_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 180) AS window_end, hashtag, count(*) AS count
FROM (
  SELECT CAST(floor(epoch(event_date) / 15) AS BIGINT) * 15 - 15 * k AS s, piece AS hashtag
  FROM (SELECT event_date, unnest(string_split(text, ' ')) AS piece
        FROM ({_PARSED}) WHERE lang = 'fr' AND event_date IS NOT NULL),
       range(0, 12) t(k)
  WHERE starts_with(piece, '#')
)
GROUP BY s, hashtag
"""

HASHTAG_BURST_STREAM_SQL = f"""
WITH u AS (
  SELECT piece AS hashtag, CAST(floor(epoch(event_date) / 3600) AS BIGINT) AS h, count(*) AS uses
  FROM (SELECT event_date, unnest(string_split(text, ' ')) AS piece FROM ({_PARSED}) WHERE event_date IS NOT NULL)
  WHERE starts_with(piece, '#') GROUP BY 1, 2
), a AS (
  SELECT u.hashtag, u.h, any_value(u.uses) AS uses, coalesce(sum(0.1::DOUBLE * e.uses * 0.9::DOUBLE ** (u.h - e.h - 1)), 0) AS usual
  FROM u LEFT JOIN u e ON e.hashtag = u.hashtag AND e.h < u.h GROUP BY 1, 2
)
SELECT hashtag, to_timestamp(h * 3600) AS hour_start, uses, usual FROM a WHERE uses >= 5 AND uses >= 3 * usual
"""

TRACKED_TERM_STREAM_SQL = f"""
SELECT id, text, 'tracked-posts' AS topic FROM ({_PARSED})
WHERE list_has_any(string_split(lower(text), ' '), ['spark', 'data'])
"""

STREAM_IDEMPOTENT_DELIVERY_SQL = f"""
SELECT DISTINCT id, userid, event_date, text FROM ({_PARSED}) WHERE id IS NOT NULL
"""

AUTHOR_SESSIONS_STREAM_SQL = f"""
WITH p AS (SELECT userid, event_date AS t FROM ({_PARSED}) WHERE userid IS NOT NULL AND event_date IS NOT NULL),
s AS (
  SELECT userid, t, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM p WINDOW w AS (PARTITION BY userid ORDER BY t)
), n AS (SELECT userid, t, sum(begins) OVER (PARTITION BY userid ORDER BY t) AS nth FROM s)
SELECT userid, min(t) AS first_post, max(t) AS last_post, count(*) AS posts FROM n GROUP BY userid, nth
"""

ZIPCODE_STREAM_CONSUMER_SQL = (
    f"SELECT Zipcode, ZipCodeType, City, State FROM ({PARSED_ZIPCODES_SQL})"
)


def deliver_messages(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
) -> None:
    """One run of the message delivery job: every message file in ``landing``
    not yet recorded in ``checkpoint`` is delivered to ``out``.

    Progress is recorded in the checkpoint only after a batch's output is
    committed, and the file sink records each batch's files once, so
    stopping and running again with the same checkpoint delivers every
    message exactly once."""
    use_utc(spark)
    stream = jobs.progress_rows(
        sources.message_files(spark, landing, max_files_per_trigger=max_files_per_trigger)
    )
    sinks.run(sinks.append_files(stream, out, checkpoint))


def ingest_spool(
    spark: SparkSession,
    spool: str,
    pattern: str,
    out: str,
    errors: str,
    archive: str,
    checkpoint: str,
    schema=None,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> None:
    """One run of the spool ingestion job.

    Header CSV files of ``spool`` whose names match ``pattern`` are read with
    the declared schema.  Rows that do not fit (wrong field count, null id)
    go to ``errors`` with their raw text, every one of them, and the job goes
    on.  Good rows are kept once per id and batch; ``spooled_rows`` keeps one of
    those that came in several batches, so a file delivered twice adds nothing
    and the stream holds no state.  Finished files are moved to ``archive``
    (those of the latest batch once more input arrives)."""
    schema = schema or INVOICE_SPOOL
    rows = sources.spooled_csv(
        spark, spool, pattern, schema, archive_dir=archive, max_files_per_trigger=max_files_per_trigger
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as kept:
            jobs.good_spool_rows(kept).dropDuplicates(["id"]).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
            # A row that parsed but has no id keeps its fields as CSV text.
            fields = F.to_csv(F.struct(*schema.fieldNames()))
            jobs.bad_spool_rows(kept).select(
                F.coalesce("_raw", fields).alias("raw"), "id"
            ).write.mode("overwrite").parquet(f"{errors}/batch_id={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    with sinks.partitions_at_start(spark, partitions):
        query = writer.trigger(availableNow=True).start()
    sinks.run(query)


def spooled_rows(spark: SparkSession, out: str) -> DataFrame:
    """The ingested spool rows, one per id."""
    return spark.read.parquet(out).drop("batch_id").dropDuplicates(["id"])


KPI_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("event_day", T.DateType()),
        T.StructField("slot", T.StringType()),
        T.StructField("posts", T.LongType()),
        T.StructField("retweeted", T.LongType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def kpi_batches(
    spark: SparkSession,
    stream: DataFrame,
    out: str,
    marker: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
):
    """Quarter-hour KPIs of each micro-batch, as written per batch.

    Every batch's KPIs go to a headerless CSV folder named by its batch id
    (rewritten if the batch is replayed), so a quarter hour spread over two
    batches appears twice, once per batch.  A batch with no messages at all
    overwrites a one-row marker log instead; a batch whose messages hold no
    English or French post writes neither."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as kept:
            if kept.isEmpty():
                files.write_csv(
                    spark.createDataFrame([(batch_id, "no events")], "batch_id long, status string"),
                    marker,
                    header=True,
                    single_file=True,
                )
                return
            kpis = post_ops.post_kpis(post_ops.post_parse(kept))
            files.write_csv(kpis, f"{out}/batch_id={batch_id}", header=False, mode="overwrite")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    with sinks.partitions_at_start(spark, partitions):
        query = writer.trigger(**(trigger or sinks.AVAILABLE_NOW)).start()
    return sinks.run(query)


def read_kpi_batches(spark: SparkSession, out: str) -> DataFrame:
    """The per-batch KPI rows written by ``kpi_batches``, with their batch id.

    No rows when no batch had any to write."""
    try:
        return files.read_csv_schema(spark, out, KPI_BATCH_SCHEMA, header=False)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], KPI_BATCH_SCHEMA)


def stream_kpi_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch quarter-hour KPIs of the post stream, with their batch id."""
    out = fresh_path(spark, "kpi-batches")
    kpi_batches(
        spark,
        _posts_stream(spark, data_dir),
        out,
        fresh_path(spark, "kpi-marker"),
        fresh_path(spark, "kpi-batches-checkpoint"),
    )
    return read_kpi_batches(spark, out)


# The message table is one file, so the stream reads it in a single batch.
STREAM_KPI_BATCHES_SQL = f"SELECT *, CAST(0 AS BIGINT) AS batch_id FROM ({POST_KPIS_SQL})"


def post_kpis_job(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    delay: str = "1 day",
    trigger: dict | None = None,
    partitions: int | None = None,
):
    """The event-time KPI job over any message stream (a broker subscription
    from ``streaming.sources.broker_messages`` or a landing folder): updated
    windows go to per-batch folders of ``out``; ``sinks.latest_versions(spark,
    out, ["window_start"])`` reads the current KPIs.  With a processing-time
    trigger the query keeps running; stop it with ``query.stop()``."""
    return sinks.batch_folders(
        jobs.post_kpis_by_window(messages, delay),
        out,
        checkpoint,
        output_mode="update",
        trigger=trigger,
        partitions=partitions,
    )


def hashtag_windows_job(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    delay: str = "1 day",
    trigger: dict | None = None,
    partitions: int | None = None,
):
    """The French hashtag window job over any message stream; updated
    (slice, hashtag) counts, which ``jobs.hashtag_windows`` adds up, go to per-batch folders of ``out``."""
    return sinks.batch_folders(
        jobs.hashtag_slices(messages, delay),
        out,
        checkpoint,
        output_mode="update",
        trigger=trigger,
        partitions=partitions,
    )
