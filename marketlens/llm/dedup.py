"""Exact duplicates, found by a stream that remembers every text it has seen."""

from __future__ import annotations

import string
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.frames import saved
from marketlens.session import fresh_path

# State lives on disk, one small store per shuffle partition: without space
# reserved ahead, and saved as changes instead of whole snapshots.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_RESULTS = ("keep_id", "group_size", "kept", "text_sha256")


def normalized(text: Column) -> Column:
    """The text in which only A-Z are lower-cased; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _disk_backed_state(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _located(docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, with the file and row that hold its content."""
    place = (F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select(F.struct("*").alias("doc"), *place)
    except AnalysisException:  # a table that doesn't come straight from files
        return _located(saved(docs))


def seen_texts(arrivals_path: str, schema, spark: SparkSession, checkpoint: str, files_per_batch: int) -> DataFrame:
    """Streams what has arrived into the keyed state and reads that state.

    The state has a row per ``digest`` and never expires: ``n`` arrivals and
    ``keep``, the identifier and content locator of the one that stays.  Run
    again with the same checkpoint, it takes in only new files.
    """
    arrivals = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals_path)
    state = arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", "file", "row")).alias("keep"), F.count(F.lit(1)).alias("n")
    )
    with _disk_backed_state(spark):
        query = (
            state.writeStream.outputMode("update")
            .format("noop")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return spark.read.format("statestore").load(checkpoint).select("key.digest", "value.*").toDF("digest", "keep", "n")


def exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 10_000
) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts that it belongs to.

    Texts are equal when they are identical after lower-casing A-Z only; null
    counts as empty.  Adds ``keep_id`` (largest ``doc_id`` of the group, the row
    that stays), ``group_size``, ``kept`` and ``text_sha256``, replacing columns
    of those names.  Of rows that repeat the largest id, one stays; a null id is
    smaller than any.  No rows give no rows.

    Texts with one digest are compared in full with the text that stays.  Should
    they differ, the job stops instead of dropping one of them.
    """
    spark = docs.sparkSession
    docs = _located(docs.drop(*_RESULTS)).withColumn("text", normalized(F.col("doc.text")))
    docs = docs.withColumn("digest", digest(F.col("text")))
    arrivals = docs.select("digest", "doc.doc_id", "file", "row")
    path = fresh_path(spark, "arrivals")
    arrivals.write.parquet(path)
    groups = saved(seen_texts(path, arrivals.schema, spark, fresh_path(spark, "seen"), files_per_batch))

    repeated = groups.where("n > 1").select("digest", "keep.file", "keep.row")
    stored = docs.select("file", "row", F.col("text").alias("kept_text"))
    kept_texts = repeated.join(stored, ["file", "row"]).select("digest", "kept_text")
    state = groups.join(kept_texts, "digest", "left")

    differs = F.col("kept_text") != F.col("text")

    def checked(result: Column, kind: str) -> Column:
        """The result, which can't be had without comparing the texts."""
        return F.when(differs, F.raise_error(F.lit("two texts have one digest")).cast(kind)).otherwise(result)

    own = (F.col("keep.file") == F.col("file")) & (F.col("keep.row") == F.col("row"))
    return docs.join(state, "digest").select(
        "doc.*",
        F.col("keep.doc_id").alias("keep_id"),
        checked(F.col("n"), "long").alias("group_size"),
        checked(own, "boolean").alias("kept"),
        sha256(F.col("text")).alias("text_sha256"),
    )
