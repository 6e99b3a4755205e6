"""Streaming sinks and runners.

* ``append_files`` - Parquet files with the file sink's commit log: each
  batch's files are recorded once, so a replayed batch adds nothing.
* ``batch_folders`` - ``foreachBatch`` writes each batch into its own folder
  named by batch id, overwriting that folder; replaying a batch rewrites the
  same rows.  Used for update-mode aggregates: the final result keeps the
  latest version of each key (``latest_versions``).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.tables import persisted

AVAILABLE_NOW = {"availableNow": True}


@contextmanager
def partitions_at_start(spark: SparkSession, count: int | None):
    """Start a query with ``count`` shuffle (and state) partitions.

    A streaming query fixes its partition count when it first starts and
    keeps it in its checkpoint; adaptive execution does not coalesce them.
    The session setting is restored once the query is started."""
    if count is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(count))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def append_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to Parquet files through the file sink's commit log."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    with partitions_at_start(stream.sparkSession, partitions):
        return _trigger(writer, trigger).start()


def batch_folders(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    also: Callable[[DataFrame, int], None] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Each micro-batch written to ``path/batch_id=N`` (idempotent per batch)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if also is None:
            batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            return
        # The batch feeds two writes: keep it for their length only.
        with persisted(batch) as kept:
            kept.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            also(kept, batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    with partitions_at_start(stream.sparkSession, partitions):
        return _trigger(writer, trigger).start()


class Carried:
    """Tables that one micro-batch leaves to the next.

    Batches take turns between two folders of ``path``: one reads what the batch
    before wrote and replaces what is older.  A repeated batch therefore starts from
    the same tables, and nothing old piles up."""

    def __init__(self, spark: SparkSession, path: str, batch_id: int) -> None:
        self.spark, self.path, self.batch_id = spark, path, batch_id

    def before(self, part: str, schema: str) -> DataFrame:
        """A table as the batch before left it; no rows in the first batch."""
        if self.batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{part}/turn={(self.batch_id - 1) % 2}")

    def save(self, rows: DataFrame, part: str) -> DataFrame:
        """Leaves a table to the next batch; returns it as written."""
        folder = f"{self.path}/{part}/turn={self.batch_id % 2}"
        rows.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)


def run(query: StreamingQuery) -> StreamingQuery:
    """Run a query over the input available now; errors stop it and raise.

    Queries on a processing-time trigger are drained and then stopped."""
    if query.isActive:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()
    return query


def latest_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key over all batch folders of ``path``.

    A grouped ``max_by`` on the batch id: versions are combined map-side
    before the shuffle, so a key rewritten in many batches costs one row per
    task, not a sort of all its versions."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
    )
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(
        *[c for c in rows.columns if c != "batch_id"]
    )


def compact_latest(spark: SparkSession, path: str, keys: list[str], dest: str) -> DataFrame:
    """Write the newest row per key of the batch folders of ``path`` to a
    new Parquet folder ``dest`` (for readers of a long-running stream, who then
    read one row per key instead of every version); returns the compacted
    rows."""
    latest_versions(spark, path, keys).write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)
