"""Session helpers: time zone and the shared working folder.

Jobs that write intermediate files (round trips, stream sinks, checkpoints)
put them under the folder Spark names in ``spark.checkpoint.dir``.  On a
cluster that folder must be shared storage (HDFS, S3, ...), so it is read from
the session and never invented there.  Only a local-mode session without the
setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Session settings for large clusters.  Adaptive execution re-plans joins
# with runtime sizes, coalesces small shuffle partitions and splits skewed
# ones; the RocksDB state store keeps streaming state (de-duplication keys,
# open windows) off the JVM heap.  The shuffle partition count is an upper
# bound that adaptive execution coalesces from; size it so a partition of
# the largest shuffle stays near 128-256 MB.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Sessions of a very active author combine before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def builder_for_cluster(builder, checkpoint_dir: str, settings: dict | None = None):
    """Apply the cluster settings and the shared folder to a session builder."""
    for key, value in {**CLUSTER_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.config("spark.checkpoint.dir", checkpoint_dir)


def use_utc(spark: SparkSession) -> None:
    """All jobs read and print times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this application (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared folder, unique per call."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file of a named table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
