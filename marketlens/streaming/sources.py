"""Streaming sources: landing folders of message files, spooled CSV, brokers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schemas import ENVELOPE
from marketlens.session import table_path


def message_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    schema: T.StructType = ENVELOPE,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Message envelopes from the files of a landing folder whose names match
    ``pattern``; new files are picked up as they arrive."""
    reader = spark.readStream.format(fmt).schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def message_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Message envelopes of a named table of a data folder: one Parquet file, or a folder of them."""
    # Only a path with a pattern may stand for a file as well as for a folder; braces match the name alone.
    path = table_path(data_dir, f"{{{name}}}")
    return message_files(spark, path, pattern="*", max_files_per_trigger=max_files_per_trigger)


def broker_messages(
    spark: SparkSession,
    servers: str,
    topics,
    starting_offsets: str = "earliest",
    options: dict | None = None,
    fmt: str = "kafka",
) -> DataFrame:
    """Message envelopes from broker topics; key and value as text.

    ``options`` passes consumer settings through (``kafka.group.id``,
    ``kafka.security.protocol``, ``kafka.sasl.kerberos.service.name``, ...).
    The connector package must be on the classpath."""
    topics = topics if isinstance(topics, str) else ",".join(topics)
    raw = (
        spark.readStream.format(fmt)
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .options(**(options or {}))
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def spooled_csv(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: T.StructType,
    archive_dir: str | None = None,
    corrupt_column: str = "_raw",
    sep: str = ",",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Header CSV files of a spool folder whose names match ``pattern``.

    Rows that do not fit the schema keep their raw text in ``corrupt_column``
    and the stream goes on.  With ``archive_dir`` each finished file is moved
    there; Spark moves a batch's files once the next batch is planned, so the
    files of the latest batch stay until more input arrives."""
    full = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
    reader = (
        spark.readStream.schema(full)
        .options(
            header="true",
            sep=sep,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=corrupt_column,
            pathGlobFilter=pattern,
            quote='"',
            escape='"',
            multiLine="true",
        )
    )
    if archive_dir:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)
