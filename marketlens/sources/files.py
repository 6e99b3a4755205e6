"""File readers and writers: delimited text, plain text, ORC, catalog tables,
and listings of data folders.

Delimited files use RFC 4180 quoting (a quote inside a value is doubled),
keep leading and trailing spaces, and write null and empty text alike as an
empty field, which reads back as null.  ``multi_line`` lets quoted values
span lines; it makes each file a single read task, so it is on for free
text and can be turned off for files without embedded newlines, which Spark
then splits across tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import fresh_path

_CSV = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_WRITE = {**_CSV, "emptyValue": "", "nullValue": "", "lineSep": "\n"}


def _paths(paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_csv_text(
    spark: SparkSession, paths, sep: str = ",", header: bool = True, multi_line: bool = True
) -> DataFrame:
    """Delimited files with a header naming the columns; every column is text."""
    return (
        spark.read.options(**_CSV)
        .options(sep=sep, header=str(header).lower(), multiLine=str(multi_line).lower())
        .option("inferSchema", "false")
        .csv(_paths(paths))
    )


def read_csv_infer(spark: SparkSession, paths, sep: str = ",", header: bool = True, codes=()) -> DataFrame:
    """Delimited files with column types inferred (one extra pass over the data).

    Columns in ``codes`` come back as text: those with digits only without leading
    zeros, the numbers they are, all others exactly as stored."""
    reader = spark.read.options(**_CSV).options(sep=sep, header=str(header).lower(), multiLine="true")
    found = reader.option("inferSchema", "true").csv(_paths(paths))
    if not codes:
        return found
    fields = [T.StructField(f.name, T.StringType() if f.name in codes else f.dataType) for f in found.schema]
    stored = reader.option("inferSchema", "false").schema(T.StructType(fields)).csv(_paths(paths))
    numbers = stored.agg(*(F.bool_and(F.col(name).rlike(r"^[0-9]+\z")).alias(name) for name in codes)).first()
    return stored.withColumns({name: F.regexp_replace(name, "^0+(?=[0-9])", "") for name in codes if numbers[name]})


def read_csv_schema(
    spark: SparkSession,
    paths,
    schema: T.StructType,
    sep: str = ",",
    header: bool = True,
    multi_line: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Delimited files bound by position to a declared schema; the header line is
    skipped and a field that does not fit its type becomes null (row kept).
    With ``mode`` FAILFAST such a field, or a missing one, stops the job."""
    return (
        spark.read.schema(schema)
        .options(**_CSV)
        .options(
            sep=sep,
            header=str(header).lower(),
            enforceSchema="true",
            mode=mode,
            multiLine=str(multi_line).lower(),
        )
        .csv(_paths(paths))
    )


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    mode: str = "errorifexists",
    single_file: bool = False,
) -> None:
    """Write delimited text.  An existing output is only replaced with
    ``mode="overwrite"``.  ``single_file`` funnels the rows through one task
    to produce exactly one file: meant for small reports only."""
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**_CSV_WRITE).options(sep=sep, header=str(header).lower()).csv(path)


def write_csv_partitioned(
    df: DataFrame,
    key: str,
    dest: str,
    sep: str = ";",
    header: bool = True,
    files_per_key: int = 1,
    folder_column: str | None = None,
) -> None:
    """One folder per key value under ``dest``, written in a single pass.

    The rows are shuffled once by key so each value's rows land in one task
    (one file per value); ``files_per_key`` > 1 spreads a hot value over that
    many files instead.  The key stays inside the files: partitioning uses a
    copy named ``folder_column``.  Only the folders of values present in
    ``df`` are replaced (dynamic partition overwrite).
    """
    folder_column = folder_column or f"{key}_folder"
    out = df.withColumn(folder_column, F.col(key))
    if files_per_key > 1:
        # An explicit partition count keeps adaptive execution from merging
        # the spread partitions of a hot value back into one.
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_key))
        count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartition(max(count, files_per_key), folder_column, salt)
    else:
        out = out.repartition(folder_column)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_CSV_WRITE)
        .options(sep=sep, header=str(header).lower())
        .partitionBy(folder_column)
        .csv(dest)
    )


def read_csv_partitioned(
    spark: SparkSession, dest: str, schema: T.StructType, folder_column: str, sep: str = ";"
) -> DataFrame:
    """Read back a partitioned export with its key as text (leading zeros kept)."""
    full = T.StructType(schema.fields + [T.StructField(folder_column, T.StringType())])
    return read_csv_schema(spark, dest, full, sep=sep).drop(folder_column)


def read_text(spark: SparkSession, paths, line_sep: str = "\n") -> DataFrame:
    """Lines of text files (``value``); only ``line_sep`` ends a line, so a
    carriage return stays in its line."""
    return spark.read.option("lineSep", line_sep).text(_paths(paths))


def read_small_texts(spark: SparkSession, paths) -> DataFrame:
    """Lines of many small UTF-8 text files (``value``), without a last line after a final newline.

    Opening a file line by line, or starting a task for a few files, takes longer than
    reading some kilobytes.  So files are read whole, in at most as many tasks as a shuffle has."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = spark.read.format("binaryFile").load(_paths(paths)).where("length > 0").coalesce(tasks)
    text = F.regexp_replace(F.col("content").cast("string"), r"\n\z", "")
    return found.select(F.explode(F.split(text, "\n")).alias("value"))


def write_text(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write a one-column text table, one line per row."""
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).option("lineSep", "\n").text(path)


def write_orc(
    df: DataFrame,
    path: str,
    bloom_filter_columns=(),
    dictionary_key_threshold: float | None = None,
    direct_encoding_columns=(),
    mode: str = "errorifexists",
) -> None:
    """ORC files with bloom filters and encoding choices per column."""
    w = df.write.mode(mode).format("orc")
    if bloom_filter_columns:
        w = w.option("orc.bloom.filter.columns", ",".join(bloom_filter_columns))
    if dictionary_key_threshold is not None:
        w = w.option("orc.dictionary.key.threshold", str(dictionary_key_threshold))
    if direct_encoding_columns:
        w = w.option("orc.column.encoding.direct", ",".join(direct_encoding_columns))
    w.save(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """ORC files as a table."""
    return spark.read.orc(path)


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create the catalog database when missing, with its folder under the
    application's shared folder; managed tables of the database live there."""
    if not spark.catalog.databaseExists(name):
        location = fresh_path(spark, f"{name}-database")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def save_table(df: DataFrame, name: str, database: str | None = None) -> str:
    """Overwrite a managed catalog table; returns its qualified name."""
    if database:
        ensure_database(df.sparkSession, database)
        name = f"`{database}`.`{name}`"
    df.write.mode("overwrite").saveAsTable(name)
    return name


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by name."""
    return spark.table(name)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The regular files directly in a folder: full path (URI) and size in bytes.

    Only the file listing is read; the binary-file source skips file contents
    when the ``content`` column is not selected."""
    base = folder.rstrip("/")
    files = spark.read.format("binaryFile").load(base).select("path", "length")
    # Listed paths spell the scheme and host in their own way.
    place = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    parent = F.regexp_replace(F.regexp_replace("path", "/[^/]+$", ""), place, "")
    return files.where(parent.endswith(re.sub(place, "", base)))
