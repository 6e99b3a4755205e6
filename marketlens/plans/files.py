"""Round trips through the file sinks: write real rows, read them back.

Each query writes into a fresh folder under the application's shared folder
(``spark.checkpoint.dir``) and returns what a reader of that output sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from marketlens.operators import text as text_ops
from marketlens.plans.orders import filter_equals
from marketlens.plans.text import WORD_COUNT_SQL, word_count
from marketlens.session import fresh_path, read_table, use_utc
from marketlens.sources import files

REPORT_COLUMNS = ["orderid", "state", "city", "totalprice"]


def _state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_equals(spark, data_dir, "MA").select(*REPORT_COLUMNS)


def csv_sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-file report with header, written twice to the same folder."""
    out = fresh_path(spark, "report")
    report = _state_report(spark, data_dir)
    for _ in range(2):
        files.write_csv(report, out, header=True, mode="overwrite", single_file=True)
    return files.read_csv_text(spark, out, header=True)


def csv_sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless files added to one folder by two calls."""
    out = fresh_path(spark, "appended")
    report = _state_report(spark, data_dir)
    for _ in range(2):
        files.write_csv(report, out, header=False, mode="append")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in REPORT_COLUMNS])
    return files.read_csv_schema(spark, out, schema, header=False)


def orc_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders written as ORC with a bloom filter on orderid, then read back."""
    use_utc(spark)
    out = fresh_path(spark, "orders-orc")
    files.write_orc(
        read_table(spark, data_dir, "shop_orders"),
        out,
        bloom_filter_columns=["orderid"],
        dictionary_key_threshold=0.8,
        direct_encoding_columns=["zipcode"],
    )
    return files.read_orc(spark, out)


REPORT_DATABASE = "marketlens"


def table_scan(
    spark: SparkSession, data_dir: str, name: str = "shop_orders_copy", database: str = REPORT_DATABASE
) -> DataFrame:
    """Orders saved as a managed table of the report database, read back by name."""
    use_utc(spark)
    qualified = files.save_table(read_table(spark, data_dir, "shop_orders"), name, database)
    return files.read_catalog_table(spark, qualified)


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written as ``(word,count)`` lines and read back."""
    out = fresh_path(spark, "word-lines")
    files.write_text(text_ops.tuple_lines(word_count(spark, data_dir), ["word", "count"]), out)
    return files.read_text(spark, out).select(F.col("value").alias("line"))


REPORT_SQL = """
SELECT CAST(orderid AS VARCHAR) AS orderid, NULLIF(state, '') AS state, NULLIF(city, '') AS city,
       CAST(totalprice AS VARCHAR) AS totalprice
FROM shop_orders WHERE state = 'MA'
"""

CSV_SINK_OVERWRITE_SQL = REPORT_SQL

CSV_SINK_APPEND_SQL = f"{REPORT_SQL} UNION ALL {REPORT_SQL}"

TEXT_SINK_SQL = (
    f"SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line FROM ({WORD_COUNT_SQL})"
)

ORC_SINK_SQL = "SELECT * FROM shop_orders"

TABLE_SCAN_SQL = "SELECT * FROM shop_orders"
