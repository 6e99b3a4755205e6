"""Whole jobs: read delivered files, compute, and write the report.

Each job takes the paths of its inputs and outputs, so the same code runs on
a laptop folder or on shared cluster storage, and returns what a reader of
its output sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import addresses as address_ops
from marketlens.operators import orders as order_ops
from marketlens.operators import retail as retail_ops
from marketlens.operators import text as text_ops
from marketlens.operators.tables import union_by_position
from marketlens.schemas import ADDRESSES, ORDERS
from marketlens.session import use_utc
from marketlens.sources import files

ENRICHED_INVOICES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("total_amount", T.DecimalType(38, 2)),
        T.StructField("discount", T.IntegerType()),
        T.StructField("net_income", T.DecimalType(38, 2)),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("quarter", T.IntegerType()),
    ]
)

EXPORTED_ADDRESSES = T.StructType(
    ADDRESSES.fields
    + [T.StructField("department", T.StringType()), T.StructField("source_label", T.StringType())]
)


def batch_sales_report(
    spark: SparkSession,
    orders_path: str,
    lines_path: str,
    products_path: str,
    table: str,
    scale: int = 0,
    sep: str = "\t",
    database: str | None = "marketlens",
    multi_line: bool = True,
) -> DataFrame:
    """Orders (declared schema), lines and products (header files, all text)
    joined into order facts, summed per state and city with each line's value
    rounded to ``scale`` places, and saved over the catalog table ``table``
    (in ``database``, created under the shared folder when missing).  Each file
    is read by one task, as quoted values may span lines; deliver large tables
    as many files, or turn ``multi_line`` off when no value does."""
    use_utc(spark)
    orders = files.read_csv_schema(spark, orders_path, ORDERS, sep=sep, multi_line=multi_line)
    lines = files.read_csv_text(spark, lines_path, sep=sep, multi_line=multi_line)
    products = files.read_csv_text(spark, products_path, sep=sep, multi_line=multi_line)
    report = order_ops.sales_by_city_from_lines(lines, orders, products, scale=scale, out_scale=2)
    qualified = files.save_table(report, table, database)
    return files.read_catalog_table(spark, qualified)


def daily_invoice_enrichment(spark: SparkSession, daily_paths, report_path: str) -> DataFrame:
    """Union the daily invoice files (comma, header, all text) by position,
    add order id, amount, discount, net income and calendar fields, and
    overwrite a one-file CSV report with header."""
    use_utc(spark)
    daily = [files.read_csv_text(spark, p, sep=",") for p in daily_paths]
    report = retail_ops.enrich_invoices(union_by_position(*daily))
    files.write_csv(report, report_path, header=True, mode="overwrite", single_file=True)
    return files.read_csv_schema(spark, report_path, ENRICHED_INVOICES, sep=",")


def address_department_export(
    spark: SparkSession,
    addresses_path: str,
    dest: str,
    sep: str = ",",
    files_per_department: int = 1,
    multi_line: bool = True,
) -> DataFrame:
    """Addresses (declared schema, header) with department and source label,
    exported as one ``;`` CSV with header per non-null department into
    ``dest`` in a single pass; earlier files of the same departments are
    replaced.  Quoted values may span lines, so each file is read by one task:
    deliver a large extract as many files.  Without ``multi_line`` files are
    split across tasks, and a line with too few or too many fields stops the
    job before anything is replaced by halves of addresses."""
    addresses = files.read_csv_schema(
        spark, addresses_path, ADDRESSES, sep=sep, multi_line=multi_line, mode="PERMISSIVE" if multi_line else "FAILFAST"
    )
    exported = address_ops.enrich(addresses).where(F.col("department").isNotNull())
    files.write_csv_partitioned(
        exported,
        "department",
        dest,
        sep=";",
        files_per_key=files_per_department,
        folder_column="dept",
    )
    return files.read_csv_partitioned(spark, dest, EXPORTED_ADDRESSES, "dept", sep=";")


def text_word_count_job(spark: SparkSession, text_glob: str, out_path: str) -> DataFrame:
    """Count the words of the text files matching a glob and write the counts
    as ``(word,count)`` lines in one text file."""
    lines = files.read_text(spark, text_glob)
    counts = text_ops.word_count(lines, text="value")
    files.write_text(text_ops.tuple_lines(counts, ["word", "count"]), out_path, single_file=True)
    return text_ops.parse_count_lines(files.read_text(spark, out_path))
