"""Retail invoice queries over the ``invoice_rows`` table.

``invoice_rows`` holds the rows of the daily invoice files, each tagged with
the file (``source_file``) that delivered it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import retail as ops
from marketlens.operators.tables import union_by_position
from marketlens.session import read_table, use_utc

# The three daily files of the retail report.
DAILY_FILES = ("invoices_2024-01-02.csv", "invoices_2024-01-03.csv", "invoices_2024-01-04.csv")
AS_OF_DATE = dt.date(2024, 6, 30)
AS_OF_INSTANT = dt.datetime(2024, 6, 30, 14, 5, 9, tzinfo=dt.timezone.utc)


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "invoice_rows")


def union_daily_files(spark: SparkSession, data_dir: str, files=DAILY_FILES) -> DataFrame:
    """Rows of the named daily files as one table, by position, copies kept.

    Each file is its own scan with the file name pushed down to Parquet."""
    inv = _invoices(spark, data_dir)
    return union_by_position(*(inv.where(F.col("source_file") == f) for f in files))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with a price far from the usual one of their item."""
    return ops.price_outliers(_invoices(spark, data_dir))


def select_cast_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows as four renamed columns, the stock code as an integer."""
    return ops.select_cast_alias(_invoices(spark, data_dir))


def with_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows with the client column renamed and a constant column added."""
    return ops.with_columns(_invoices(spark, data_dir))


def invoice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice line: order id and amount to two decimals."""
    return ops.invoice_amounts(_invoices(spark, data_dir))


def flat_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice line: amount and flat discount."""
    return ops.with_flat_discount(_invoices(spark, data_dir))


def tiered_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice line: amount, tiered discount and net income."""
    return ops.with_tiered_discount(_invoices(spark, data_dir))


def undiscounted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines without tiered discount from the report countries."""
    return ops.undiscounted_lines(_invoices(spark, data_dir))


def date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice date and time text parsed; bad text gives null."""
    return ops.date_parse(_invoices(spark, data_dir))


def date_arithmetic(spark: SparkSession, data_dir: str, as_of=AS_OF_DATE) -> DataFrame:
    """Calendar features of each invoice date relative to ``as_of``."""
    return ops.date_arithmetic(_invoices(spark, data_dir), as_of)


def date_epoch_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds and two text forms of each invoice date."""
    return ops.date_epoch_format(_invoices(spark, data_dir))


def load_stamps(spark: SparkSession, data_dir: str, as_of=AS_OF_INSTANT) -> DataFrame:
    """Every invoice row stamped with a load time and load date from ``as_of``."""
    return ops.load_stamps(_invoices(spark, data_dir), as_of)


def clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed invoice columns: trimmed length, integer parses, their quotient."""
    return ops.clean_columns(_invoices(spark, data_dir))


# Text numbers in SQL: trimmed, then -?digits[.digits], else null.
def _decimal_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({column}, ' '), '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(trim({column}, ' ') AS DECIMAL(18,4)) END"
    )


TOTAL_AMOUNT_SQL = (
    f"CAST(ROUND({_decimal_sql('Quantity')} * {_decimal_sql('UnitPrice')}, 2) AS DECIMAL(38,2))"
)
INVOICE_DATE_SQL = "CAST(try_strptime(InvoiceDate, '%Y-%m-%d') AS DATE)"
TIERED_SQL = "CASE WHEN a < 15 THEN 0 WHEN a <= 20 THEN 3 WHEN a > 20 THEN 4 END"

UNION_DAILY_FILES_SQL = """
SELECT * FROM invoice_rows WHERE source_file = 'invoices_2024-01-02.csv'
UNION ALL SELECT * FROM invoice_rows WHERE source_file = 'invoices_2024-01-03.csv'
UNION ALL SELECT * FROM invoice_rows WHERE source_file = 'invoices_2024-01-04.csv'
"""

SELECT_CAST_ALIAS_SQL = r"""
SELECT id, InvoiceNo AS invoice_no, CustomerID AS client_id,
  CASE WHEN regexp_full_match(trim(StockCode, ' '), '-?[0-9]+')
       THEN TRY_CAST(trim(StockCode, ' ') AS INTEGER) END AS stock_code,
  InvoiceNo AS order_ref
FROM invoice_rows
"""

WITH_COLUMNS_SQL = """
SELECT id, source_file, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       CustomerID AS client_id, Country, InvoiceTimestamp, 50 AS constant_value
FROM invoice_rows
"""

INVOICE_AMOUNTS_SQL = f"""
SELECT id, concat_ws('|', InvoiceNo, CustomerID) AS order_id, {TOTAL_AMOUNT_SQL} AS total_amount
FROM invoice_rows
"""

FLAT_DISCOUNT_SQL = f"""
SELECT id, a AS total_amount, CASE WHEN a > 15 THEN 3 ELSE 0 END AS discount_flat
FROM (SELECT id, {TOTAL_AMOUNT_SQL} AS a FROM invoice_rows)
"""

TIERED_DISCOUNT_SQL = f"""
SELECT id, a AS total_amount, d AS discount, CAST(a - d AS DECIMAL(38,2)) AS net_income
FROM (SELECT id, a, {TIERED_SQL} AS d FROM (SELECT id, {TOTAL_AMOUNT_SQL} AS a FROM invoice_rows))
"""

UNDISCOUNTED_LINES_SQL = f"""
SELECT id, Country, a AS total_amount, d AS discount
FROM (SELECT id, Country, a, {TIERED_SQL} AS d
      FROM (SELECT id, Country, {TOTAL_AMOUNT_SQL} AS a FROM invoice_rows))
WHERE d = 0 AND Country IN ('United Kingdom', 'France', 'USA')
"""

DATE_PARSE_SQL = f"""
SELECT id, {INVOICE_DATE_SQL} AS invoice_date,
       try_strptime(InvoiceTimestamp, '%Y-%m-%d %H:%M:%S') AS invoice_ts
FROM invoice_rows
"""

DATE_ARITHMETIC_SQL = f"""
SELECT id, d AS invoice_date, CAST(d + INTERVAL 2 MONTH AS DATE) AS plus_2_months,
       CAST(d + INTERVAL 30 DAY AS DATE) AS plus_30_days,
       CAST(d - INTERVAL 25 DAY AS DATE) AS minus_25_days,
       CAST(date_diff('day', d, DATE '2024-06-30') AS INTEGER) AS age_days,
       CAST(quarter(d) AS INTEGER) AS quarter
FROM (SELECT id, {INVOICE_DATE_SQL} AS d FROM invoice_rows)
"""

DATE_EPOCH_FORMAT_SQL = f"""
SELECT id, d AS invoice_date, CAST(date_diff('day', DATE '1970-01-01', d) AS BIGINT) * 86400 AS epoch_seconds,
       strftime(d, '%d-%m-%Y') AS date_dmy, strftime(d, '%Y-%m-%d') AS date_ymd
FROM (SELECT id, {INVOICE_DATE_SQL} AS d FROM invoice_rows)
"""

LOAD_STAMPS_SQL = """
SELECT id, TIMESTAMPTZ '2024-06-30 14:05:09+00' AS load_time, '30/June/2024 12:00:00' AS load_date
FROM invoice_rows
"""

CLEAN_COLUMNS_SQL = r"""
SELECT id, dl AS description_length, q AS quantity_int, p AS price_int,
       CASE WHEN p = 0 THEN 0 ELSE CAST(trunc(q::DOUBLE / p) AS INTEGER) END AS quantity_per_price
FROM (
  SELECT id,
    CAST(length(regexp_replace(Description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS INTEGER) AS dl,
    CASE WHEN regexp_full_match(Quantity, '-?[0-9]+') THEN COALESCE(TRY_CAST(Quantity AS INTEGER), 0) ELSE 0 END AS q,
    CASE WHEN regexp_full_match(UnitPrice, '-?[0-9]+') THEN COALESCE(TRY_CAST(UnitPrice AS INTEGER), 0) ELSE 0 END AS p
  FROM invoice_rows
)
"""
