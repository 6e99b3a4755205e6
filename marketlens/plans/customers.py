"""Customer and basket queries over the order, order line and invoice tables.

The ``*_SQL`` constants state the same results in plain SQL over views of those
tables; the tests run them in DuckDB to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import customers as ops
from marketlens.operators import segments
from marketlens.session import read_table, use_utc


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's header checked against its lines: missing lines, orphans, wrong totals."""
    use_utc(spark)
    return ops.reconcile_orders(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "shop_order_lines"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who order again in later months."""
    use_utc(spark)
    return ops.retention(read_table(spark, data_dir, "shop_orders"))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, how often, and against chance."""
    return ops.product_affinity(read_table(spark, data_dir, "shop_order_lines"))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cancelled invoice line with the sale that it most likely returns."""
    use_utc(spark)
    return ops.match_cancellations(read_table(spark, data_dir, "invoice_rows"))


def customer_segments(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Every customer scored by how recently, how often and for how much they ordered."""
    use_utc(spark)
    return segments.segment_customers(read_table(spark, data_dir, "shop_orders"), as_of)


ORDER_RECONCILIATION_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (orderlineid)
    CASE WHEN regexp_full_match(trim(orderid, ' '), '-?[0-9]+')
         THEN TRY_CAST(trim(orderid, ' ') AS BIGINT) END AS orderid,
    CASE WHEN regexp_full_match(trim(numunits, ' '), '-?[0-9]+')
         THEN TRY_CAST(trim(numunits, ' ') AS BIGINT) END AS units,
    CASE WHEN regexp_full_match(trim(totalprice, ' '), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(totalprice, ' ') AS DECIMAL(28,10)) END AS price
  FROM shop_order_lines
), f AS (
  SELECT orderid, count(*) AS n, CAST(sum(units) AS BIGINT) AS units,
         CAST(round(sum(price), 2) AS DECIMAL(38,2)) AS price
  FROM l GROUP BY orderid
)
SELECT coalesce(o.orderid, f.orderid) AS orderid, o.numorderlines AS lines_declared,
  coalesce(f.n, 0) AS lines_found, o.numunit AS units_declared, f.units AS units_found,
  o.totalprice AS price_declared, f.price AS price_found,
  coalesce(o.numorderlines = f.n AND o.numunit = f.units
           AND abs(o.totalprice - CAST(f.price AS DOUBLE)) < 0.005, false) AS consistent
FROM shop_orders o FULL JOIN f ON o.orderid = f.orderid
"""

CUSTOMER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customerid, CAST(date_trunc('month', orderdate) AS DATE) AS m
  FROM shop_orders WHERE orderdate IS NOT NULL
), cohorts AS (SELECT customerid, min(m) AS c FROM active GROUP BY customerid),
sizes AS (SELECT c, count(*) AS size FROM cohorts GROUP BY c)
SELECT c AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since,
       count(*) AS customers, size AS cohort_size, count(*) / size AS retention
FROM active JOIN cohorts USING (customerid) JOIN sizes USING (c)
GROUP BY c, m, size
"""

PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT orderid, productid FROM shop_order_lines),
p AS (SELECT productid, count(*) AS n FROM b GROUP BY productid),
t AS (SELECT count(DISTINCT orderid) AS n FROM b),
pairs AS (
  SELECT x.productid AS product_a, y.productid AS product_b, count(*) AS n
  FROM b x JOIN b y ON x.orderid = y.orderid AND x.productid < y.productid
  GROUP BY x.productid, y.productid
)
SELECT product_a, product_b, pairs.n AS orders_together, pairs.n / t.n AS support,
       pairs.n / a.n AS confidence_a_b, pairs.n / c.n AS confidence_b_a,
       pairs.n / a.n / (c.n / t.n) AS lift
FROM pairs JOIN p a ON a.productid = product_a JOIN p c ON c.productid = product_b, t
"""

CANCELLATION_MATCHING_SQL = """
WITH r AS (
  SELECT DISTINCT ON (id) id, InvoiceNo, CustomerID, StockCode,
    try_strptime(InvoiceTimestamp, '%Y-%m-%d %H:%M:%S') AS t
  FROM invoice_rows WHERE InvoiceNo IS NOT NULL
)
SELECT c.id, c.InvoiceNo, p.id AS purchase_id, p.InvoiceNo AS purchase_invoice, p.t AS purchase_time
FROM r c LEFT JOIN r p
  ON p.CustomerID = c.CustomerID AND p.StockCode = c.StockCode AND p.t < c.t AND p.InvoiceNo NOT LIKE 'C%'
WHERE c.InvoiceNo LIKE 'C%'
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY p.t DESC, p.id) = 1
"""

CUSTOMER_SEGMENTS_SQL = """
WITH c AS (
  SELECT customerid, CAST(DATE '2025-01-01' - CAST(max(orderdate) AS DATE) AS INTEGER) AS days_since, count(*) AS orders,
         CAST(sum(coalesce(CAST(CAST(totalprice AS VARCHAR) AS DECIMAL(38,2)), 0)) AS DECIMAL(38,2)) AS spent
  FROM shop_orders WHERE orderdate < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY customerid
), s AS (
  SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER () AS INTEGER) AS recency,
         CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
         CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS money
  FROM c
)
SELECT *, concat(recency, frequency, money) AS segment FROM s
"""
