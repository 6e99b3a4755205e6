"""Order analytics queries over the order, line and catalog tables.

Each query takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet
tables ``shop_orders``, ``shop_order_lines`` and ``catalog_products``.  The
``*_SQL`` constants state the same results in plain SQL over views of those
tables; the tests run them in DuckDB to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import forecast
from marketlens.operators import orders as ops
from marketlens.operators import tables
from marketlens.session import read_table, use_utc
from marketlens.sources.connectors import snapshot_messages


def _inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return (
        read_table(spark, data_dir, "shop_order_lines"),
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "catalog_products"),
    )


def join_lines_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines joined to their orders, the order total renamed."""
    lines, orders, _ = _inputs(spark, data_dir)
    return ops.join_lines_orders(lines, orders)


def join_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts: each line with its order and its product."""
    return ops.join_order_facts(*_inputs(spark, data_dir))


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: sales per state and city, line values rounded to 3 places."""
    return ops.sales_by_city_from_lines(*_inputs(spark, data_dir), scale=3)


def state_sales_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order fact line with the total sales of its state."""
    return ops.state_sales_window(*_inputs(spark, data_dir), scale=3)


def order_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the 10-minute window that holds its time."""
    use_utc(spark)
    return ops.order_time_bucket(read_table(spark, data_dir, "shop_orders"))


def filter_equals(spark: SparkSession, data_dir: str, state: str = "MA") -> DataFrame:
    """Orders of one state, by exact equality."""
    use_utc(spark)
    return tables.filter_equals(read_table(spark, data_dir, "shop_orders"), "state", state)


def first_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` orders by order date (nulls first), then order id."""
    use_utc(spark)
    orders = read_table(spark, data_dir, "shop_orders").select(
        "orderid", "orderdate", "state", "city", "totalprice"
    )
    return tables.first_n(orders, n, [F.col("orderdate").asc_nulls_first(), F.col("orderid").asc()])


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order as a keyed JSON message for the orders topic."""
    use_utc(spark)
    return ops.order_messages(read_table(spark, data_dir, "shop_orders"), topic="orders")


def product_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """String features of every product."""
    return ops.product_strings(read_table(spark, data_dir, "catalog_products"))


def product_id_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose trimmed id is exactly five digits."""
    return ops.product_id_valid(read_table(spark, data_dir, "catalog_products"))


def product_id_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose id holds no run of five digits."""
    return ops.product_id_invalid(read_table(spark, data_dir, "catalog_products"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's sales of each product group in each state, for ordering stock."""
    return forecast.forecast_next_month(forecast.monthly_sales(*_inputs(spark, data_dir)), "state", "group_name")


# Order facts in SQL: lines parsed with the text-number rules, joined inner to
# their order and their product.
ORDER_FACTS_SQL = r"""
WITH l AS (
  SELECT orderlineid, productid,
    CASE WHEN regexp_full_match(trim(orderid, ' '), '-?[0-9]+')
         THEN TRY_CAST(trim(orderid, ' ') AS BIGINT) END AS orderid,
    CASE WHEN regexp_full_match(trim(numunits, ' '), '-?[0-9]+')
         THEN TRY_CAST(trim(numunits, ' ') AS INTEGER) END AS numunits,
    CASE WHEN regexp_full_match(trim(totalprice, ' '), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(totalprice, ' ') AS DECIMAL(18,2)) END AS line_totalprice
  FROM shop_order_lines
)
SELECT l.orderlineid, o.orderid, l.productid, l.numunits, l.line_totalprice,
       o.totalprice AS order_totalprice, o.customerid, o.orderdate, o.city, o.state,
       o.zipcode, p.PRODUCTGROUPNAME AS productgroupname,
       p.PRODUCTGROUPCODE AS productgroupcode, p.INSTOCKFLAG AS instockflag
FROM l
JOIN shop_orders o ON l.orderid = o.orderid
JOIN catalog_products p ON p.PRODUCTID = l.productid
"""

# The same with prices as exact as they are written, for the sums.
EXACT_ORDER_FACTS_SQL = ORDER_FACTS_SQL.replace("DECIMAL(18,2)", "DECIMAL(27,8)")

JOIN_LINES_ORDERS_SQL = r"""
SELECT l.orderlineid, o.orderid, l.productid, l.numunits,
       l.totalprice AS line_totalprice, o.totalprice AS order_totalprice, o.state, o.city
FROM shop_order_lines l
JOIN shop_orders o
  ON CASE WHEN regexp_full_match(trim(l.orderid, ' '), '-?[0-9]+')
          THEN TRY_CAST(trim(l.orderid, ' ') AS BIGINT) END = o.orderid
"""

SALES_BY_CITY_SQL = f"""
SELECT state, city, CAST(SUM(ROUND(numunits * line_totalprice, 3)) AS DECIMAL(38,3)) AS total_sales
FROM ({EXACT_ORDER_FACTS_SQL}) f
GROUP BY state, city
"""

SALES_BY_CITY_WHOLE_SQL = f"""
SELECT state, city, CAST(SUM(ROUND(numunits * line_totalprice, 0)) AS DECIMAL(38,2)) AS total_sales
FROM ({EXACT_ORDER_FACTS_SQL}) f
GROUP BY state, city
"""

STATE_SALES_WINDOW_SQL = f"""
SELECT orderlineid, zipcode, productgroupname AS group_name, state,
       CAST(SUM(ROUND(numunits * line_totalprice, 3)) OVER (PARTITION BY state) AS DECIMAL(38,3)) AS state_sales
FROM ({EXACT_ORDER_FACTS_SQL}) f
"""

DEMAND_FORECAST_SQL = f"""
WITH RECURSIVE f AS (
  SELECT state, productgroupname AS group_name, date_trunc('month', orderdate) AS month,
         ROUND(numunits * line_totalprice, 3) AS value
  FROM ({EXACT_ORDER_FACTS_SQL}) WHERE orderdate IS NOT NULL AND numunits * line_totalprice IS NOT NULL
), months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM f
), s AS (
  SELECT k.state, k.group_name, list(k.sales ORDER BY k.month) AS sales, CAST(max(k.month) + INTERVAL 1 MONTH AS DATE) AS forecast_month
  FROM (
    SELECT g.state, g.group_name, m.month, CAST(coalesce(sum(f.value), 0) AS DECIMAL(38,3)) AS sales
    FROM (SELECT DISTINCT state, group_name FROM f) g CROSS JOIN months m
    LEFT JOIN f ON f.state IS NOT DISTINCT FROM g.state AND f.group_name IS NOT DISTINCT FROM g.group_name AND f.month = m.month
    GROUP BY ALL
  ) k GROUP BY ALL HAVING count(*) >= 12
), r AS (
  SELECT *, 12 AS n, CAST(list_avg(sales[1:12]) AS DOUBLE) AS level,
         list_transform(sales[1:12], lambda x: CAST(x AS DOUBLE) - list_avg(sales[1:12])) AS season
  FROM s
  UNION ALL
  SELECT state, group_name, sales, forecast_month, n + 1, new_level,
         list_append(season[2:], 0.2::DOUBLE * (x - new_level) + 0.8::DOUBLE * season[1])
  FROM (
    SELECT *, CAST(sales[n + 1] AS DOUBLE) AS x,
           0.3::DOUBLE * (CAST(sales[n + 1] AS DOUBLE) - season[1]) + 0.7::DOUBLE * level AS new_level
    FROM r WHERE n < len(sales)
  )
)
SELECT state, group_name, forecast_month, level + season[1] AS forecast, sales[n - 11] AS last_year
FROM r WHERE n = len(sales)
"""

ORDER_TIME_BUCKET_SQL = r"""
SELECT orderid, orderdate,
       to_timestamp(floor(epoch(orderdate) / 600) * 600) AS window_start,
       to_timestamp(floor(epoch(orderdate) / 600) * 600 + 600) AS window_end
FROM shop_orders WHERE orderdate IS NOT NULL
"""

FILTER_EQUALS_SQL = "SELECT * FROM shop_orders WHERE state = 'MA'"

FIRST_N_SQL = """
SELECT orderid, orderdate, state, city, totalprice FROM shop_orders
ORDER BY orderdate ASC NULLS FIRST, orderid ASC LIMIT 20
"""

ORDER_MESSAGES_SQL = r"""
SELECT 'orders' AS topic, CAST(orderid AS VARCHAR) AS key,
  json_object('orderid', CAST(orderid AS VARCHAR), 'customerid', CAST(customerid AS VARCHAR),
              'campaignid', CAST(campaignid AS VARCHAR),
              'orderdate', strftime(orderdate AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
              'city', city, 'state', state, 'zipcode', zipcode, 'paymenttype', paymenttype,
              'totalprice', totalprice, 'numorderlines', numorderlines, 'numunit', numunit)::VARCHAR AS value
FROM shop_orders
"""

PRODUCT_STRINGS_SQL = """
SELECT PRODUCTID, substring(PRODUCTGROUPNAME, 2, 2) AS product_gp,
       CAST(length(PRODUCTGROUPNAME) AS INTEGER) AS product_len,
       concat_ws('|', PRODUCTID, INSTOCKFLAG) AS concat_product,
       lower(PRODUCTGROUPCODE) AS group_code_lower
FROM catalog_products
"""

PRODUCT_ID_VALID_SQL = (
    "SELECT * FROM catalog_products WHERE regexp_full_match(trim(PRODUCTID, ' '), '[0-9]{5}')"
)

PRODUCT_ID_INVALID_SQL = (
    "SELECT * FROM catalog_products WHERE NOT regexp_matches(PRODUCTID, '[0-9]{5}')"
)


# The sales report stated in Spark SQL over temporary views of the three
# inputs; text numbers follow the same rules as the DataFrame form.
SALES_REPORT_SPARK_SQL = r"""
WITH l AS (
  SELECT productid,
    CASE WHEN trim(orderid) RLIKE '^-?[0-9]+\\z' THEN try_cast(trim(orderid) AS BIGINT) END AS orderid,
    CASE WHEN trim(numunits) RLIKE '^-?[0-9]+\\z' THEN try_cast(trim(numunits) AS INT) END AS numunits,
    CASE WHEN trim(totalprice) RLIKE '^-?[0-9]+(\\.[0-9]+)?\\z'
         THEN try_cast(trim(totalprice) AS DECIMAL(27,8)) END AS line_totalprice
  FROM order_lines_view
)
SELECT o.state, o.city, CAST(SUM(ROUND(l.numunits * l.line_totalprice, 0)) AS DECIMAL(38,2)) AS total_sales
FROM l
JOIN orders_view o ON l.orderid = o.orderid
JOIN products_view p ON p.PRODUCTID = l.productid
GROUP BY o.state, o.city
"""


def sales_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales report by state and city as one SQL query over temporary views."""
    lines, orders_df, products = _inputs(spark, data_dir)
    lines.createOrReplaceTempView("order_lines_view")
    orders_df.createOrReplaceTempView("orders_view")
    products.createOrReplaceTempView("products_view")
    return spark.sql(SALES_REPORT_SPARK_SQL)


def jdbc_snapshot_messages(spark: SparkSession, data_dir: str, prefix: str = "db-") -> DataFrame:
    """Every row of the orders and product tables as a JSON message on topic
    ``prefix + table``.  Here the tables are read from ``data_dir``; with a
    database they come from ``sources.connectors.jdbc_table_scan``."""
    use_utc(spark)
    return snapshot_messages(
        {
            "shop_orders": read_table(spark, data_dir, "shop_orders"),
            "catalog_products": read_table(spark, data_dir, "catalog_products"),
        },
        prefix,
    )


JDBC_SNAPSHOT_MESSAGES_SQL = r"""
SELECT 'db-shop_orders' AS topic,
  json_object('orderid', orderid, 'customerid', customerid, 'campaignid', campaignid,
              'orderdate', strftime(orderdate AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
              'city', city, 'state', state, 'zipcode', zipcode, 'paymenttype', paymenttype,
              'totalprice', totalprice, 'numorderlines', numorderlines, 'numunit', numunit)::VARCHAR AS value
FROM shop_orders
UNION ALL
SELECT 'db-catalog_products' AS topic,
  json_object('PRODUCTID', PRODUCTID, 'PRODUCTGROUPNAME', PRODUCTGROUPNAME, 'PRODUCTGROUPCODE', PRODUCTGROUPCODE,
              'INSTOCKFLAG', INSTOCKFLAG, 'FULLPRICE', FULLPRICE)::VARCHAR AS value
FROM catalog_products
"""
