"""Jobs that move the tables through external systems.

Each job takes the data folder plus the connection settings of its system
(URLs, hosts, credentials, connector format), so it runs wherever those
systems are reachable from the executors.  Results are read back through the
same system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import orders as order_ops
from marketlens.operators.orders import order_messages
from marketlens.session import read_table, use_utc
from marketlens.sources import connectors as C
from marketlens.streaming import jobs

# Text columns of the orders table in database DDL.
ORDER_TEXT_COLUMNS = (
    "city VARCHAR(200), state VARCHAR(50), zipcode VARCHAR(20), paymenttype VARCHAR(10)"
)


def jdbc_table_scan(
    spark: SparkSession,
    data_dir: str,
    url: str,
    properties: dict,
    table: str = "shop_orders",
    partitions: int = 8,
) -> DataFrame:
    """Store the orders in a database table, then read the whole table back
    in parallel ranges of ``orderid``.  The bounds come from a one-row query
    run by the database; rows outside them are still read."""
    use_utc(spark)
    C.jdbc_write(read_table(spark, data_dir, "shop_orders"), url, table, properties,
                 mode="overwrite", column_types=ORDER_TEXT_COLUMNS)
    lo, hi = C.jdbc_query_scan(
        spark, url, f'SELECT MIN("orderid") AS lo, MAX("orderid") AS hi FROM {table}', properties
    ).first()
    return C.jdbc_table_scan(spark, url, table, properties, "orderid", lo, hi, partitions)


def jdbc_sales_summary(
    spark: SparkSession,
    data_dir: str,
    url: str,
    properties: dict,
    table: str = "order_facts",
    scale: int | None = 0,
) -> DataFrame:
    """Store the order facts (state, city, units, line price) in a database
    table and read back the sales per state and city that the database
    computes with its own grouped query."""
    use_utc(spark)
    facts = order_ops.join_order_facts(
        read_table(spark, data_dir, "shop_order_lines"),
        read_table(spark, data_dir, "shop_orders"),
        read_table(spark, data_dir, "catalog_products"),
    )
    C.jdbc_write(C.order_fact_rows(facts), url, table, properties,
                 mode="overwrite", column_types="state VARCHAR(50), city VARCHAR(200)")
    summary = C.jdbc_query_scan(spark, url, C.sales_summary_query(table, scale), properties)
    return summary.select(
        "state", "city", F.col("total_sales").cast("decimal(38,2)").alias("total_sales")
    )


def jdbc_snapshot_messages(
    spark: SparkSession, url: str, properties: dict, tables=("shop_orders", "catalog_products"), prefix: str = "db-"
) -> DataFrame:
    """Whole database tables as JSON messages, one topic per table."""
    use_utc(spark)
    return C.snapshot_messages({t: C.jdbc_table_scan(spark, url, t, properties) for t in tables}, prefix)


def order_message_publish(
    spark: SparkSession, data_dir: str, servers: str, topic: str = "orders", options: dict | None = None
) -> None:
    """Publish every order as a keyed JSON message (idempotent producer,
    acknowledgement from all replicas, compressed batches)."""
    use_utc(spark)
    msgs = order_messages(read_table(spark, data_dir, "shop_orders"), topic)
    C.publish(msgs, servers, topic, value="value", key="key", options=options)


def kafka_sink(
    spark: SparkSession, data_dir: str, servers: str, topic: str = "posts-copy", options: dict | None = None
) -> None:
    """Republish the post messages (key and value as text) on another topic."""
    env = read_table(spark, data_dir, "post_messages").select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
    C.publish(env, servers, topic, value="value", key="key", options=options)


def cassandra_order_roundtrip(
    spark: SparkSession, data_dir: str, keyspace: str, table: str, cluster: str
) -> DataFrame:
    """Append the orders with consistency ALL and a 10,000,000 s time to
    live, then read the table back."""
    use_utc(spark)
    C.cassandra_write(read_table(spark, data_dir, "shop_orders"), keyspace, table, cluster,
                      consistency="ALL", ttl_seconds=10_000_000)
    return C.cassandra_read(spark, keyspace, table, cluster)


def hbase_order_roundtrip(
    spark: SparkSession, data_dir: str, table: str = "orders", state: str = "MA"
) -> DataFrame:
    """Write the orders through the column mapping (created with 3 regions
    when missing), read them back through it and keep one state."""
    use_utc(spark)
    catalog = C.hbase_catalog(table, "order_id", "orders", C.ORDER_CELLS)
    C.hbase_write(C.orders_as_cells(read_table(spark, data_dir, "shop_orders")), catalog, new_table_regions=3)
    return C.hbase_read(spark, catalog).where(F.col("state") == state)


def elasticsearch_invoice_index(
    spark: SparkSession, data_dir: str, es_options: dict, index: str = "invoices"
) -> DataFrame:
    """Append the invoice rows as documents keyed by id (a resent row
    replaces its document), then read the index back."""
    C.elasticsearch_write(read_table(spark, data_dir, "invoice_rows"), index,
                          {**es_options, "es.mapping.id": "id"})
    return C.elasticsearch_read(spark, index, es_options).select(
        "id", "InvoiceNo", "StockCode", "Quantity", "UnitPrice", "CustomerID", "Country"
    )


def tracked_posts_to_broker(
    spark: SparkSession,
    messages: DataFrame,
    servers: str,
    checkpoint: str,
    terms=("spark", "data"),
    topic: str = "tracked-posts",
    options: dict | None = None,
):
    """Publish, as a stream, the text of every post that mentions a tracked
    term, keyed by post id; progress is kept in ``checkpoint``."""
    tracked = jobs.tracked_posts(messages, terms, topic)
    return C.publish_stream(tracked, servers, topic, checkpoint, value="text", key="id", options=options)
