"""Connectors to external systems: relational databases (JDBC), message
brokers, wide-column and key-value stores, and search indexes.

Every function takes the connection settings and credentials from the
caller and the connector's format name as a parameter, so the same code runs
with whichever connector build the cluster provides.  Only the DataFrame
shaping here is pure Spark; the reads and writes need the connector package
on the classpath and a reachable server.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CASSANDRA = "org.apache.spark.sql.cassandra"
HBASE = "org.apache.hadoop.hbase.spark"
ELASTICSEARCH = "org.elasticsearch.spark.sql"
KAFKA = "kafka"

# --- relational databases -------------------------------------------------


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A whole table, read in ``num_partitions`` parallel ranges of a numeric
    column.  The bounds only shape the ranges: rows outside them are read by
    the first and last range."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )


def jdbc_query_scan(spark: SparkSession, url: str, query: str, properties: dict) -> DataFrame:
    """The result of a query run by the database (grouping and rounding are
    pushed down as written)."""
    return spark.read.format("jdbc").options(url=url, dbtable=f"({query}) q", **properties).load()


def jdbc_write(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict,
    mode: str = "errorifexists",
    column_types: str | None = None,
) -> None:
    """Store rows in a database table (an existing table is only replaced with
    ``mode="overwrite"``); ``column_types`` sets the DDL types of text columns
    (``"city VARCHAR(200), ..."``)."""
    w = df.write.mode(mode).format("jdbc").options(url=url, dbtable=table, **properties)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.save()


# Grouped sales in the database's own SQL: per state and city, each line's
# units times price rounded to whole numbers before summing.
SALES_SUMMARY_QUERY = (
    'SELECT "state", "city", SUM(ROUND("numunits" * "line_totalprice", 0)) AS "total_sales" '
    'FROM {table} GROUP BY "state", "city"'
)


def sales_summary_query(table: str, scale: int | None = 0) -> str:
    """The grouped sales query for a database; ``scale=None`` sums the exact
    line values, otherwise each line is rounded to ``scale`` places first."""
    value = '"numunits" * "line_totalprice"'
    if scale is not None:
        value = f"ROUND({value}, {scale})"
    return f'SELECT "state", "city", SUM({value}) AS "total_sales" FROM {table} GROUP BY "state", "city"'


def order_fact_rows(facts: DataFrame) -> DataFrame:
    """The columns of the order facts stored for the database summary."""
    return facts.select("state", "city", "numunits", "line_totalprice")


def snapshot_messages(tables: dict[str, DataFrame], prefix: str = "db-") -> DataFrame:
    """Each row of each table as a JSON message on topic ``prefix + name``;
    nulls are written and timestamps read ``yyyy-MM-dd HH:mm:ss``."""
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss"}
    parts = [
        df.select(F.lit(prefix + name).alias("topic"), F.to_json(F.struct(*df.columns), opts).alias("value"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- message brokers --------------------------------------------------------

# Producer settings of a safe publisher: acknowledgement from all replicas,
# idempotence, compressed batches.
SAFE_PRODUCER = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "gzip",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "100",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "3",
}


def messages_for_topic(df: DataFrame, topic: str, value: str = "value", key: str | None = None) -> DataFrame:
    """Rows shaped as broker messages: ``topic``, optional ``key``, ``value``."""
    cols = [F.lit(topic).alias("topic")]
    if key is not None:
        cols.append(F.col(key).cast("string").alias("key"))
    cols.append(F.col(value).cast("string").alias("value"))
    return df.select(*cols)


def publish(
    df: DataFrame,
    servers: str,
    topic: str,
    value: str = "value",
    key: str | None = None,
    options: dict | None = None,
    fmt: str = KAFKA,
) -> None:
    """Publish rows as messages (at least once: a retried send may repeat a
    message, never change or lose one)."""
    (
        messages_for_topic(df, topic, value, key)
        .write.format(fmt)
        .option("kafka.bootstrap.servers", servers)
        .options(**{**SAFE_PRODUCER, **(options or {})})
        .save()
    )


def publish_stream(
    stream: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str,
    value: str = "value",
    key: str | None = None,
    options: dict | None = None,
    fmt: str = KAFKA,
):
    """Publish a stream's rows as messages, with progress in ``checkpoint``."""
    return (
        messages_for_topic(stream, topic, value, key)
        .writeStream.format(fmt)
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
        .options(**{**SAFE_PRODUCER, **(options or {})})
        .start()
    )


# --- wide-column store ------------------------------------------------------


def hbase_catalog(table: str, row_key: str, family: str, columns: list[str], namespace: str = "default") -> str:
    """The JSON column mapping of a table: the row key and one family of text cells."""
    cols = {row_key: {"cf": "rowkey", "col": "key", "type": "string"}}
    cols.update({c: {"cf": family, "col": c, "type": "string"} for c in columns})
    return json.dumps(
        {"table": {"namespace": namespace, "name": table}, "rowkey": "key", "columns": cols}
    )


ORDER_CELLS = ["customer_id", "campaign_id", "order_date", "city", "state"]


def orders_as_cells(orders: DataFrame) -> DataFrame:
    """Orders as the text cells of the wide-column mapping."""
    return orders.select(
        F.col("orderid").cast("string").alias("order_id"),
        F.col("customerid").cast("string").alias("customer_id"),
        F.col("campaignid").cast("string").alias("campaign_id"),
        F.date_format("orderdate", "yyyy-MM-dd HH:mm:ss").alias("order_date"),
        "city",
        "state",
    )


def hbase_write(df: DataFrame, catalog: str, new_table_regions: int = 3, fmt: str = HBASE) -> None:
    """Write rows through a wide-column mapping, creating the table with ``new_table_regions`` regions when missing."""
    (
        df.write.format(fmt)
        .option("catalog", catalog)
        .option("newTable", str(new_table_regions))
        .save()
    )


def hbase_read(spark: SparkSession, catalog: str, fmt: str = HBASE) -> DataFrame:
    """Read a wide-column table through its mapping."""
    return spark.read.format(fmt).option("catalog", catalog).load()


# --- key-value store --------------------------------------------------------


def cassandra_write(
    df: DataFrame,
    keyspace: str,
    table: str,
    cluster: str,
    consistency: str = "ALL",
    ttl_seconds: int | None = 10_000_000,
    fmt: str = CASSANDRA,
) -> None:
    """Append rows to a keyspace table with a write consistency and a time to live."""
    w = (
        df.write.format(fmt)
        .mode("append")
        .options(keyspace=keyspace, table=table, cluster=cluster)
        .option("spark.cassandra.output.consistency.level", consistency)
    )
    if ttl_seconds is not None:
        w = w.option("ttl", str(ttl_seconds))
    w.save()


def cassandra_read(spark: SparkSession, keyspace: str, table: str, cluster: str, fmt: str = CASSANDRA) -> DataFrame:
    """A keyspace table as a DataFrame."""
    return spark.read.format(fmt).options(keyspace=keyspace, table=table, cluster=cluster).load()


# --- search index -----------------------------------------------------------


def elasticsearch_options(
    nodes: str,
    port: int,
    user: str | None = None,
    password: str | None = None,
    wan_only: bool = True,
    id_column: str | None = None,
) -> dict:
    """Connection options of a search index: nodes, port, credentials, WAN mode, document id column."""
    opts = {"es.nodes": nodes, "es.port": str(port), "es.nodes.wan.only": str(wan_only).lower()}
    if user is not None:
        opts["es.net.http.auth.user"] = user
    if password is not None:
        opts["es.net.http.auth.pass"] = password
    if id_column is not None:
        opts["es.mapping.id"] = id_column
    return opts


def elasticsearch_write(df: DataFrame, resource: str, options: dict, fmt: str = ELASTICSEARCH) -> None:
    """Append rows as documents, once.  With ``es.mapping.id`` a resent row
    overwrites its own document instead of adding one."""
    df.write.format(fmt).mode("append").options(**options).save(resource)


def elasticsearch_read(spark: SparkSession, resource: str, options: dict, fmt: str = ELASTICSEARCH) -> DataFrame:
    """The documents of an index as rows."""
    return spark.read.format(fmt).options(**options).load(resource)
