import json

from marketlens.plans import orders
from marketlens.session import read_table
from marketlens.sources import connectors
from marketlens.streaming.sources import broker_messages
from tests.helpers import assert_same_rows, data_dir, duck, odd_dir


def test_snapshot_messages_match_sql(spark):
    for folder in (data_dir("0.01"), odd_dir()):
        df = orders.jdbc_snapshot_messages(spark, folder)
        assert_same_rows(df, duck(folder), orders.JDBC_SNAPSHOT_MESSAGES_SQL)
        sample = json.loads(df.where("topic = 'db-shop_orders'").first().value)
        assert len(sample) == 11


def test_hbase_catalog_maps_row_key_and_family():
    cat = json.loads(connectors.hbase_catalog("orders", "order_id", "orders", connectors.ORDER_CELLS))
    assert cat["rowkey"] == "key"
    assert cat["columns"]["order_id"] == {"cf": "rowkey", "col": "key", "type": "string"}
    assert {c["cf"] for k, c in cat["columns"].items() if k != "order_id"} == {"orders"}


def test_orders_as_cells_are_text(spark):
    cells = connectors.orders_as_cells(read_table(spark, data_dir("0.001"), "shop_orders"))
    assert cells.columns == ["order_id", "customer_id", "campaign_id", "order_date", "city", "state"]
    assert {f.dataType.simpleString() for f in cells.schema.fields} == {"string"}


def test_messages_for_topic_keeps_optional_key(spark):
    df = spark.createDataFrame([(None, "a"), ("k", "b")], "key string, value string")
    keyed = connectors.messages_for_topic(df, "posts-copy", key="key")
    assert [tuple(r) for r in keyed.collect()] == [("posts-copy", None, "a"), ("posts-copy", "k", "b")]
    assert connectors.messages_for_topic(df, "t").columns == ["topic", "value"]


def test_elasticsearch_options_carry_credentials_and_id():
    # Made-up credentials for the option test.
    opts = connectors.elasticsearch_options("es.local", 9200, "user", "secret", id_column="id")
    assert opts["es.mapping.id"] == "id" and opts["es.net.http.auth.pass"] == "secret"
    assert opts["es.nodes.wan.only"] == "true"


def test_safe_producer_settings():
    assert connectors.SAFE_PRODUCER["kafka.acks"] == "all"
    assert connectors.SAFE_PRODUCER["kafka.enable.idempotence"] == "true"


def test_sales_summary_query_groups_and_rounds_in_the_database():
    q = connectors.SALES_SUMMARY_QUERY.format(table="order_facts")
    assert 'GROUP BY "state", "city"' in q and 'ROUND("numunits" * "line_totalprice", 0)' in q


def test_order_fact_rows_columns(spark):
    from marketlens.operators.orders import join_order_facts

    d = data_dir("0.001")
    facts = join_order_facts(
        read_table(spark, d, "shop_order_lines"), read_table(spark, d, "shop_orders"), read_table(spark, d, "catalog_products")
    )
    assert connectors.order_fact_rows(facts).columns == ["state", "city", "numunits", "line_totalprice"]


def test_sales_summary_query_scales():
    assert "ROUND" not in connectors.sales_summary_query("t", None)
    assert connectors.sales_summary_query("t", 0) == connectors.SALES_SUMMARY_QUERY.format(table="t")


class Recorder:
    """Stands for a session, table, reader and writer, and notes their settings."""

    def __init__(self, rows=None):
        self.read = self.readStream = self.write = self.writeStream = self
        self.rows, self.settings = rows, {}

    def _note(self, **settings):
        self.settings |= settings
        return self

    def format(self, name):
        return self._note(format=name)

    def mode(self, name):
        return self._note(mode=name)

    def option(self, key, value):
        return self._note(**{key: value})

    def options(self, **settings):
        return self._note(**settings)

    def select(self, *columns):
        return self

    def jdbc(self, url, table, **settings):
        return self._note(url=url, dbtable=table, **settings)

    def load(self, *path):
        return self if self.rows is None else self.rows

    save = start = load


def test_database_reads_are_split_by_ranges():
    # Made-up connection settings, here and below.
    ranged = connectors.jdbc_table_scan(Recorder(), "jdbc:x", "orders", {"user": "u"}, "orderid", 1, 900, 9)
    assert ranged.settings == {
        "url": "jdbc:x", "dbtable": "orders", "properties": {"user": "u"},
        "column": "orderid", "lowerBound": 1, "upperBound": 900, "numPartitions": 9,
    }
    whole = connectors.jdbc_table_scan(Recorder(), "jdbc:x", "orders", {})
    assert whole.settings == {"url": "jdbc:x", "dbtable": "orders", "properties": {}}


def test_database_queries_and_writes():
    asked = connectors.jdbc_query_scan(Recorder(), "jdbc:x", "SELECT 1", {"user": "u"})
    assert asked.settings == {"format": "jdbc", "url": "jdbc:x", "dbtable": "(SELECT 1) q", "user": "u"}
    table = Recorder()
    connectors.jdbc_write(table, "jdbc:x", "sales", {"user": "u"}, column_types="city VARCHAR(9)")
    assert table.settings == {
        "format": "jdbc", "mode": "errorifexists", "url": "jdbc:x", "dbtable": "sales", "user": "u",
        "createTableColumnTypes": "city VARCHAR(9)",
    }


def test_cassandra_settings():
    table = Recorder()
    connectors.cassandra_write(table, "shop", "orders", "main", ttl_seconds=60)
    place = {"format": "org.apache.spark.sql.cassandra", "keyspace": "shop", "table": "orders", "cluster": "main"}
    assert table.settings == place | {"mode": "append", "spark.cassandra.output.consistency.level": "ALL", "ttl": "60"}
    assert connectors.cassandra_read(Recorder(), "shop", "orders", "main").settings == place


def test_hbase_settings():
    table = Recorder()
    connectors.hbase_write(table, "{}", new_table_regions=5)
    assert table.settings == {"format": "org.apache.hadoop.hbase.spark", "catalog": "{}", "newTable": "5"}
    assert connectors.hbase_read(Recorder(), "{}").settings == {"format": "org.apache.hadoop.hbase.spark", "catalog": "{}"}


def test_broker_settings(spark):
    table = Recorder()
    connectors.publish(table, "b:1", "orders", options={"kafka.linger.ms": "5"})
    safe = connectors.SAFE_PRODUCER | {"format": "kafka", "kafka.bootstrap.servers": "b:1"}
    assert table.settings == safe | {"kafka.linger.ms": "5"}
    stream = Recorder()
    connectors.publish_stream(stream, "b:1", "orders", "/progress")
    assert stream.settings == safe | {"checkpointLocation": "/progress"}


def test_broker_messages_are_read_as_text(spark):
    sent = spark.sql("SELECT null AS key, encode('{}', 'utf-8') AS value, 't' AS topic, 0 AS partition, 5L AS offset, current_timestamp() AS timestamp, 0 AS timestampType")
    session = Recorder(sent)
    (row,) = broker_messages(session, "b:1", ["t", "u"], options={"kafka.group.id": "g"}).collect()
    assert (row.key, row.value, row.topic, row.offset) == (None, "{}", "t", 5) and len(row) == 6
    assert session.settings == {
        "format": "kafka", "kafka.bootstrap.servers": "b:1", "subscribe": "t,u", "startingOffsets": "earliest", "kafka.group.id": "g",
    }
