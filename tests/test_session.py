from marketlens.session import CLUSTER_SETTINGS, builder_for_cluster, fresh_path, shared_dir, table_path


def test_working_files_go_under_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    base = shared_dir(spark)
    assert configured.rstrip("/") in base.removeprefix("file:")
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_table_path():
    assert table_path("/data/tables/", "shop_orders") == "/data/tables/shop_orders.parquet"


def test_cluster_builder_sets_adaptive_execution_and_the_shared_folder():
    class Recorder:
        def __init__(self):
            self.conf = {}

        def config(self, key, value):
            self.conf[key] = value
            return self

    rec = builder_for_cluster(Recorder(), "hdfs:///shared/x", {"spark.sql.shuffle.partitions": "400"})
    assert rec.conf["spark.checkpoint.dir"] == "hdfs:///shared/x"
    assert rec.conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert rec.conf["spark.sql.shuffle.partitions"] == "400"
    assert set(CLUSTER_SETTINGS) <= set(rec.conf)
