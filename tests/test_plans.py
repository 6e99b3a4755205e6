"""Properties of the physical plans: native expressions only, pushdown,
pruning, and no shuffle of the big side where a checked broadcast applies."""

import pytest

from marketlens.plans import addresses, orders, posts, retail, text
from marketlens.session import fresh_path, read_table
from marketlens.sources import files
from tests.helpers import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

QUERIES = [
    orders.sales_by_city,
    orders.join_order_facts,
    orders.state_sales_window,
    orders.order_messages,
    retail.invoice_amounts,
    retail.clean_columns,
    retail.date_arithmetic,
    addresses.address_enrichment,
    text.word_count,
    text.line_tokens,
    posts.post_kpis,
    posts.post_kpi_window,
    posts.sort_by_slot,
    posts.hashtags,
    posts.phone_check_sql,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, query):
    plan = _plan(query(spark, data_dir("0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_equality_filter_reaches_the_scan(spark):
    plan = _plan(orders.filter_equals(spark, data_dir("0.001")))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,MA)]" in plan


def test_preview_reads_only_its_columns(spark):
    plan = _plan(orders.first_n(spark, data_dir("0.001")))
    assert "ReadSchema: struct<orderid:bigint,orderdate:timestamp,city:string,state:string,totalprice:double>" in plan
    assert "TakeOrderedAndProject" in plan


def test_state_totals_are_broadcast_not_shuffled_by_state(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(orders.state_sales_window(spark, data_dir("0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [coalesce(state" in plan
    assert "hashpartitioning(state" not in plan


def test_catalog_is_broadcast_by_its_file_size(spark):
    plan = _plan(orders.sales_by_city(spark, data_dir("0.001")))
    assert "hashpartitioning(productid" not in plan
    assert "BroadcastHashJoin [productid" in plan


def test_catalog_beyond_the_threshold_falls_back_to_a_shuffle_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(orders.sales_by_city(spark, data_dir("0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin [productid" in plan and "AdaptiveSparkPlan" in plan


def test_lines_are_pre_aggregated_per_order(spark):
    plan = _plan(orders.sales_by_city(spark, data_dir("0.001")))
    assert "partial_sum(round(" in plan and "keys=[orderid" in plan


def test_department_export_scans_once(spark):
    src = fresh_path(spark, "addr")
    files.write_csv(read_table(spark, data_dir("0.001"), "street_addresses"), src)
    captured = []
    original = files.write_csv_partitioned

    def capture(df, *args, **kwargs):
        captured.append(_plan(df))
        return original(df, *args, **kwargs)

    from marketlens.plans import jobs

    jobs.files.write_csv_partitioned = capture
    try:
        jobs.address_department_export(spark, src, fresh_path(spark, "dept"))
    finally:
        jobs.files.write_csv_partitioned = original
    (plan,) = captured
    assert plan.count("FileScan csv") == 1


def test_derived_table_over_the_row_limit_is_not_broadcast(spark):
    from pyspark.sql import functions as F

    from marketlens.operators.tables import broadcast_if_small

    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    totals = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        small = _plan(big.join(broadcast_if_small(totals, max_rows=10), "k"))
        large = _plan(big.join(broadcast_if_small(totals, max_rows=5), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "BroadcastHashJoin" in small
    assert "SortMergeJoin" in large and "BroadcastHashJoin" not in large


def test_library_has_no_python_udfs_rdds_or_collects():
    import pathlib

    import marketlens

    root = pathlib.Path(marketlens.__file__).parent
    banned = ("udf(", "pandas_udf", ".rdd", ".collect(", "toPandas(", "localCheckpoint")
    for path in root.rglob("*.py"):
        if "llm" in path.parts:  # text models and encoders run Python in their tasks
            assert not [b for b in (".rdd", "toPandas(", "localCheckpoint") if b in path.read_text()], path
            continue
        text = path.read_text()
        assert not [b for b in banned if b in text], path
