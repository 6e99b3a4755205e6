"""Stored reports and snapshots that are updated instead of computed anew."""

import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import orders as order_ops
from marketlens.plans import running_sales, snapshots
from marketlens.session import fresh_path, read_table
from tests.helpers import data_dir, rows_of_spark

TABLES = ("shop_orders", "shop_order_lines", "catalog_products")


@pytest.mark.parametrize("batches", [1, 3])
def test_any_split_gives_the_whole_report(spark, batches, monkeypatch):
    orders, lines, products = (read_table(spark, data_dir("0.001"), name) for name in TABLES)
    store = fresh_path(spark, "sales")
    running_sales.start_report(spark, store)
    for batch in range(batches):
        part = [t.where(F.pmod(F.hash(key), F.lit(batches)) == batch) for t, key in ((orders, "orderid"), (lines, "orderlineid"))]
        if batch == 1:  # stops before the ledger knows of it
            with monkeypatch.context() as patch:
                patch.setattr(running_sales, "LEDGER", "stopped")
                patch.setattr(running_sales, "_ledger", lambda spark, store: spark.read.parquet(f"{store}/ledger"))
                with pytest.raises(Exception):
                    running_sales.apply_batch(spark, store, "1", *part, products)
        assert running_sales.apply_batch(spark, store, str(batch), *part, products)
        assert not running_sales.apply_batch(spark, store, str(batch), *part, products)
    whole = order_ops.sales_by_city_from_lines(lines, orders, products)
    report = running_sales.sales_report(spark, store)
    assert rows_of_spark(report.drop("order_lines")) == rows_of_spark(whole)
    facts = order_ops.join_order_facts(lines, orders, products)
    assert report.agg(F.sum("order_lines")).first()[0] == facts.count()
    waiting = spark.read.parquet(f"{store}/waiting/version={batches}")
    assert waiting.join(orders, "orderid").count() == 0


def snapshot(rng):
    """Made-up customers, with nulls that move between columns."""
    return {i: (rng.choice(["a", "A", "a ", None]), rng.choice(["a", None])) for i in rng.sample(range(60), 45)}


def test_changes_turn_one_snapshot_into_the_next(spark):
    schema = "id long, city string, state string"
    rng = random.Random(4)
    first = snapshot(rng)
    tables = [{}, first, snapshot(rng), dict(snapshot(rng)), {}]
    tables.insert(2, dict(first))  # equal to the one before
    base, known = None, {}
    for n, table in enumerate(tables):
        rows = spark.createDataFrame([(i, *values) for i, values in table.items()], schema)
        path = fresh_path(spark, "snapshot")
        if base is None:
            snapshots.store_snapshot(rows, path, "id")
        else:
            changes = snapshots.publish_changes(rows, base, path, "id").collect()
            assert len(changes) == sum(known.get(i) != table.get(i) for i in {*known, *table})
            for i, change, *values in changes:
                assert change == ("added" if i not in known else "changed" if i in table else "removed")
                if change == "removed":
                    assert values == [None, None]
                    del known[i]
                else:
                    known[i] = tuple(values)
            assert known == table
        base = path


def test_only_slices_with_changes_are_read(spark):
    rows = spark.range(2000).select("id", F.lit("x").alias("city"))
    old, new = fresh_path(spark, "snapshot"), fresh_path(spark, "snapshot")
    snapshots.store_snapshot(rows, old, "id")
    changed = rows.withColumn("city", F.when(F.col("id") == 7, "y").otherwise(F.col("city")))
    changes = snapshots.publish_changes(changed, old, new, "id")
    assert [tuple(r) for r in changes.collect()] == [(7, "changed", "y")]
    files = changes.select("id").inputFiles()
    assert 0 < len(files) and len({f.split("slice=")[1].split("/")[0] for f in files}) <= snapshots.SLICES
    assert "PartitionFilters: [isnotnull(slice" in changes._jdf.queryExecution().executedPlan().toString()
