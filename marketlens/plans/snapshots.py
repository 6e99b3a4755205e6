"""What changed in a table since its last snapshot.

A stored snapshot is cut into slices by the hash of its key, with a digest of each.
Slices with equal digests hold equal rows, so only the others are read and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Slices of a stored snapshot.  With more, fewer equal rows share one with a change.
SLICES = 64


def digests(rows: DataFrame) -> DataFrame:
    """Number of rows and 128 bits of their content, per ``slice``; the order of rows doesn't matter."""
    # A hash passes over nulls, so each value comes with whether it is one.
    values = [c for name in rows.columns for c in (F.col(name), F.col(name).isNull())]
    parts = (F.bit_xor(F.xxhash64(F.lit(seed), *values)).alias(f"digest{seed}") for seed in (1, 2))
    return rows.groupBy("slice").agg(F.count(F.lit(1)).alias("n"), *parts)


def store_snapshot(rows: DataFrame, path: str, key: str, slices: int = SLICES) -> None:
    """Writes a snapshot and its digests to the new folder ``path``.  ``key`` is unique."""
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(key), F.lit(slices)).cast("int"))
    sliced.repartition("slice").write.partitionBy("slice").parquet(f"{path}/rows")
    stored = rows.sparkSession.read.schema(sliced.schema).parquet(f"{path}/rows")
    digests(stored).withColumn("slices", F.lit(slices)).coalesce(1).write.parquet(f"{path}/digests")


def changes_between(spark: SparkSession, old: str, new: str, key: str, schema: T.StructType) -> DataFrame:
    """The rows that turn the stored snapshot ``old`` into ``new``.

    ``change`` is ``added``, ``changed`` or ``removed``; the columns have the new
    values, null for removed rows.  Null equals null; text is compared exactly."""
    # A digest that only one side has belongs to a slice that differs.
    sides = spark.read.parquet(f"{old}/digests").unionByName(spark.read.parquet(f"{new}/digests"))
    once = sides.groupBy(*sides.columns).count().where("count = 1")
    differing = once.agg(F.collect_set("slice")).first()[0]
    columns = [name for name in schema.names if name != key]

    def side(path: str, name: str) -> DataFrame:
        rows = spark.read.schema(T.StructType([*schema, T.StructField("slice", T.IntegerType())])).parquet(f"{path}/rows")
        return rows.where(F.col("slice").isin(differing)).select(key, F.struct(*columns).alias(name))

    both = side(old, "old").join(side(new, "new"), key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(key, change.alias("change"), *(F.col(f"new.{name}").alias(name) for name in columns))


def publish_changes(rows: DataFrame, base: str, next_base: str, key: str) -> DataFrame:
    """The changes of a table since the snapshot ``base``.

    The table is stored in ``next_base`` first, which is the base of the next run."""
    store_snapshot(rows, next_base, key)
    return changes_between(rows.sparkSession, base, next_base, key, rows.schema)
