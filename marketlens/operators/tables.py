"""Generic table operators: filters, previews, counts, unions, flattening."""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir

# Largest derived table broadcast to every task after its size is checked.
BROADCAST_ROWS = 100_000


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value exactly; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def first_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """A stable preview: the first ``n`` rows in the given total order.

    Spark plans ``orderBy().limit()`` as a per-partition top-n followed by a
    single merge of at most ``n`` rows per partition.
    """
    return df.orderBy(*order).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows and whether there are none."""
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        "n", (F.col("n") == 0).alias("is_empty")
    )


def union_by_position(*dfs: DataFrame) -> DataFrame:
    """All rows of the tables, columns matched by position, duplicates kept."""
    return reduce(DataFrame.union, dfs)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a table once and save it to the shared checkpoint folder, so
    later uses read it back instead of recomputing its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A derived table (such as per-group totals) for joining back.

    The table is computed once and saved to the shared checkpoint folder,
    then its rows are counted: within ``max_rows`` it is marked for
    broadcast, so the big side of the join is never shuffled on a possibly
    skewed key; beyond it the planner's shuffle join (with adaptive skew
    splitting) takes over."""
    saved = materialize(df)
    return F.broadcast(saved) if saved.count() <= max_rows else saved


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep a table that is used more than once for the length of a block,
    spilling to disk when memory is short, then release it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
