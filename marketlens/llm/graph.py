"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for links of two
    columns ``a`` and ``b`` of one type.  Nodes that are smallest have no row.

    Alternates two steps until nothing changes: each node hangs its larger
    neighbours, then its smaller ones, on the smallest it knows.  Minima combine
    before the shuffle, so a node with very many links doesn't load one task.
    """
    edges = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        roots = hung.groupBy("u").agg(F.min("v").alias("m"))
        rest = hung.join(roots, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(roots.select("u", F.col("m").alias("v")).union(rest).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Tells whether a step changed the edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
