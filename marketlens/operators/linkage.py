"""Records of one thing under slightly different names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.tables import materialize

# Characters that may be inserted, removed or replaced between two names.
EDITS = 2


def _piece(length: Column, number: int) -> tuple[Column, Column]:
    """Where a piece of a name starts, and its size, when it is cut into ``EDITS + 1`` even ones."""
    pieces = EDITS + 1
    return F.floor(length * number / pieces), F.floor(length * (number + 1) / pieces) - F.floor(length * number / pieces)


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of different rows of one ``block`` whose ``name`` differs by at most ``EDITS`` edits.

    ``names`` has ``node``, ``block`` and ``name``, each pair of the last two once.
    With two edits, one of three pieces of the shorter name is left whole in the other.
    Either no edit lies before the first piece or behind the last one, which then keeps its
    place from that end, or both have one and the middle piece moved by at most one place.
    So only names that share a piece in such a place are compared, and no pair is missed.
    """
    names = names.withColumn("length", F.length("name"))
    length = F.col("length")

    def key(shorter_length: Column, piece: int, shift: int = 0) -> Column:
        """Stands for a piece of a shorter name, and for the same text in a longer one."""
        start, size = _piece(shorter_length, piece)
        return F.xxhash64("block", shorter_length, F.lit(piece), F.substring("name", start + shift + 1, size))

    own = F.array(*(key(length, i) for i in range(EDITS + 1)))
    found = []
    for less in range(EDITS + 1):
        for i in range(EDITS + 1):
            start, size = _piece(length - less, i)
            for shift in range(max(-i, less - EDITS + i), min(i, less + EDITS - i) + 1):
                inside = (length >= less) & (start + shift >= 0) & (start + shift + size <= length)
                found.append(F.when(inside, key(length - less, i, shift)))
    inside_longer = F.array_distinct(F.array_compact(F.array(*found)))

    def side(letter: str, keys: Column) -> DataFrame:
        renamed = [F.col(c).alias(f"{c}_{letter}") for c in ("block", "name", "length")]
        return names.select(F.col("node").alias(letter), *renamed, F.explode(keys).alias("key"))

    # Spark's estimate leaves out that every name becomes many rows, so a broadcast could fill the driver.
    pairs = side("a", own).hint("merge").join(side("b", inside_longer), "key")
    pairs = pairs.where("block_a = block_b AND (length_a < length_b OR length_a = length_b AND a < b)")
    return pairs.where(F.levenshtein("name_a", "name_b", EDITS) >= 0).select("a", "b").distinct()


def groups(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the smallest node that links lead to, for every node of a link.

    Each round a node takes the smallest name that its neighbours have, then the one
    that this node has by now, so long chains need few rounds."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    named = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("first")).select("node", F.least("node", "first").alias("first"))
    while True:
        named = materialize(named)
        near = both.join(named.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("first").alias("near"))
        lower = named.join(near, "node").select("node", "first", F.least("first", "near").alias("new"))
        jumps = named.select(F.col("node").alias("new"), F.col("first").alias("jump"))
        lower = materialize(lower.join(jumps, "new").select("node", "first", F.least("new", "jump").alias("new")))
        if lower.where("new < first").isEmpty():
            return named
        named = lower.select("node", F.col("new").alias("first"))
