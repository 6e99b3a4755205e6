"""Packing of token sequences of at most a fixed length, with few sequences.

Lengths are whole numbers below the capacity, so all packing decisions are made
on the histogram of lengths, whose size has a fixed bound.  Documents then take
their places by their rank among those of the same length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.frames import saved
from marketlens.llm.tokens import encoder

END_OF_TEXT = 0


class Run(NamedTuple):
    """Pieces of one length with ranks from ``first_rank``, ``per_bin`` to each of
    the neighbouring bins from ``first_bin``, one after another from ``offset``."""

    length: int
    first_rank: int
    first_bin: int
    per_bin: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> tuple[list[Run], int]:
    """Places for ``counts[length]`` pieces of each length, and the number of bins.

    Pieces above a third of the capacity fit at most twice into a bin: from the
    longest down, each takes the longest partner that still fits.  Shorter ones
    then go, longest first, into the tightest gap that holds them, and into new
    bins when there is none.  Bins that are filled alike are kept as one group.
    """
    left = {length: n for length, n in counts.items() if n}
    ranks: dict[int, int] = defaultdict(int)
    runs: list[Run] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free length: (first bin, bins)
    bins = 0

    def place(length: int, first_bin: int, n_bins: int, per_bin: int, gap: int) -> None:
        runs.append(Run(length, ranks[length], first_bin, per_bin, capacity - gap))
        ranks[length] += n_bins * per_bin
        if gap > per_bin * length:
            gaps[gap - per_bin * length].append((first_bin, n_bins))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= min(length, capacity - length) and left[x] > (x == length)), None)
            if partner is None:
                n, per_bin = left[length], 1
            elif partner == length:
                n, per_bin = left[length] // 2, 2
            else:
                n, per_bin = min(left[length], left[partner]), 1
            left[length] -= n * per_bin
            if partner in (None, length):
                place(length, bins, n, per_bin, capacity)
            else:
                left[partner] -= n
                runs.append(Run(length, ranks[length], bins, 1, 0))
                ranks[length] += n
                place(partner, bins, n, 1, capacity - length)
            bins += n
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        n = left[length]
        while n:
            gap = min((g for g, groups in gaps.items() if g >= length and groups), default=capacity)
            per_bin = gap // length
            if gap == capacity and not gaps[gap]:
                first_bin, n_bins = bins, -(-n // per_bin)
                bins += n_bins
            else:
                first_bin, n_bins = gaps[gap].pop()
            full = min(n_bins, n // per_bin)
            if full:
                place(length, first_bin, full, per_bin, gap)
                n -= full * per_bin
            if full < n_bins and n:  # the last bin takes what is left, the others keep their gap
                place(length, first_bin + full, 1, n, gap)
                n, full = 0, full + 1
            if full < n_bins:
                gaps[gap].append((first_bin + full, n_bins - full))
    return runs, bins


def pieces(docs: DataFrame, ranks_file: str, capacity: int) -> DataFrame:
    """The token ids of whole texts, each followed by the end token, in pieces.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).  Only texts
    above the capacity are cut; then the first piece takes the odd length.  A
    null text counts as empty; repeated rows are packed each time.
    """
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks_file)
        for part in parts:
            rows = []
            for doc, text in zip(part["doc_id"], part["text"], strict=True):
                ids = np.array([*encode(text or ""), END_OF_TEXT], "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                start = 0
                for k, end in enumerate(ends):
                    rows.append((doc, k, start, end - start, ids[start:end].tobytes()))
                    start = end
                if len(rows) >= 4000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack(rows: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Sequences are filled without gaps from offset 0.  All other columns are
    kept; a row's ``sequence_id`` and ``offset`` of before are replaced.
    """
    rows = rows.drop("sequence_id", "offset")
    # Ranks must not change between uses, so rows are saved with their part;
    # ranking inside a part keeps a very common length from meeting in one task.
    parts = saved(rows.select(F.struct("*").alias("row"), "length", F.spark_partition_id().alias("part")))
    sizes = saved(parts.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs, _ = plan(counts, capacity)
    table = pd.DataFrame(sorted(runs), columns=Run._fields).astype("int64")
    keys = (table["length"].to_numpy() << 44) | table["first_rank"].to_numpy()

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("part", "length").orderBy(F.lit(0))
    ranked = parts.withColumn("nth", F.row_number().over(own)).join(firsts, ["length", "part"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy("int64"), rank.to_numpy("int64")
        run = table.iloc[np.searchsorted(keys, (length << 44) | rank, "right") - 1]
        nth = rank - run["first_rank"].to_numpy()
        per_bin = run["per_bin"].to_numpy()
        return pd.DataFrame(
            {
                "sequence_id": run["first_bin"].to_numpy() + nth // per_bin,
                "offset": run["offset"].to_numpy() + nth % per_bin * length,
            }
        )

    placed = ranked.select("row", place("length", F.col("first") + F.col("nth") - 1).alias("place"))
    return placed.select("row.*", "place.*")
