"""Nearest neighbours by largest inner product, from counted hash collisions.

Each of many random projections keeps the vectors in its own sorted array.  A
window around the query's value holds the vectors that collide with it there; near
vectors collide in more arrays than far ones.  Those that collide often enough are
compared with the query itself, and the windows widen until the neighbours found are
nearer than anything that the windows could have missed.

Spark deals vectors into segments and queries into blocks of bounded size; every
pair of the two is one group, and the best of all segments are merged.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.frames import saved
from marketlens.llm.vectors import dimensions, matrix, usable

SEGMENT_VECTORS, BLOCK_QUERIES = 16_384, 2048
# Vectors whose arrays are searched at a time, and queries that share a pass over them.
INDEXED, TOGETHER = 8192, 16
# Sorted arrays, and the places in each at which windows can end.
PROJECTIONS, STOPS = 128, 64
# How often a vector at the searched distance collides, and how many standard
# deviations below that count the threshold lies: 95 of 100 such vectors pass it.
COLLISION, MARGIN = 0.8, 1.65
HALF_WINDOW = NormalDist().inv_cdf((1 + COLLISION) / 2)
THRESHOLD = math.floor(PROJECTIONS * COLLISION - MARGIN * math.sqrt(PROJECTIONS * COLLISION * (1 - COLLISION)))
# Vectors compared with every query to choose its first searched distance, and its growth.
SAMPLED, GROWTH = 512, 1.25
# Greatest error of a quick inner product, as a share of the product of both lengths.
ROUNDING = 1e-9

FOUND = "query_id long, vec_id long, score double"


class Arrays:
    """The sorted arrays of some vectors.

    Vectors get one more component that makes them all equally long, and queries
    are scaled to that length.  The nearest vector is then the one of largest inner
    product.  Of each array, the vectors before every stop are kept as a bit set, so
    a window is the difference of two sets.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: np.ndarray) -> None:
        self.ids, self.vectors, self.projections = ids, vectors, projections
        squares = (vectors**2).sum(axis=1)
        self.length = math.sqrt(squares.max())
        rest = np.sqrt(np.maximum(self.length**2 - squares, 0))
        values = np.column_stack([vectors, rest]) @ projections
        order = values.argsort(axis=0)
        gap = -(-len(ids) // STOPS)
        self.stops = np.take_along_axis(values, order[::gap], axis=0)
        stop_of = np.empty(values.shape, np.uint8)
        np.put_along_axis(stop_of, order, (np.arange(len(ids)) // gap).astype(np.uint8)[:, None], axis=0)
        before = np.zeros((PROJECTIONS, STOPS + 1, -(-len(ids) // 64) * 8), np.uint8)
        for stop in range(1, STOPS + 1):
            bits = np.packbits(stop_of.T < stop, axis=1, bitorder="little")
            before[:, stop, : bits.shape[1]] = bits
        self.before = before.view(np.uint64)
        self.everything = self.before[0, STOPS]

    def colliding(self, queries: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """A bit set for each scaled query: vectors in at least THRESHOLD of its windows."""
        centres, half = queries @ self.projections[:-1], HALF_WINDOW * distance[:, None]
        first, last = np.empty(centres.shape, np.int64), np.empty(centres.shape, np.int64)
        for p, stops in enumerate(self.stops.T):
            first[:, p] = np.searchsorted(stops, centres[:, p] - half[:, 0]) - 1
            last[:, p] = np.searchsorted(stops, centres[:, p] + half[:, 0], side="right")
        each = np.arange(PROJECTIONS)
        windows = self.before[each, last] ^ self.before[each, np.maximum(first, 0)]
        return at_least(THRESHOLD, counted(windows))

    def promising(self, colliding: np.ndarray, query_id: int, query: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Which members of a bit set can be among the best of a query, given the scores of its best so far."""
        some = np.flatnonzero(np.unpackbits(colliding.view(np.uint8), bitorder="little"))
        some = some[self.ids[some] != query_id]
        scores = self.vectors[some] @ query
        least = np.partition(np.concatenate([best, scores]), -len(best))[-len(best)]
        # A product of a matrix rounds equal vectors differently, so those just below stay in.
        return some[scores >= least - ROUNDING * self.length * math.sqrt(query @ query)]


def counted(sets: np.ndarray) -> list[np.ndarray]:
    """How many of the bit sets along axis 1 (a power of two) hold each member, as the
    binary digits of the count, lowest first: halves are added digit by digit."""
    digits = [sets]
    while digits[0].shape[1] > 1:
        half, sums, carry = digits[0].shape[1] // 2, [], None
        for digit in digits:
            x, y = digit[:, :half], digit[:, half:]
            total, over = x ^ y, x & y
            if carry is not None:
                over |= total & carry
                total ^= carry
            sums.append(total)
            carry = over
        digits = [*sums, carry]
    return [digit[:, 0] for digit in digits]


def at_least(threshold: int, digits: list[np.ndarray]) -> np.ndarray:
    """The members whose count reaches the threshold."""
    reached = ~np.zeros_like(digits[0])
    for place, digit in enumerate(digits):
        reached = digit & reached if threshold >> place & 1 else digit | reached
    return reached


class Best:
    """The ``k`` best vectors of every query so far: ids and falling scores, minus infinity where there are fewer."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.ids = np.zeros((n_queries, k), np.int64)
        self.scores = np.full((n_queries, k), -np.inf)

    def add(self, queries: np.ndarray, places: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Ranks new vectors of some queries, given by their places among these."""
        k = self.scores.shape[1]
        better = scores >= self.scores[queries, -1][places]
        places = np.concatenate([np.repeat(np.arange(len(queries)), k), places[better]])
        ids = np.concatenate([self.ids[queries].ravel(), ids[better]])
        scores = np.concatenate([self.scores[queries].ravel(), scores[better]])
        order = np.lexsort((ids, -scores, places))
        first = np.searchsorted(places[order], np.arange(len(queries)))
        kept = order[first[:, None] + np.arange(k)]
        self.ids[queries], self.scores[queries] = ids[kept], scores[kept]


def search(arrays: Arrays, query_ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Adds the vectors of the arrays that are among the best of any query.

    Windows start at the distance of the last neighbour known so far.  Where there are too
    few, they start where a sample of the vectors lets expect it.  They grow until they
    reach as far as the last neighbour found.
    """
    lengths = np.sqrt((queries**2).sum(axis=1))
    scaled = queries * (arrays.length / lengths)[:, None]
    greatest = 2 * arrays.length

    def distance(scores: np.ndarray) -> np.ndarray:
        """Of the vectors with these scores; negative if no vector here can be as near."""
        square = 2 * arrays.length * (arrays.length - scores / lengths)
        return np.sign(square) * np.sqrt(np.abs(square))

    def last_distance() -> np.ndarray:
        return distance(best.scores[:, -1])

    needed = last_distance()
    sample = arrays.vectors[:: -(-len(arrays.ids) // SAMPLED)]
    # Besides the share of the neighbours, one more: the query itself can be in the sample.
    rank = min(len(sample), math.ceil(best.scores.shape[1] * len(sample) / len(arrays.ids)) + 1)
    expected = distance(np.partition(queries @ sample.T, -rank, axis=1)[:, -rank])
    reach = np.where(needed <= greatest, needed, np.clip(expected, 0, greatest))
    seen = np.zeros((len(queries), len(arrays.everything)), np.uint64)
    waiting = np.flatnonzero(needed >= 0)
    while len(waiting):
        for start in range(0, len(waiting), TOGETHER):
            some = waiting[start : start + TOGETHER]
            near = arrays.colliding(scaled[some], reach[some])
            near[reach[some] >= greatest] = arrays.everything
            new = near & ~seen[some]
            seen[some] |= near
            found = [arrays.promising(bits, query_ids[q], queries[q], best.scores[q]) for bits, q in zip(new, some)]
            place, vector = np.repeat(np.arange(len(some)), [len(x) for x in found]), np.concatenate(found)
            best.add(some, place, arrays.ids[vector], (arrays.vectors[vector] * queries[some[place]]).sum(axis=1))
        waiting = waiting[(last_distance()[waiting] > reach[waiting]) & (reach[waiting] < greatest)]
        reach[waiting] *= GROWTH


def search_segment(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of a segment for each query of a block."""
    if not len(vectors) or not len(queries):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    (ids, values), (query_ids, wanted) = (
        (t.column("vec_id").to_numpy(), matrix(t.column("embedding").combine_chunks()).astype(np.float64)) for t in (vectors, queries)
    )
    projections = np.random.default_rng(0).standard_normal((values.shape[1] + 1, PROJECTIONS))
    best = Best(len(queries), k)
    # Vectors of similar length go together, so short ones don't look alike beside long ones.
    order = np.argsort(-(values**2).sum(axis=1), kind="stable")
    for start in range(0, len(order), INDEXED):
        some = order[start : start + INDEXED]
        search(Arrays(ids[some], values[some], projections), query_ids, wanted, best)
    query, rank = np.nonzero(np.isfinite(best.scores))
    return pa.table({"query_id": query_ids[query], "vec_id": best.ids[query, rank], "score": best.scores[query, rank]})


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` vectors with
    the largest inner product with each query, itself left out; equal scores by rising id.

    Vectors that are null, empty, zero or hold null or non-finite components take no
    part, nor do rows without ``vec_id``; of rows with one id, the smallest vector counts.
    With fewer than ``k`` others, all are returned.
    """
    taking_part = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.where(taking_part).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("is_query"))
    rows = saved(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("is_query").alias("is_query")))
    dimensions(rows, "embedding")
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    segments, blocks = -(-n // SEGMENT_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    part = F.xxhash64("vec_id")

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        return table.select("vec_id", "embedding", F.pmod(part, F.lit(n_own)).cast("int").alias(own), every).groupBy("segment", "block")

    held = dealt(rows, "segment", segments, "block", blocks)
    asked = dealt(rows.where("is_query"), "block", blocks, "segment", segments)
    found = held.cogroup(asked).applyInArrow(lambda left, right: search_segment(left, right, k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
