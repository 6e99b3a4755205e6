"""Vectors compressed to one byte per part, by codebooks learnt from all of them.

Components become whole numbers, so distances and codebooks are exact and do not
depend on how Spark splits the table.  A vector is cut into equal parts; each part is
replaced by the number of the nearest entry of its codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.vectors import dimensions, matrix, usable
from marketlens.operators.tables import broadcast_if_small

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
# Whole components beyond this would overflow sums of squares.
LARGEST = 2**26


def whole(vectors: np.ndarray) -> np.ndarray:
    """``floor(1024 x)`` of every component, exactly."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} are too large to compress")
    return scaled.astype(np.int64)


def nearest_entries(values: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of a codebook for every row, the first of equal ones, and its squared distance.

    Each dimension has a dictionary of its distinct values.  Their squared
    differences to all entries are tabulated once, so that a distance is the sum of
    one table row per dimension, picked by the dictionary codes.
    """
    largest = max(np.abs(values).max(initial=0), np.abs(book).max(initial=0))
    kind = np.int32 if 4 * int(largest) ** 2 * book.shape[1] < 2**31 else np.int64
    distances = np.zeros((len(values), len(book)), kind)
    for column, entries in zip(values.T, book.T):
        dictionary, codes = np.unique(column, return_inverse=True)
        distances += ((dictionary[:, None] - entries) ** 2).astype(kind)[codes]
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(found)), found].astype(np.int64)


def _with_sums(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Per part and entry, how many parts it is nearest to and their sums by component."""
    parts, _, width = books.shape
    names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(books.shape[:2], np.int64)
        sums = np.zeros(books.shape, np.int64)
        for batch in filter(len, batches):
            for p, values in enumerate(np.split(whole(matrix(batch.column(0))), parts, axis=1)):
                found, _ = nearest_entries(values, books[p])
                counts[p] += np.bincount(found, minlength=len(counts[p]))
                np.add.at(sums[p], found, values)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (part, entry, counts[part, entry], *sums[part, entry].T)], names
        )

    sent = vectors.mapInArrow(summed, ", ".join(f"{name} long" for name in names))
    return sent.groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in names[2:]))


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and component, from the ``embedding`` of all rows.

    They start as the vectors of the smallest ``vec_id`` (of equal ids, the smaller
    vector; null ids last).  Each round replaces an entry by the mean, rounded down,
    of the parts nearest to it; one without any stays.  Only sums per entry reach
    the driver.  Vectors that are null, empty or hold null or non-finite components
    take no part; without any other the codebooks are empty.
    """
    kept = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    size = dimensions(kept, "embedding")
    if size % parts:
        raise ValueError(f"{size} components cannot be cut into {parts} equal parts")
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = whole(np.array([row["embedding"] for row in first], np.float64).reshape(len(first), parts, -1)).transpose(1, 0, 2)
    for _ in range(rounds):
        new = books.copy()
        for part, entry, n, *sums in _with_sums(kept.select("embedding"), books).collect():
            new[part, entry] = np.array(sums) // n
        books = new
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (a byte per part) and ``error`` (the squared
    distances of all parts) of every vector that :func:`fit` takes."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = np.split(whole(matrix(batch.column("embedding"))), len(books), axis=1)
            found, errors = zip(*(nearest_entries(*pair) for pair in zip(values, books)))
            codes = np.stack(found, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(sum(errors))],
                ["vec_id", "label", "code", "error"],
            )

    kept = vectors.where(usable(F.col("embedding"))).select("vec_id", "label", "embedding")
    kinds = dict(kept.dtypes)
    return kept.mapInArrow(coded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def with_label_error(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the errors of all vectors of a label; null is a label of its own."""
    sums = broadcast_if_small(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(sums, coded["label"].eqNullSafe(sums["of_label"])).drop("of_label")


def digest(books: np.ndarray) -> str:
    """The SHA-256 of all components by part, entry and place, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
