"""Removal of long strings that occur more than once in a corpus.

A string of ``length`` bytes repeats when its suffix has an equal neighbour in
the order of all suffixes cut at that length.  That order is built one bucket at
a time, and two things keep it small.  Places at a difference cover, a set that
any two shifts of a text have in common, are settled first: a repeated string
holds a cover place whose own, shorter string repeats.  Only suffixes next to
such a place are then sorted.  And suffixes travel as 64-bit names of their
bytes, so that equal ones still stand together however long the tie.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import saved
from marketlens.session import fresh_path

# Text that is handled at once, and names that meet in a bucket.
BLOCK_BYTES, BUCKET_BYTES = 4 << 20, 16 << 20


@lru_cache
def difference_cover(length: int) -> tuple[int, tuple[int, ...]]:
    """A period below two thirds of the length, and places in it whose differences
    give every number below the period.

    With a prime q and period q*q + q + 1, the zeros of a longest recurring
    sequence of order 3 modulo q are such places, and only q + 1.
    """
    primes = [q for q in range(2, int(length**0.5) + 2) if all(q % p for p in range(2, q))]
    q = max(q for q in primes if 3 * (q * q + q + 1) <= 2 * length)
    period = q * q + q + 1
    for a, b, c in product(range(q), range(q), range(1, q)):
        sequence = [0, 0, 1]
        while len(sequence) < period:
            sequence.append((a * sequence[-1] + b * sequence[-2] + c * sequence[-3]) % q)
        places = tuple(i for i, x in enumerate(sequence) if x == 0)
        if len(places) == q + 1 and len({(x - y) % period for x in places for y in places}) == period:
            return period, places
    raise ValueError(f"no cover for {length}")


def names(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """64-bit names of the strings of ``length`` bytes that start at the places."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    out = np.empty(len(at), np.uint64)
    for i in range(0, len(at), 1 << 15):
        part = at[i : i + (1 << 15)]
        name = np.full(len(part), length, np.uint64)
        for k in sorted({*range(0, length - 7, 8), length - 8}):
            name = (name ^ eights[part + k]) * np.uint64(0x9E3779B97F4A7C15)
            name ^= name >> np.uint64(29)
        out[i : i + len(part)] = name * np.uint64(0xD6E8FEB86659FD93)
    return out


def _shortened(found: np.ndarray, bits: int) -> np.ndarray:
    """Names cut to their bucket and 32 bits more: enough to rule most places out."""
    return found & ~np.uint64((1 << (32 - bits)) - 1)


class Block:
    """Some whole texts, one after another, and where strings may start in them."""

    def __init__(self, data: bytes, lengths: np.ndarray, length: int):
        self.data = np.frombuffer(data, np.uint8)
        self.lengths, self.length = lengths, length
        self.first = np.cumsum(lengths) - lengths
        self.period, self.cover = difference_cover(length)

    def cover_places(self) -> np.ndarray:
        """Places of the cover, counted from the start of each text, with room for their string."""
        longest = int(self.lengths.max(initial=0))
        pattern = np.add.outer(np.arange(0, longest, self.period), self.cover).ravel()
        room = np.searchsorted(pattern, self.lengths - (self.length - self.period), "left")
        text = np.repeat(np.arange(len(room)), room)
        return self.first[text] + pattern[np.arange(len(text)) - np.repeat(np.cumsum(room) - room, room)]

    def cover_names(self) -> np.ndarray:
        return names(self.data, self.cover_places(), self.length - self.period + 1)

    def starts(self, repeated: np.ndarray) -> np.ndarray:
        """Places whose string holds one of the repeated cover places' strings."""
        return np.flatnonzero(self._covered(repeated - self.period + 1, repeated + 1) & self._has_room())

    def _has_room(self) -> np.ndarray:
        room = np.zeros(len(self.data) + 1, np.int32)
        fits = self.lengths >= self.length
        room[self.first[fits]] += 1
        np.subtract.at(room, self.first[fits] + self.lengths[fits] - self.length + 1, 1)
        return np.cumsum(room[:-1]) > 0

    def _covered(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Bytes inside any of the ranges."""
        edges = np.bincount(begin.clip(0), minlength=len(self.data) + 1)
        edges -= np.bincount(end, minlength=len(self.data) + 1)
        return np.cumsum(edges[:-1]) > 0

    def removed(self, starts: np.ndarray) -> np.ndarray:
        return self._covered(starts, starts + self.length)


def _publish(block: int, found: np.ndarray, bits: int, kind: str) -> pd.DataFrame:
    """The distinct names of a block by bucket, and which occur in it twice or more."""
    distinct, counts = np.unique(found, return_counts=True)
    # Only buckets that have names are visited: a large corpus has many more than a block fills.
    buckets, first = np.unique(distinct >> np.uint64(64 - bits), return_index=True)
    rows = []
    for bucket, a, b in zip(buckets.tolist(), first, np.append(first[1:], len(distinct))):
        kept = distinct[a:b] if kind == "<u8" else distinct[a:b] >> np.uint64(32 - bits)
        rows.append((bucket, block, kept.astype(kind).tobytes(), np.packbits(counts[a:b] > 1).tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "block", "names", "twice"])


_PUBLISHED = "bucket int, block long, names binary, twice binary"


def _repeated(published: DataFrame, kind: str) -> DataFrame:
    """For each block, bucket by bucket, which of its names occur more than once."""

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(names, kind) for names in group["names"]]
        twice = [np.unpackbits(np.frombuffer(t, np.uint8), count=len(p)) for t, p in zip(group["twice"], parts, strict=True)]
        every = np.sort(np.concatenate([*parts, *(p[t > 0] for p, t in zip(parts, twice, strict=True))]))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])

        def flags(part: np.ndarray) -> bytes:
            at = np.searchsorted(repeated, part)
            hit = np.zeros(len(part), bool) if not len(repeated) else repeated[at.clip(0, len(repeated) - 1)] == part
            return np.packbits(hit).tobytes()

        return pd.DataFrame({"block": group["block"], "bucket": group["bucket"], "n": [len(p) for p in parts], "flags": [flags(p) for p in parts]})

    flags = published.groupBy("bucket").applyInPandas(settle, "block long, bucket int, n int, flags binary")
    return flags.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "n", "flags"))).alias("flags"))


def _hits(found: np.ndarray, flags) -> np.ndarray:
    """Which of a block's names are flagged."""
    if flags is None or not len(flags):
        return np.zeros(len(found), bool)
    by_name = np.concatenate([np.unpackbits(np.frombuffer(f["flags"], np.uint8), count=f["n"]) for f in flags])
    return by_name[np.unique(found, return_inverse=True)[1]] > 0


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every text without the bytes of strings that also start somewhere else.

    A byte goes when it lies in a string of ``length`` bytes (UTF-8, 11 at
    least) that starts at another place too, in the same text or any other;
    overlaps count, and no string crosses texts.  Returns a row for each row of
    ``docs``: ``doc_id``, ``n_bytes``, ``removed`` (begin and end of each run of
    removed bytes) and ``kept``, the bytes that remain.  A null text is empty.
    """
    spark = docs.sparkSession

    def gather(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, n = TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0
        for part in parts:
            for doc, text in zip(part["doc_id"], part["text"].fillna(""), strict=True):
                ids.append(doc)
                texts.append(text.encode("utf-8"))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block_row(task << 32 | n, ids, texts)
                    ids, texts, size, n = [], [], 0, n + 1
        if ids:
            yield block_row(task << 32 | n, ids, texts)

    def block_row(block: int, ids: list, texts: list[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"block": [block], "ids": [ids], "lengths": [[len(t) for t in texts]], "text": [b"".join(texts)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInPandas(gather, f"block long, ids array<{kind}>, lengths array<long>, text binary")
    # Bucketed by block, the text is written once and never shuffled; what is
    # found out about a block comes to it.
    table = f"blocks_{fresh_path(spark, 'x')[-12:]}"
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(partitions, "block").option("path", fresh_path(spark, "blocks")).option("compression", "zstd").saveAsTable(table)
    blocks = spark.table(table)
    total = blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(5, (total // BUCKET_BYTES).bit_length())

    def cover(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                yield _publish(row.block, _shortened(Block(row.text, row.lengths, length).cover_names(), bits), bits, "<u4")

    def suffixes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                block = Block(row.text, row.lengths, length)
                places = block.cover_places()[_hits(_shortened(block.cover_names(), bits), row.flags)]
                yield _publish(row.block, names(block.data, block.starts(places), length), bits, "<u8")

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                block = Block(row.text, row.lengths, length)
                places = block.cover_places()[_hits(_shortened(block.cover_names(), bits), row.flags)]
                starts = block.starts(places)
                gone = block.removed(starts[_hits(names(block.data, starts, length), row.found)])
                yield from results(row.ids, block, gone)

    def results(ids: list, block: Block, gone: np.ndarray) -> Iterator[pd.DataFrame]:
        out = []
        for doc, first, size in zip(ids, block.first, block.lengths, strict=True):
            mask = gone[first : first + size]
            edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
            kept = block.data[first : first + size][~mask].tobytes()
            out.append((doc, size, [{"begin": a, "end": b} for a, b in edges.tolist()], kept))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "removed", "kept"])

    flags = saved(_repeated(blocks.select("block", "lengths", "text").mapInPandas(cover, _PUBLISHED), "<u4"))
    flagged = blocks.join(flags, "block", "left")
    found = _repeated(flagged.select("block", "lengths", "text", "flags").mapInPandas(suffixes, _PUBLISHED), "<u8")
    found = found.withColumnRenamed("flags", "found")
    return flagged.join(found, "block", "left").mapInPandas(
        cut, f"doc_id {kind}, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary"
    )
