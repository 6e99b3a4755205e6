"""Near duplicates by SimHash fingerprints compared on bit planes."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import saved
from marketlens.llm.graph import components

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42
# Fingerprints of one bucket that meet in a task; larger buckets are split.
BUCKET_ROWS = 8192
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_ALL = np.uint64(2**64 - 1)
_ONE = np.uint64(1)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is in over half of the shingles' XXH64.

    Words are runs without ASCII white space, A-Z lower-cased.  Fewer words than
    a shingle has make one shingle; no words give 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words), initial=0))
    starts = ends[: max(1, len(words) - shingle_words + 1)]
    lasts = ends[min(shingle_words, len(words)) :]
    hashes = np.array([xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, lasts, strict=True)], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    counts = bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text as a signed long; a null text has no words."""

    @F.pandas_udf("long")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            found = [fingerprint(text, shingle_words) for text in part.fillna("")]
            yield pd.Series(np.array(found, np.uint64).view(np.int64))

    return of(text)


def close_lanes(planes: np.ndarray, words: np.ndarray, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Compares each query with the 64 fingerprints of its word of the bit planes.

    ``planes[k][w]`` holds bit k of fingerprints 64 w to 64 w + 63.  Returns the
    positions of queries with a hit, and for each a word whose set bits are the
    fingerprints that differ in at most ``distance`` bits.

    Distances are counted for 64 fingerprints at once, one bit of the counters
    to a word.  They start so high that passing the distance overflows, and
    blocks in which every counter has overflowed are abandoned.
    """
    bits = max(1, distance.bit_length())
    at = np.arange(len(queries))
    start = 2**bits - 1 - distance
    counter = [np.full(len(queries), _ALL if start >> b & 1 else 0, np.uint64) for b in range(bits)]
    over = np.zeros(len(queries), np.uint64)

    def differing(k: int) -> np.ndarray:
        return planes[k][words] ^ (np.uint64(0) - (queries >> np.uint64(k) & _ONE))

    for k in range(0, 64, 2):
        a, b = differing(k), differing(k + 1)
        low = counter[0] ^ a
        carry = (counter[0] & a) | (low & b)  # three bits added without waiting for the carry
        counter[0] = low ^ b
        for i in range(1, bits):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        over |= carry
        if k % 8 == 6:
            alive = np.flatnonzero(over != _ALL)
            if len(alive) < 0.8 * len(over):
                at, words, queries, over = at[alive], words[alive], queries[alive], over[alive]
                counter = [c[alive] for c in counter]
    hit = over != _ALL
    return at[hit], ~over[hit]


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """The bits of a multiple of 64 fingerprints, stored vertically."""
    return np.stack(
        [np.packbits((prints >> np.uint64(k) & _ONE).astype(np.uint8), bitorder="little").view("<u8") for k in range(64)]
    )


def local_links(groups: np.ndarray, prints: np.ndarray, distance: int, block: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close fingerprints of each group, at most one a row.

    ``groups`` is sorted.  Returns rows and, for each, a row of its component.
    """
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[first, len(groups)])
    n_words = -(-sizes // 64)
    word_of_group = np.cumsum(n_words) - n_words
    group_of_row = np.repeat(np.arange(len(first)), sizes)
    lane = np.arange(len(groups)) - first[group_of_row] + 64 * word_of_group[group_of_row]
    row_at = np.full(64 * n_words.sum(), -1)
    row_at[lane] = np.arange(len(groups))
    padded = np.zeros(len(row_at), np.uint64)
    padded[lane] = prints
    planes = bit_planes(padded)

    label = np.arange(len(groups))
    words_of_row = n_words[group_of_row]
    row_ends = np.cumsum(words_of_row)
    done = 0
    while done < len(groups):
        upto = max(done + 1, int(np.searchsorted(row_ends, (row_ends[done - 1] if done else 0) + block, "right")))
        rows = np.repeat(np.arange(done, upto), words_of_row[done:upto])
        nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
        words = word_of_group[group_of_row[rows]] + nth
        at, lanes = close_lanes(planes, words, prints[rows], distance)
        hit, bit = np.nonzero(np.unpackbits(lanes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64))
        a, b = rows[at[hit]], row_at[64 * words[at[hit]] + bit]
        a, b = a[b > a], b[b > a]  # also drops the padding
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            if (low == high).all():
                break
            np.minimum.at(label, high, low)
            label = label[label]
        done = upto
    while (label[label] != label).any():
        label = label[label]
    linked = np.flatnonzero(label != np.arange(len(label)))
    return linked, label[linked]


def close_links(prints: DataFrame, distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within
    the distance, directly or through others that are.

    With the bits cut into n parts, close fingerprints agree in n - distance of
    them, so those that agree in such a choice of parts meet in a bucket.  More
    rows get more parts, which keeps buckets small; a bucket that is large all
    the same is dealt out so that any two of its rows still meet.
    """
    count = prints.count()
    parts = distance + 1
    while parts < 2 * distance and count >> (64 * (parts - distance) // parts) > 1000:
        parts += 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [
        sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in chosen) for chosen in combinations(range(parts), parts - distance)
    ]
    signed = [mask - (mask >> 63 << 64) for mask in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    sizes = keyed.groupBy("part", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shares = F.ceil(F.col("n") / bucket_rows).cast("int")
    share = F.pmod(F.xxhash64("fingerprint"), F.col("shares")).cast("int")
    met = (
        keyed.join(sizes, ["part", "bits"])
        .withColumn("shares", shares)
        .withColumn("share", share)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select("part", "bits", F.least("share", "other").alias("i"), F.greatest("share", "other").alias("j"), "fingerprint")
        .withColumn("bucket", F.xxhash64("part", "bits", "i", "j"))
        .select("bucket", "fingerprint")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"bucket": [], "fingerprint": []}, dtype="int64")
        for batch in _with_end(batches):
            if batch is not None:
                held = pd.concat([held, batch]) if len(held) else batch
            buckets = held["bucket"].to_numpy()
            # The last bucket may go on in the next batch.
            whole = len(held) if batch is None else int(np.searchsorted(buckets, buckets[-1]))
            if whole:
                values = held["fingerprint"].to_numpy()[:whole]
                rows, roots = local_links(buckets[:whole], values.view(np.uint64), distance)
                yield pd.DataFrame({"a": values[rows], "b": values[roots]})
                held = held.iloc[whole:]

    return met.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(link, "a long, b long")


def _with_end(batches: Iterator) -> Iterator:
    """The batches that have rows, then None."""
    yield from (batch for batch in batches if len(batch))
    yield None


def near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Rows with a long ``fingerprint``, and the group that each belongs to.

    Adds ``component_id``, the smallest ``doc_id`` reachable over fingerprints
    that differ in at most ``distance`` bits, and ``kept``, true for one row of
    each group: that of the smallest id, null ids last.  Columns of those names
    are replaced, all others are kept.  No rows give no rows.
    """
    docs = docs.drop("component_id", "kept")
    docs = saved(docs.select(F.struct("*").alias("doc"), "fingerprint", F.monotonically_increasing_id().alias("row")))
    rank = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id"), F.col("row"))
    prints = saved(docs.groupBy("fingerprint").agg(F.min(rank).alias("first")))
    groups = components(close_links(prints.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    grouped = saved(
        prints.join(groups, "fingerprint", "left").select(
            "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
        )
    )
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    found = grouped.drop("first").join(firsts, "component").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("kept_row")
    )
    return docs.join(found, "fingerprint").select(
        "doc.*", "component_id", (F.col("row") == F.col("kept_row")).alias("kept")
    )
