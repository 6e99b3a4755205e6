"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut the same bytes.  Where a token of each ends at one byte, a
group ends; every token of one side in a group is linked with every token of the
other.  Counted over the corpus, links tell which ids of two vocabularies
correspond, for example to carry embeddings or token scores from one to the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import saved
from marketlens.llm.tokens import SPECIAL_TOKENS, encoder, ranks
from marketlens.operators.tables import broadcast_if_small

# Text that is encoded and aligned at a time; a longer text is taken alone.
CHUNK_CHARS = 100_000
# Tokens that are compared one by one before whole slices are.
FEW = 8
# Groups with more links are linked by their distinct ids.
LARGE_GROUP = 4096
# Linked id pairs whose counts are sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 500_000

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,times:long>>"


def matching_runs(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """``(i, j, n)`` for stretches in which ``a[i + k] == b[j + k]``, k < n, of two
    rising lists with one last value.  Together they hold every common value.

    While tokens match one to one, their places differ by a constant shift.  After
    a few equal ones, steps that double compare whole slices at that shift, then
    halve where they differ.  In between, the list that lags behind goes on until
    both meet, which gives the next shift.
    """
    a, b = [*a, -1], [*b, -2]  # never equal
    runs = []
    i = j = 0
    while i < len(a) - 1:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        first, shift, few = i, j - i, i + FEW
        i += 1
        while a[i] == b[i + shift]:
            i += 1
            if i == few:
                i += _equal_ahead(a, b, i, i + shift)
                break
        runs.append((first, j, i - first))
        j = i + shift
    return runs


def _equal_ahead(a: list[int], b: list[int], i: int, j: int) -> int:
    """How many values agree from places ``i`` and ``j`` on."""
    n, step, growing = 0, FEW, True
    while step:
        if a[i + n : i + n + step] == b[j + n : j + n + step]:
            n += step
            step = step * 2 if growing else step // 2
        else:
            step, growing = step // 2, False
    return n


class Vocabulary(NamedTuple):
    """One tokenizer: the ids of a text after a space, and what they stand for."""

    encode: Callable[[str], list[int]]
    entries: list[bytes]
    lengths: np.ndarray
    digits: np.ndarray  # the decimal id in ASCII, in eight bytes of which the last is zero


def _vocabulary(encode: Callable[[str], list[int]], entries: list[bytes]) -> Vocabulary:
    digits = np.array([b"%d" % i for i in range(len(entries))], "S8").view(np.uint64)
    return Vocabulary(encode, entries, np.array([len(x) for x in entries]), digits)


@lru_cache(maxsize=1)
def vocabularies(ranks_file: str, model_file: str) -> tuple[Vocabulary, Vocabulary]:
    """The byte-level BPE of a rank file and the subword model of a model file, for
    texts that begin with a space.  Strings of special tokens are ordinary text."""
    import sentencepiece

    by_id = {rank: token for token, rank in ranks(ranks_file).items()} | {i: s.encode() for s, i in SPECIAL_TOKENS.items()}
    encode = encoder(ranks_file, special=False)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
    return (
        _vocabulary(lambda text: encode(" " + text), [by_id.get(i, b"") for i in range(max(by_id) + 1)]),
        _vocabulary(model.encode, pieces),  # adds the space itself
    )


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each first one on, as many as its size says."""
    return np.arange(sizes.sum()) + np.repeat(firsts - _starts(sizes), sizes)


def align_texts(texts: list[str], va: Vocabulary, vb: Vocabulary) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Numbers ``n_a, n_b, n_groups, n_links`` of each text, its groups as text, and
    its distinct linked id pairs: rows ``text, a, b, times`` with their text's place.

    Texts without tokens, or whose tokens don't give back their bytes, have zeros.
    """
    numbers, groups = np.zeros((len(texts), 4), np.int64), [""] * len(texts)
    kept, ids_a, ids_b = [], [], []
    for i, text in enumerate(texts):
        whole = (" " + text).encode()
        a, b = (v.encode(text) if text else [] for v in (va, vb))
        if text and all(b"".join([v.entries[x] for x in ids]) == whole for ids, v in ((a, va), (b, vb))):
            kept.append(i)
            ids_a.append(a)
            ids_b.append(b)
    if not kept:
        return numbers, groups, np.zeros((0, 4), np.int64)
    # Texts of equal total length on both sides are aligned as one, so a group never leaves its text.
    n_a, n_b = (np.array([len(x) for x in ids]) for ids in (ids_a, ids_b))
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
    runs = np.array(matching_runs(np.cumsum(va.lengths[a]).tolist(), np.cumsum(vb.lengths[b]).tolist()))
    last_a, last_b = _ranges(runs[:, 0], runs[:, 2]), _ranges(runs[:, 1], runs[:, 2])
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    text_of = np.searchsorted(np.cumsum(n_a), last_a, side="right")
    links = size_a * size_b
    n_groups = np.bincount(text_of, minlength=len(kept))
    numbers[kept] = np.stack([n_a, n_b, n_groups, np.add.reduceat(links, _starts(n_groups))], axis=1)
    for i, text in zip(kept, _group_texts(a, b, size_a, size_b, n_a + n_b, va, vb)):
        groups[i] = text

    keys, times = _linked(a, b, last_a, last_b, text_of, len(va.entries), len(vb.entries))
    text, pair = np.divmod(keys, len(va.entries) * len(vb.entries))
    return numbers, groups, np.stack([np.array(kept)[text], *np.divmod(pair, len(vb.entries)), times], axis=1)


def _linked(a, b, last_a, last_b, text_of, n_a: int, n_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(text * n_a + a) * n_b + b`` of all links, rising, and how often each occurs."""
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    links = size_a * size_b
    single, large = links == 1, links > LARGE_GROUP
    several = ~single & ~large
    base = text_of * n_a
    keys = [(base[single] + a[last_a[single]]) * n_b + b[last_b[single]]]
    # Every token of one side with every one of the other.
    size_a, size_b, first_a, first_b = size_a[several], size_b[several], (last_a - size_a + 1)[several], (last_b - size_b + 1)[several]
    partners = np.repeat(size_b, size_a)
    of_a = np.repeat(a[_ranges(first_a, size_a)] + np.repeat(base[several], size_a), partners)
    keys.append(of_a * n_b + b[_ranges(np.repeat(first_b, size_a), partners)])
    keys, times = np.unique(np.concatenate(keys), return_counts=True)
    if not large.any():
        return keys, times
    # Large groups by their distinct ids.
    keys, times, before_a, before_b = [keys], [times], np.append(-1, last_a), np.append(-1, last_b)
    for g in np.flatnonzero(large):
        xs, x_times = np.unique(a[before_a[g] + 1 : last_a[g] + 1], return_counts=True)
        ys, y_times = np.unique(b[before_b[g] + 1 : last_b[g] + 1], return_counts=True)
        keys.append(np.add.outer((base[g] + xs) * n_b, ys).ravel())
        times.append(np.outer(x_times, y_times).ravel())
    keys, times = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(keys)
    keys, firsts = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(times[order], firsts)


def _group_texts(a, b, size_a, size_b, n_tokens, va: Vocabulary, vb: Vocabulary) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, with decimal ids."""
    out = np.empty(len(a) + len(b), np.uint64)
    separators = np.full(len(out), ord(","), np.uint8)
    for ids, sizes, before, end, v in (
        (a, size_a, _starts(size_b), "|", va),
        (b, size_b, np.cumsum(size_a), ";", vb),
    ):
        places = np.arange(len(ids)) + np.repeat(before, sizes)
        out[places] = v.digits[ids]
        separators[places[np.cumsum(sizes) - 1]] = ord(end)
    last = np.cumsum(n_tokens) - 1
    separators[last] = 0
    characters = out.view(np.uint8).reshape(-1, 8)
    characters[:, 7] = separators
    filled = characters.ravel() != 0
    text = characters.ravel()[filled].tobytes().decode("ascii")
    ends = np.cumsum(np.add.reduceat(filled, 8 * np.append(0, last[:-1] + 1), dtype=np.int64)).tolist()
    return [text[start:end] for start, end in zip([0, *ends], ends)]


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and chars + len(text) > CHUNK_CHARS:
            yield start, i
            start, chars = i, 0
        chars += len(text)
    if texts:
        yield start, len(texts)


def align(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Groups and links of the tokens of every text, with a number ``row`` of its own.

    ``groups`` lists the ids of both tokenizers group by group, ``links`` the
    distinct linked id pairs and how often each occurs.  Null and empty texts, and
    texts that a tokenizer changes, have zeros, empty ``groups`` and no links.
    Repeated rows and null ids stay rows of their own; no rows give no rows.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        va, vb = vocabularies(ranks_file, model_file)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for start, end in _chunks(texts):
                numbers, groups, links = align_texts(texts[start:end], va, vb)
                offsets = np.searchsorted(links[:, 0], np.arange(end - start + 1))
                pairs = pa.StructArray.from_arrays(
                    [pa.array(links[:, 1], pa.int32()), pa.array(links[:, 2], pa.int32()), pa.array(links[:, 3])], ["a", "b", "times"]
                )
                columns = [
                    *(batch.column(name).slice(start, end - start) for name in ("row", "doc_id")),
                    *map(pa.array, numbers.T),
                    pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(aligned, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, in how many texts they are linked (``docs``), and whether no other ``b`` has more with that ``a`` (``best``)."""
    counts = saved(aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count(F.lit(1)).alias("docs")))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def with_agreement(aligned: DataFrame) -> DataFrame:
    """Adds how well a text's links agree with the corpus: ``n_best``, its links with
    the most frequent partner of their ``a``, and ``count_sum``, the counts of all its links.

    ``aligned`` is read several times, so it should be a saved table.
    """
    counts = broadcast_if_small(pair_counts(aligned), BROADCAST_PAIRS)
    links = aligned.select("row", F.inline("links")).join(counts, ["a", "b"])
    sums = links.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
    )
    return aligned.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
