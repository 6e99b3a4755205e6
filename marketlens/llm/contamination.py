"""Benchmark passages in documents, also when a few characters were changed.

A passage may start at any byte of an item.  A passage and its near copy share
many character q-grams at almost the same offset: with k edits at least
``length + 1 - q (k + 1)``, all on neighbouring diagonals.  Sliding over the shared
q-grams in overlapping bands of diagonals leaves few passages, and those are
aligned with the text inside their band.  Short items are searched as whole
strings between word boundaries.

Runs of one blank or sign count as one: indented code or a drawn line would
otherwise share q-grams with every other, and the depth of an indent tells nothing.
All lengths below are without such repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every part of an item of so many bytes is searched; an item under that as a whole.
PASSAGE, MAX_EDITS, Q = 64, 4, 10
# Items under that must occur unchanged, as whole words.
MIN_EDITED = 32
# Benchmark text that is sent to the tasks at once.
BLOCK_BYTES = 8 << 20
_SLICE_BYTES = 1 << 21
_FILTER_BITS = 22
_GAP = b"\0" * (PASSAGE + 4 * MAX_EDITS + 8)
_ALIGNED = 1 << 14
# Pairs of equal q-grams that are looked at together.
_PAIRS = 1 << 20
_FOLD = bytes(32 if chr(b).isspace() and b < 128 else ord(chr(b).lower()) if b < 128 else b for b in range(256))
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_KEPT = _IN_WORD | (np.arange(256) == 0)  # gaps between texts are zero bytes


def folded(text: str) -> bytes:
    """UTF-8 with A-Z lower-cased and every ASCII white space a blank."""
    return text.encode("utf-8").translate(_FOLD)


def without_repeats(data: np.ndarray) -> np.ndarray:
    """The places of a text's bytes without those that repeat the blank or sign before them."""
    return np.flatnonzero(np.append(True, (data[1:] != data[:-1]) | _KEPT[data[1:]])[: len(data)])


def _squeezed(text: bytes) -> bytes:
    data = np.frombuffer(text, np.uint8)
    return data[without_repeats(data)].tobytes()


class ShortItems(NamedTuple):
    """Items of one length that are searched as whole strings."""

    length: int
    hash: np.ndarray  # sorted
    item: np.ndarray  # the position of each
    words: np.ndarray  # their bytes, eight to a number


class Passages(NamedTuple):
    """Benchmark items one after another with gaps, and an index of their q-grams."""

    text: np.ndarray
    item: np.ndarray  # of each item in the text: its position among all items
    first: np.ndarray  # where it starts
    last: np.ndarray  # where its last passage starts
    length: np.ndarray  # of its passages
    edits: np.ndarray  # that they may have
    gram: np.ndarray  # hashes of all q-grams, sorted, with their places
    gram_place: np.ndarray
    filter: np.ndarray  # by the leading bits of a hash: whether any q-gram has them
    short: list[ShortItems]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the q bytes that start at each place."""
    n = len(data) - Q + 1
    first = np.ndarray((n,), "<u8", data, strides=(1,))
    last = np.ndarray((n,), "<u8", data, offset=Q - 8, strides=(1,))
    mixed = (first ^ (last * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def index_passages(items: list[str]) -> Passages:
    """Joins the items and indexes their q-grams; short ones are kept apart."""
    texts = [_squeezed(folded(item).strip(b" ")) for item in items]
    item = np.array([i for i, text in enumerate(texts) if len(text) >= MIN_EDITED], np.int64)
    text = np.frombuffer(_GAP.join([b"", *(texts[i] for i in item), b""]), np.uint8)
    size = np.array([len(texts[i]) for i in item], np.int64)
    first = np.cumsum(size + len(_GAP)) - size
    length = np.minimum(size, PASSAGE)
    _, place = _spread(first, first + size + 1 - Q)
    gram = gram_hashes(text)[place]
    order = np.argsort(gram, kind="stable")
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[gram >> np.uint64(64 - _FILTER_BITS)] = True
    return Passages(
        text, item, first, first + size - length, length, length * MAX_EDITS // PASSAGE, gram[order], place[order], present,
        _short_items(texts),
    )


def _short_items(texts: list[bytes]) -> list[ShortItems]:
    found = []
    for length in sorted({len(text) for text in texts if 0 < len(text) < MIN_EDITED}):
        item = np.array([i for i, text in enumerate(texts) if len(text) == length], np.int64)
        data = np.frombuffer(b"".join([*(texts[i] for i in item), _GAP]), np.uint8)
        hashes, words = _string_hashes(data, np.arange(len(item)) * length, length)
        order = np.argsort(hashes, kind="stable")
        found.append(ShortItems(length, hashes[order], item[order], words[order]))
    return found


def _string_hashes(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings of one length that start at some places, and their bytes."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    words = np.stack([eight[at + i] for i in range(0, length, 8)], axis=1)
    words[:, -1] &= np.uint64((1 << 8 * ((length - 1) % 8 + 1)) - 1)
    mixed = np.zeros(len(at), np.uint64)
    for word in words.T:
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed, words


def whole_strings(data: np.ndarray, short: list[ShortItems]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Short items that stand between word boundaries: item, first and last byte."""
    found = [(np.zeros(0, np.int64),) * 3]
    if short:
        inside = _IN_WORD[data]
        edge = np.append(True, ~(inside[1:] & inside[:-1]))
        starts = np.flatnonzero(edge[: -len(_GAP)])
        for length, hashes, item, words in short:
            at = starts[edge[starts + length]]
            own, own_words = _string_hashes(data, at, length)
            which, entry = _spread(np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right"))
            same = (own_words[which] == words[entry]).all(axis=1)
            found.append((item[entry[same]], at[which[same]], at[which[same]] + length))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges first to last: the number of the range, and each place in it."""
    sizes = last - first
    which = np.repeat(np.arange(len(first)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[which]


def regions(data: np.ndarray, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Passages that share enough q-grams with a diagonal band of the text.

    For each the number of its item, its place in the items, and where the band
    meets it in the text.  Comes in portions, so that q-grams that are frequent on
    both sides need no more memory than others; a region may come twice.
    """
    hashes = gram_hashes(data)
    at = np.flatnonzero(passages.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
    first, last = (np.searchsorted(passages.gram, hashes[at], side) for side in ("left", "right"))
    pairs = np.cumsum(last - first)
    start = 0
    while start < len(at):
        before = pairs[start] - (last[start] - first[start])
        end = max(start + 1, int(np.searchsorted(pairs, before + _PAIRS, "right")))
        # A passage that begins before the end of the portion is in it as a whole.
        upto = int(np.searchsorted(at, at[end - 1] + PASSAGE + MAX_EDITS, "right"))
        yield _in_bands(at[start:upto], first[start:upto], last[start:upto], passages)
        start = end if upto < len(at) else upto


def _in_bands(
    at: np.ndarray, first: np.ndarray, last: np.ndarray, passages: Passages
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    which, entry = _spread(first, last)
    place = passages.gram_place[entry]
    diagonal = at[which] - place + len(passages.text)  # not negative
    step = MAX_EDITS + 1
    # A match with k edits keeps to k + 1 diagonals, which lie in one of two
    # overlapping bands twice as wide.
    band = diagonal // step
    key = np.unique(np.concatenate([band << 32 | place, np.maximum(band - 1, 0) << 32 | place]))
    place = key & (1 << 32) - 1
    item = np.searchsorted(passages.first, place, "right") - 1
    reach = passages.length[item] - Q  # from the first to the last q-gram of a passage
    needed = reach + 1 - Q * passages.edits[item]
    final = np.arange(len(key)) + needed - 1
    enough = np.flatnonzero(final < len(key))
    enough = enough[key[final[enough]] - key[enough] <= reach[enough]]
    # All passages that hold these q-grams, each once.
    group, item = key[enough] >> 32, item[enough]
    first = np.maximum(place[final[enough]] - reach[enough], passages.first[item])
    end = np.minimum(place[enough], passages.last[item]) + 1
    again = np.flatnonzero((group[1:] == group[:-1]) & (item[1:] == item[:-1])) + 1
    first[again] = np.maximum(first[again], end[again - 1])
    which, start = _spread(first, np.maximum(first, end))
    return item[which], start, group[which] * step - len(passages.text) + start


def align(
    data: np.ndarray, passages: Passages, item: np.ndarray, place: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits between each passage and the text on its band, and where the text ends."""
    width = 2 * (MAX_EDITS + 1) + 2 * MAX_EDITS
    base, length = start - MAX_EDITS, passages.length[item]
    lanes = np.arange(width, dtype=np.int16)
    cost = np.zeros((len(place), width), np.int16)  # the text may start on any diagonal
    edits, end = np.full(len(place), PASSAGE), np.zeros(len(place), np.int64)
    beyond = np.full((len(place), 1), PASSAGE, np.int16)
    for i in range(PASSAGE):
        text = data.take(base[:, None] + (i + lanes), mode="clip")  # the text begins and ends with a gap
        changed = cost + (text != passages.text[place + i][:, None])
        dropped = np.concatenate([cost[:, 1:] + np.int16(1), beyond], axis=1)
        cost = np.minimum(changed, dropped)
        cost = np.minimum.accumulate(cost - lanes, axis=1) + lanes  # any number of added characters
        done = length == i + 1
        if done.any():
            edits[done] = cost[done].min(axis=1)
            end[done] = base[done] + i + 1 + cost[done].argmin(axis=1)
    return edits, end


def find(texts: list[str], passages: Passages) -> Iterator[list[tuple[int, int, int, int]]]:
    """For each text the items found: position of the item, first and last byte, fewest edits."""
    for part in _parts([folded(text) for text in texts]):
        whole = np.frombuffer(_GAP.join([b"", *part, b""]), np.uint8)
        kept = without_repeats(whole)
        data = whole[kept]
        starts = np.cumsum([len(_GAP), *(len(text) + len(_GAP) for text in part)])[:-1]
        item, first, last = whole_strings(data, passages.short)
        spans = [pd.DataFrame({"item": item, "first": first, "last": last, "edits": 0})]
        near = (tuple(x[i : i + _ALIGNED] for x in found) for found in regions(data, passages) for i in range(0, len(found[0]), _ALIGNED))
        for item, place, start in near:
            edits, end = align(data, passages, item, place, start)
            close = edits <= passages.edits[item]
            item, end = item[close], end[close]
            first = end - passages.length[item]
            spans.append(pd.DataFrame({"item": passages.item[item], "first": first, "last": end, "edits": edits[close]}))
        rows = pd.concat(spans)
        rows["first"] = kept[rows["first"].to_numpy("int64")]
        rows["last"] = kept[rows["last"].to_numpy("int64") - 1] + 1
        rows["doc"] = np.searchsorted(starts, rows["last"], "right") - 1
        rows = rows.groupby(["doc", "item"]).agg({"first": "min", "last": "max", "edits": "min"}).reset_index()
        found: list[list] = [[] for _ in part]
        for doc, item, first, last, edits in rows.to_numpy("int64").tolist():
            found[doc].append((item, max(0, first - int(starts[doc])), last - int(starts[doc]), edits))
        yield from found


def _parts(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > _SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def leaks(text: Column, benchmark: DataFrame) -> Column:
    """The benchmark items that a text holds a passage of.

    An array of ``item_id``, ``start`` and ``end`` (bytes of the UTF-8 text that
    span the passages found) and ``edits`` of the closest one; empty for a null
    text.  Items under 32 bytes count only as a whole, unchanged and between word
    boundaries; null and blank ones are not searched.  The benchmark is read in
    blocks of bounded size, each held against every text.
    """
    items = benchmark.select("item_id", "text").where("octet_length(text) > 0")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    kind = f"array<struct<item_id: {benchmark.schema['item_id'].dataType.simpleString()}, start: long, end: long, edits: int>>"

    def search(rows: list) -> Column:
        passages = items.sparkSession.sparkContext.broadcast(index_passages([row["text"] for row in rows]))
        ids = [row["item_id"] for row in rows]

        @F.pandas_udf(kind)
        def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in parts:
                found = find(part.fillna("").tolist(), passages.value)
                yield pd.Series([[(ids[i], *rest) for i, *rest in spans] for spans in found], dtype=object)

        return of(text)

    block = F.pmod(F.xxhash64("text"), F.lit(max(1, blocks)))
    found = [search(items.where(block == i).distinct().collect()) for i in range(blocks)]
    return F.concat(F.array().cast(kind), *found)
