"""Log-probabilities of whole texts under a word model of the corpus.

A word belongs to a unit: a frequent word is one of its own, the others share
units by their last two bytes.  The neural model gives the unit after the words
before it, corpus counts give the word within its unit, with some probability
kept for words that training never saw.  So all words that were seen and one
unseen word per shared unit sum to 1 after any context.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import bilinear
from marketlens.llm.frames import saved

END = b""
OWN_UNITS, SHARED_UNITS = 192, 64
# Words whose counts are sent to every task; the others are joined.
FREQUENT_WORDS = 200_000
# Documents that the model starts on before its pass over all of them.
START_SHARE = 1 / 16
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_SLICE_WORDS = 200_000


def words(text: str) -> list[bytes]:
    """The words between ASCII white space, A-Z lower-cased, and the end."""
    return [*text.encode("utf-8").translate(_LOWER).split(), END]


def _shared_unit(word: bytes) -> int:
    return crc32(word[-2:]) % SHARED_UNITS


def _shared_unit_column(word: Column) -> Column:
    return (F.crc32(F.substring(word, -2, 2)) % SHARED_UNITS).cast("int")


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (binary, empty for the end of a text) and its count ``n``."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            seen = Counter()
            for text in part["text"].fillna(""):
                seen.update(words(text))
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Codes(dict):
    """Codes of words: frequent ones have their own, others one per shared unit."""

    def __missing__(self, word: bytes) -> int:
        return -1 - _shared_unit(word)


class Vocabulary(NamedTuple):
    """Corpus counts: of frequent words, of shared units, and in total."""

    frequent: dict[bytes, int]  # word: its place, by falling count
    counts: np.ndarray  # of the frequent words
    shared_tokens: np.ndarray  # tokens and distinct words in each shared unit
    shared_words: np.ndarray
    tokens: int
    distinct: int
    discount: float  # taken from each word's count for unseen words

    def units(self) -> np.ndarray:
        """The unit of each code; shared units are addressed from the end."""
        own = np.arange(min(OWN_UNITS, len(self.counts)))
        rest = [OWN_UNITS + _shared_unit(word) for word in list(self.frequent)[OWN_UNITS:]]
        return np.concatenate([own, rest, OWN_UNITS + np.arange(SHARED_UNITS)[::-1]]).astype(np.int64)

    def unit_shares(self) -> np.ndarray:
        own = np.zeros(OWN_UNITS)
        own[: len(self.counts[:OWN_UNITS])] = self.counts[:OWN_UNITS]
        shares = np.concatenate([own, self.shared_tokens]) + 0.5
        return shares / shares.sum()


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Summarises a table of :func:`word_counts`."""
    total = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(F.col("n") == 1).alias("once"),
        F.count_if(F.col("n") == 2).alias("twice"),
    ).first()
    # The least count that leaves a bounded number of words, from a histogram
    # with 16 steps to a doubling.
    step = F.floor(F.log2("n") * 16)
    sizes = {row["step"]: row["words"] for row in counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).collect()}
    least, room = float("inf"), FREQUENT_WORDS
    for at in sorted(sizes, reverse=True):
        room -= sizes[at]
        if room < 0:
            break
        least = at
    rows = counts.where(step >= F.lit(least)).collect() if least < float("inf") else []
    rows = sorted(((-row["n"], bytes(row["word"])) for row in rows))
    unit = _shared_unit_column(F.col("word"))
    shared = np.zeros((2, SHARED_UNITS), np.int64)
    for row in counts.groupBy(unit.alias("unit")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        shared[:, row["unit"]] = row["n"], row["words"]
    for n, word in rows[:OWN_UNITS]:
        shared[:, _shared_unit(word)] -= (-n, 1)
    discount = total["once"] / (total["once"] + 2 * total["twice"]) if total["once"] and total["twice"] else 0.5
    return Vocabulary(
        {word: i for i, (_, word) in enumerate(rows)}, np.array([-n for n, _ in rows], np.int64), *shared,
        total["tokens"], total["distinct"], discount,
    )


def _coded(texts: list[str], codes: Codes) -> Iterator[tuple[list[list[bytes]], list[np.ndarray]]]:
    """The words and codes of each text, for some texts at a time."""
    split, coded, size = [], [], 0
    for text in texts:
        split.append(words(text))
        coded.append(np.array([codes[word] for word in split[-1]], np.int64))
        size += len(coded[-1])
        if size > _SLICE_WORDS:
            yield split, coded
            split, coded, size = [], [], 0
    if split:
        yield split, coded


def train(docs: DataFrame, vocab: Vocabulary) -> bilinear.Parameters:
    """Trains on every text: each task goes once over its texts, from parameters
    that a share of them gave in the same way; then the tasks' results are
    averaged by their number of words."""
    shares, units = vocab.unit_shares(), vocab.units()
    codes = docs.sparkSession.sparkContext.broadcast(vocab.frequent)
    boundary = int(units[vocab.frequent[END]]) if END in vocab.frequent else 0
    parameters = bilinear.start(shares)
    for part in (docs.where(F.pmod(F.xxhash64("text"), F.lit(round(1 / START_SHARE))) == 0), docs):

        def learn(parts: Iterator[pd.DataFrame], begin: bilinear.Parameters = parameters) -> Iterator[pd.DataFrame]:
            known, seen = Codes(codes.value), [0]

            def batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for rows in parts:
                    for _, coded in _coded(rows["text"].fillna("").tolist(), known):
                        seen[0] += sum(map(len, coded))
                        yield bilinear.windows([units[c] for c in coded], boundary)

            learnt = bilinear.train(begin, batches(), shares).flat() * float(seen[0])
            yield pd.DataFrame({"i": np.arange(len(learnt) + 1), "value": np.append(learnt, seen[0])})

        sums = part.select("text").mapInPandas(learn, "i int, value double").groupBy("i").agg(F.sum("value").alias("value"))
        flat = np.zeros(len(parameters.flat()) + 1)
        for row in sums.collect():
            flat[row["i"]] = row["value"]
        if flat[-1]:
            parameters = parameters.like(flat[:-1] / flat[-1])
    return parameters


def score(docs: DataFrame, counts: DataFrame, vocab: Vocabulary, parameters: bilinear.Parameters) -> DataFrame:
    """Adds the log10-probability of each whole ``text``; null counts as empty.

    ``score`` is the model's, ``base_score`` that of smoothed word frequencies;
    also ``n_tokens`` with the end, and ``n_known``, those seen in training.
    Columns of those names are replaced, all others but ``text`` are kept.
    """
    docs = docs.drop("n_tokens", "n_known", "base_score", "score")
    units, total = vocab.units(), vocab.tokens + 0.5 * (vocab.distinct + 1)
    n = np.concatenate([vocab.counts, np.zeros(SHARED_UNITS)])
    base = np.log10((n + 0.5) / total)
    within = np.zeros(len(n))
    shared = slice(OWN_UNITS, len(vocab.counts))
    within[shared] = np.log10((vocab.counts[shared] - vocab.discount) / vocab.shared_tokens[units[shared] - OWN_UNITS])
    base[len(vocab.counts) :] = 0  # other words are looked up below
    boundary = int(units[vocab.frequent[END]]) if END in vocab.frequent else 0
    codes = docs.sparkSession.sparkContext.broadcast(vocab.frequent)

    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Codes(codes.value)
        for part in parts:
            rows = []
            for split, coded in _coded(part.fillna("").tolist(), known):
                following, before = bilinear.windows([units[c] for c in coded], boundary)
                scores = bilinear.log_probabilities(parameters, following, before) / np.log(10)
                first = 0
                for text_words, c in zip(split, coded, strict=True):
                    rare = np.flatnonzero(c < 0)
                    neural = scores[first : first + len(c)].sum()
                    first += len(c)
                    rows.append(
                        (len(c), len(c) - len(rare), base[c].sum(), neural + within[c].sum(), [text_words[i] for i in rare])
                    )
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "rare"])

    kind = "n_tokens long, n_known long, base_score double, score double, rare array<binary>"
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    scored = F.pandas_udf(of, kind)(F.col("text")).alias("found")
    found = saved(docs.select(others, scored, F.monotonically_increasing_id().alias("row")))

    rare = found.select("row", F.explode("found.rare").alias("word")).join(counts, "word", "left")
    unit = _shared_unit_column(F.col("word")) + 1
    tokens = F.element_at(F.array(*map(F.lit, np.maximum(vocab.shared_tokens, 1).tolist())), unit)
    unseen = np.where(vocab.shared_tokens > 0, vocab.discount * vocab.shared_words, 1.0).tolist()
    share = F.coalesce(F.col("n") - vocab.discount, F.element_at(F.array(*map(F.lit, unseen)), unit)) / tokens
    sums = rare.groupBy("row").agg(
        F.count("n").alias("known"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / total)).alias("base"),
        F.sum(F.log10(share)).alias("within"),
    )
    zero = F.lit(0)
    return found.join(sums, "row", "left").select(
        "doc.*",
        F.col("found.n_tokens").alias("n_tokens"),
        (F.col("found.n_known") + F.coalesce("known", zero)).alias("n_known"),
        (F.col("found.base_score") + F.coalesce("base", zero)).alias("base_score"),
        (F.col("found.score") + F.coalesce("within", zero)).alias("score"),
    )
