"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"
# Vector length: three-byte n-grams are hashed to so many places.
DIMENSIONS = 4096
# Labelled texts per language that centroids are fitted on, on average.
FIT_DOCS, CENTROIDS = 600, 4
# A text is in none of the languages when its cosine to the nearest centroid is under
# so much of what all but a few labelled texts with as many n-grams reach.
FEW, SLACK = 0.01, 0.6
# No text that close to nothing learnt is accepted, however short.
MIN_COSINE = 0.03
# Labelled texts also count cut to these lengths, as short ones may be rare.
_CUTS = [2**k for k in range(3, 11)]
_RESULTS = ("lang_pred", "score", "rejected")
_SLICE_BYTES = 1 << 21

# A-Z lower-cased; ASCII that isn't a letter only separates words.
_FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b) in string.ascii_letters else 32 for b in range(256))


class Model(NamedTuple):
    """Inverse document frequencies, unit centroids with their languages, and the
    least cosine to each centroid by the binary logarithm of distinct n-grams."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the nearest centroid, its cosine and the size class of the text."""
        cosines = _unit(counts * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        size = np.log2(np.count_nonzero(counts, axis=1).clip(1)).astype(int)
        return best, cosines[np.arange(len(best)), best].clip(0, 1), size


def count_ngrams(texts: list[str]) -> Iterator[np.ndarray]:
    """Counts of hashed n-grams, one row a text, for some texts at a time."""
    part: list[bytes] = []
    size = 0
    for text in texts:
        part.append(b" " + text.encode("utf-8").translate(_FOLD) + b"  ")
        size += len(part[-1])
        if size > _SLICE_BYTES or len(part) == 256:
            yield _counts(part)
            part, size = [], 0
    if part:
        yield _counts(part)


def _counts(part: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(part), np.uint8).astype(np.uint32)
    gram = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    blank = (data[1:-1] == 32) & ((data[:-2] == 32) | (data[2:] == 32))  # nothing but a gap between words
    place = (gram * np.uint32(2654435761)) >> np.uint32(32 - 12)
    row = np.repeat(np.arange(len(part), dtype=np.uint32), [len(text) for text in part])[:-2]
    at = (row * np.uint32(DIMENSIONS) + place)[~blank]
    return np.bincount(at, minlength=len(part) * DIMENSIONS).reshape(len(part), DIMENSIONS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means: at most k unit centroids of unit vectors.

    Clusters with under a quarter of their fair share are stray texts, such as those
    that quote another language; they are dissolved.
    """
    typical = np.argsort(vectors @ _unit(vectors.mean(axis=0, keepdims=True))[0], kind="stable")
    of = np.empty(len(vectors), int)
    of[typical] = np.arange(len(vectors)) * k // len(vectors)  # starts from strata of equal size
    for _ in range(rounds):
        kept = [i for i, n in enumerate(np.bincount(of)) if 4 * k * n >= len(vectors)]
        centroids = _unit(np.stack([vectors[of == i].sum(axis=0) for i in kept]))
        of = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def fit(labelled: DataFrame, fit_docs: int = FIT_DOCS, centroids: int = CENTROIDS) -> Model:
    """Learns from the columns ``text`` and ``lang``; rows without either are left out.

    Document frequencies come from every text.  Centroids are clustered, a
    language to a task, on about ``fit_docs`` texts of each language; as many give
    the cosines that texts of the language have.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")

    def frequencies(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(DIMENSIONS, np.int64), 0
        for part in parts:
            for counts in count_ngrams(part["text"].tolist()):
                total += (counts > 0).sum(axis=0)
                n += len(counts)
        yield pd.DataFrame({"place": np.arange(DIMENSIONS + 1), "n": np.append(total, n)})

    found = labelled.select("text").mapInPandas(frequencies, "place long, n long").groupBy("place").agg(F.sum("n")).collect()
    seen = np.zeros(DIMENSIONS + 1)
    for place, n in found:
        seen[place] = n
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    def centre(group: pd.DataFrame) -> pd.DataFrame:
        vectors = _unit(np.concatenate(list(count_ngrams(group["text"].tolist()))) * idf)
        vectors = vectors[vectors.any(axis=1)]
        rows = [c.tolist() for c in cluster(vectors, centroids)] if len(vectors) else []
        return pd.DataFrame({"lang": [group["lang"].iloc[0]] * len(rows), "centroid": rows})

    shares = labelled.groupBy("lang").agg((F.lit(float(fit_docs)) / F.count(F.lit(1))).alias("share"))
    sample = lambda seed: labelled.join(F.broadcast(shares), "lang").where(F.rand(seed) < F.col("share")).select("lang", "text")
    rows = sample(7).groupBy("lang").applyInPandas(centre, "lang string, centroid array<float>").collect()
    rows.sort()
    languages = [r["lang"] for r in rows]
    vectors = np.array([r["centroid"] for r in rows], np.float32).reshape(-1, DIMENSIONS)
    model = Model(idf, vectors, languages, np.zeros((len(rows), DIMENSIONS.bit_length())))
    return model._replace(limits=_limits(sample(8), model)) if rows else model


def _limits(sample: DataFrame, model: Model) -> np.ndarray:
    """The least cosines of a model, from texts in its languages."""

    def cosines(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part["text"].tolist()
            for counts in count_ngrams(texts + [text[:cut] for cut in _CUTS for text in texts if len(text) > cut]):
                best, cosine, size = model.nearest(counts)
                yield pd.DataFrame({"lang": [model.languages[i] for i in best], "size": size, "cosine": cosine})

    found = sample.select("text").mapInPandas(cosines, "lang string, size int, cosine double").where("cosine > 0")
    limits = {lang: np.full(DIMENSIONS.bit_length(), np.inf) for lang in model.languages}
    for row in found.groupBy("lang", "size").agg(F.percentile("cosine", F.lit(FEW)).alias("low")).collect():
        limits[row["lang"]][row["size"]] = SLACK * row["low"]
    # More n-grams never lower the limit; classes above all texts have that of the largest.
    for low in limits.values():
        low[:] = np.minimum.accumulate(low[::-1])[::-1]
        seen = np.isfinite(low)
        low[~seen] = low[seen].max(initial=0)
    return np.array([limits[lang] for lang in model.languages])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Adds the language of each whole ``text``, from the text alone.

    ``lang_pred`` is that of the nearest centroid and ``score`` its cosine, 0 to
    1; ``rejected`` tells that even this one is farther than texts of its language
    and size are.  A text that is null or
    has no letter is ``und`` with score 0 and rejected, as is every text when
    nothing was learnt.  All other columns are kept, those three replaced.
    """
    docs = docs.drop(*_RESULTS)

    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part.fillna("").tolist()
            lang = np.full(len(texts), UNDETERMINED, object)
            score, least = np.zeros(len(texts)), np.full(len(texts), MIN_COSINE)
            done = 0
            for counts in count_ngrams(texts) if len(model.languages) else ():
                best, cosine, size = model.nearest(counts)
                at = slice(done, done + len(counts))
                lang[at] = np.array(model.languages, object)[best]
                score[at] = cosine
                least[at] = np.maximum(model.limits[best, size], MIN_COSINE)
                done += len(counts)
            for i in [i for i, text in enumerate(texts) if not any(map(str.isalpha, text))]:
                lang[i], score[i] = UNDETERMINED, 0.0
            yield pd.DataFrame({"lang_pred": lang, "score": score, "rejected": (lang == UNDETERMINED) | (score < least)})

    schema = StructType(
        [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    )
    found = F.pandas_udf(predict, schema)(F.col("text"))
    return docs.select(F.struct("*").alias("doc"), found.alias("found")).select("doc.*", "found.*")
