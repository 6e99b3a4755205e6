import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import codes, neighbours, queries

COLUMNS = "vec_id long, embedding array<float>, label int"
ODD = [None, [], [1.0, None, 0.0, 0.0] * 2, [float("nan")] + [0.0] * 7, [float("inf")] + [0.0] * 7]


def made_up(n, size=8, seed=0):
    rng = random.Random(seed)
    rows = [(i, [float(np.float32(rng.gauss(0, 0.3))) for _ in range(size)], rng.choice([None, 1, 2])) for i in range(n)]
    return rows + [(n + 10, rows[3][1], 1), (n + 11, rows[3][1], None)] + [(n + 20 + i, x, 1) for i, x in enumerate(ODD)]


def usable(vector):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


@pytest.mark.parametrize("n", [700, 90])
def test_codes_match_brute_force(spark, tmp_path, n):
    rows = made_up(n)
    spark.createDataFrame(rows, COLUMNS).repartition(5).withColumn("code", F.lit("own")).write.parquet(str(tmp_path / "embeddings.parquet"))
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if usable(v)]
    parts = [[v[p * 2 : p * 2 + 2] for _, v, _ in kept] for p in range(4)]
    books = [[x for x in part[:256]] for part in parts]

    def best(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for part, book in zip(parts, books):
            members = defaultdict(list)
            for x in part:
                members[best(x, book)[1]].append(x)
            for k, xs in members.items():
                book[k] = [sum(column) // len(xs) for column in zip(*xs)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want, labels = {}, defaultdict(int)
    for i, (vec_id, _, label) in enumerate(kept):
        found = [best(part[i], book) for part, book in zip(parts, books)]
        want[vec_id] = ("".join(f"{k:02x}" for _, k in found), sum(error for error, _ in found), label)
        labels[label] += want[vec_id][1]
    got = {r["vec_id"]: tuple(r)[1:] for r in queries.vector_codes(spark, str(tmp_path)).collect()}
    assert got == {i: (code, error, labels[label], digest) for i, (code, error, label) in want.items()}


def test_codes_of_odd_tables(spark):
    nothing = spark.createDataFrame([(1, None, 1)], COLUMNS)
    assert codes.with_label_error(codes.encode(nothing, codes.fit(nothing))).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        codes.fit(spark.createDataFrame([(1, [1.0, 2.0], 1)], COLUMNS))
    with pytest.raises(ValueError, match="same number"):
        codes.fit(spark.createDataFrame([(1, [1.0] * 4, 1), (2, [1.0] * 8, 1)], COLUMNS))


def brute_force(rows, k):
    kept = [(i, np.array(v, float)) for i, v, _ in rows if usable(v) and any(v)]
    return {
        i: sorted(((-float((x * v).sum()), j) for j, x in kept if j != i))[:k] for i, v in kept if i % 20 == 0
    }


def test_neighbours_match_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "SEGMENT_VECTORS", 500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    rows = [*made_up(1500, 16, 4), (5000, [0.0] * 16, 1), (5001, [50.0] * 16, 1), (5020, [-(2.0**-20)] * 16, 1)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = defaultdict(list)
    for r in queries.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((-r["score"], r["vec_id"]))
        assert r["rank"] == len(got[r["query_id"]])
    want = brute_force(rows, 20)
    assert got.keys() == want.keys()
    assert sum(len({*got[i]} & {*want[i]}) for i in want) / sum(map(len, want.values())) >= 0.95
    scores = {i: np.array(v) for i, v, _ in rows if usable(v)}
    for i, found in got.items():
        assert len(found) == 20 and found == sorted(found)
        assert [-score for score, _ in found] == pytest.approx([scores[i] @ scores[j] for _, j in found], rel=1e-12)


def test_few_vectors_are_all_returned(spark):
    rows = [(i, [float(i + 1), 1.0], None) for i in range(7)] + [(0, [1.0, 1.0], None), (None, [1.0, 1.0], None)]
    table = spark.createDataFrame(rows, COLUMNS)
    got = neighbours.nearest(table, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(7 - i, i, i + 2.0) for i in range(6, 0, -1)]
    assert neighbours.nearest(table.limit(0), F.lit(True), 3).count() == 0
    assert neighbours.nearest(table, F.lit(False), 3).count() == 0


def test_counted_members():
    rng = np.random.default_rng(5)
    sets = rng.integers(0, 2, (3, 64, 128), dtype=np.uint8)
    digits = neighbours.counted(np.packbits(sets, axis=2, bitorder="little").view(np.uint64))
    for threshold in (0, 1, 30, 33, 64):
        bits = np.unpackbits(neighbours.at_least(threshold, digits).view(np.uint8), axis=1, bitorder="little")
        assert (bits == (sets.sum(axis=1) >= threshold)).all()


def test_few_passes_find_the_neighbours(monkeypatch):
    passes, colliding = [], neighbours.Arrays.colliding
    monkeypatch.setattr(neighbours.Arrays, "colliding", lambda self, q, reach: passes.append(len(q)) or colliding(self, q, reach))
    rng = np.random.default_rng(6)
    vectors, asked = rng.standard_normal((4000, 32)), rng.standard_normal((60, 32))
    arrays = neighbours.Arrays(np.arange(4000), vectors, rng.standard_normal((33, neighbours.PROJECTIONS)))
    best = neighbours.Best(60, 20)
    neighbours.search(arrays, np.full(60, -1), asked, best)
    want = np.argsort(-(asked @ vectors.T), axis=1)[:, :20]
    assert sum(len({*a} & {*b}) for a, b in zip(best.ids.tolist(), want.tolist())) >= 0.95 * want.size
    assert sum(passes) <= 4 * len(asked)
