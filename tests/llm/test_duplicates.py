import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm import dedup, graph, simhash


def test_exact_duplicates(docs):
    table = docs([(1, "Ab"), (5, "aB"), (5, "AB"), (2, "É"), (3, "é"), (4, None), (6, ""), (None, "ab"), (7, "x" * 300_000)])
    rows = dedup.exact_duplicates(table.withColumns({"kept": F.lit("clash"), "_file": F.lit("own")})).collect()
    got = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"]) for r in rows)
    assert got == [(0, 5, 4), (1, 5, 4), (2, 2, 1), (3, 3, 1), (4, 6, 2), (5, 5, 4), (5, 5, 4), (6, 6, 2), (7, 7, 1)]
    assert sorted(r["doc_id"] for r in rows if r["kept"]) == [2, 3, 5, 6, 7]
    assert {r["_file"] for r in rows} == {"own"}
    assert dedup.exact_duplicates(docs([])).count() == 0


def test_different_texts_with_one_digest_stop_the_job(docs):
    weak = lambda text: F.substring(text, 1, 1)
    with pytest.raises(PySparkException, match="one digest"):
        dedup.exact_duplicates(docs([(1, "ab"), (2, "ac")]), digest=weak).collect()
    with pytest.raises(PySparkException, match="one digest"):
        dedup.exact_duplicates(docs([(1, "ab"), (2, "ac")]), digest=weak).where("kept").select("doc_id").collect()


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ("", " \n", "A b", "a b c d", "É à a B c a B c a B c", "one two three four five"):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("bucket_rows", [8, 8192])
def test_near_duplicate_groups(spark, bucket_rows, monkeypatch):
    # A chain of prints that differ in 4 bits each, one far off, repeated rows, no id.
    chain = [(1 << 4 * i) - 1 for i in range(12)]
    prints = [*chain, chain[3], chain[3], 0x5A5A << 46]
    rows = [(100 - i if i else None, p) for i, p in enumerate(prints)]
    monkeypatch.setattr(simhash.close_links, "__defaults__", (4, bucket_rows))
    table = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, fingerprint long, row string")
    got = simhash.near_duplicates(table).collect()
    assert {r["component_id"] for r in got if r["doc_id"] != 100 - 14} == {100 - 13}
    assert sorted(r["doc_id"] for r in got if r["kept"]) == [86, 87]
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 60), (60, 50), (70, 70), (55, 60)]
    got = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {**{i: 0 for i in range(1, 31)}, 55: 50, 60: 50}
