"""Phrase search against its SQL and one substring search for each phrase."""

import random

import pytest

from marketlens.operators.phrases import phrases_in_lines
from marketlens.plans import text
from tests.helpers import assert_same_rows, data_dir, duck, odd_dir


@pytest.mark.parametrize("folder", [data_dir("0.001"), odd_dir()], ids=["sf0.001", "odd"])
def test_matches_sql(spark, folder):
    assert assert_same_rows(text.line_phrase_search(spark, folder), duck(folder), text.LINE_PHRASE_SEARCH_SQL)


def brute_force(texts, phrases):
    found = {}
    for doc, value in texts:
        for phrase in {p for p in phrases if p}:
            begins = [sum(line.startswith(phrase, i) for i in range(len(line))) for line in (value or "").split("\n")]
            if any(begins):
                found[doc, phrase] = (sum(n > 0 for n in begins), sum(begins))
    return found


@pytest.mark.parametrize("pass_chars", [1_000_000, 40])
def test_equals_a_search_for_each_phrase(spark, pass_chars):
    # Made-up texts of few symbols, so that phrases overlap, end each other and repeat.
    draw = random.Random(3)
    word = lambda n: "".join(draw.choice("aab é😀\n") for _ in range(n))
    texts = [(i, word(draw.randrange(60))) for i in range(200)] + [(200, None), (201, ""), (202, "a" * 100_000)]
    phrases = [word(draw.randrange(5)) for _ in range(150)] + ["aaa", "é", "A", None, ""]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    table = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    rows = phrases_in_lines(docs, table, pass_chars).collect()
    assert {(r["doc_id"], r["phrase"]): (r["lines"], r["matches"]) for r in rows} == brute_force(texts, phrases)
    assert len(rows) == len({(r["doc_id"], r["phrase"]) for r in rows})
    assert phrases_in_lines(docs, table.limit(0)).count() == phrases_in_lines(docs.limit(0), table).count() == 0
