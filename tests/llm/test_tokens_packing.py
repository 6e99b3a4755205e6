import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import packing, tokens
from marketlens.llm.queries import ranks_file

TEXTS = ["", None, "a  b\n c's", "x <|endoftext|> y", "été 123!", "word " * 700, "same text", "same text"]


def reference_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_context_limits_match_brute_force(docs):
    histogram = tokens.length_histogram(docs(list(enumerate(TEXTS))), ranks_file())
    lengths = [len(reference_ids(text)) for text in TEXTS]
    rows = tokens.context_limits(histogram, [0, 5, 300, 2048], block=4).collect()
    assert sorted(r["n_tokens"] for r in rows) == sorted({*lengths, 0, 5, 300, 2048})
    for r in rows:
        limit = r["n_tokens"]
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths)
        assert r["lost_tokens"] == sum(lengths) - r["truncated_tokens"]
        assert r["docs_within"] == sum(n <= limit for n in lengths)
        assert r["n_docs"] == lengths.count(limit)
    nothing = tokens.length_histogram(docs([]), ranks_file())
    assert tokens.context_limits(nothing).count() == 0
    assert [r["quantile"] for r in tokens.context_limits(nothing, [8]).collect()] == [None]


def test_pieces_are_whole_and_sequences_gapless(docs):
    table = docs([*enumerate(TEXTS), (None, "no id")])
    cut = packing.pieces(table, ranks_file(), 64).withColumns({"part": F.lit(1), "offset": F.lit("clash")})
    rows = packing.pack(cut, 64).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (str(r["doc_id"]), r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]]) and r["part"] == 1
        data = bytes(r["ids"])
        ids[r["doc_id"]] += [int.from_bytes(data[i : i + 4], "little") for i in range(0, len(data), 4)]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        assert ids[i] == [*reference_ids(text), 0]
    for used in places.values():
        end = 0
        for offset, length in sorted(used):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(packing.pieces(docs([]), ranks_file(), 64), 64).count() == 0


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_unknown_languages, corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_stages_leave_columns_alone(spark, docs, stage):
    # Made-up columns named like those that the stages work with.
    names = ["score", "kept", "fingerprint", "rejected", "lang_pred", "digest", "component_id", "keep_id", "group_size"]
    text = "the same few words again and again in one text " * 3
    table = docs([(i, f"{text} {'x' * (i % 2)}", "en") for i in range(8)] + [(None, text, None)])
    table = table.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    rows = stage(spark, table, "")
    assert rows.columns == table.columns and rows.schema == table.schema
    found = [r.asDict() for r in rows.collect()]
    assert found and all(r[name] == (r["doc_id"] is not None and f"{name}{r['doc_id']}" or None) for r in found for name in names)


def test_packed_documents_have_their_token_ids(spark, docs):
    row = corpus_pipeline.pack_documents(spark, docs([(1, "a b")]), "").first()
    assert bytes(row["ids"]) == b"".join(i.to_bytes(4, "little") for i in [*reference_ids("a b"), 0])


def test_plan_reaches_the_fewest_bins_for_large_items():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.choice([9, 20, 60])
        counts = {rng.randint(capacity // 3 + 1, capacity): rng.randint(1, 5) for _ in range(5)}
        items = sorted((length for length, n in counts.items() for _ in range(n)), reverse=True)
        _, bins = packing.plan(counts, capacity)
        alone, i, j = 0, 0, len(items) - 1
        while i <= j:  # two to a bin at most: the largest with the smallest is best
            j -= i < j and items[i] + items[j] <= capacity
            i, alone = i + 1, alone + 1
        assert bins == alone
