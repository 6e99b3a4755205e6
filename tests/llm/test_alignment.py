import hashlib
import os
import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import alignment, queries, tokens

# Made-up texts: blanks, control strings, emoji, the subword space mark, a long one, copies.
TEXTS = [
    "", None, " ", "a", "The cats' 12345 tokenisations\n\n  end ", "<|endoftext|> <s> </s>", "漢字 été 🎉🎉 ß", "mark ▁ here",
    "Donaudampfschifffahrt " * 400, "same words", "same words", " \t\n" * 50, "​﻿ x\r\n",
]


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # Byte-level alphabet: printable characters stand for themselves, the others follow from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    rows, linked = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b
        ]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append(([], [], []))
            continue
        ends_a, ends_b = ([sum(map(len, x[: i + 1])) for i in range(len(x))] if len(x) < 500 else None for x in (bytes_a, bytes_b))
        if ends_a is None or ends_b is None:
            ends_a, ends_b = [], []
            for x, ends in ((bytes_a, ends_a), (bytes_b, ends_b)):
                for piece in x:
                    ends.append(len(piece) + (ends[-1] if ends else 0))
        groups, i, j = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            i2, j2 = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append((a[i:i2], b[j:j2]))
            i, j = i2, j2
        rows.append((a, b, groups))
        linked.update({(x, y) for xs, ys in groups for x in xs for y in ys})
    most = Counter()
    for (x, _), n in linked.items():
        most[x] = max(most[x], n)
    result = []
    for a, b, groups in rows:
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        result.append(
            (len(a), len(b), len(groups), len(links), sum(linked[p] == most[p[0]] for p in links), sum(linked[p] for p in links),
             hashlib.sha256(text.encode()).hexdigest() if groups else "")
        )
    return result


def test_links_match_brute_force(spark, docs, tmp_path, monkeypatch):
    docs(list(enumerate(TEXTS))).withColumn("links", F.lit("own")).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.token_alignment(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(brute_force(TEXTS)))


def test_no_documents(docs):
    aligned = alignment.align(docs([]), queries.ranks_file(), queries.subword_model())
    assert alignment.with_agreement(aligned).count() == 0


def test_large_groups_count_distinct_pairs(monkeypatch):
    vocabularies = alignment.vocabularies(queries.ranks_file(), queries.subword_model())
    texts = ["漢字 🎉🎉 " * 5, "tokenisations of 漢", "plain"]
    whole = alignment.align_texts(texts, *vocabularies)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 1)
    for one, other in zip(whole, alignment.align_texts(texts, *vocabularies)):
        assert list(map(str, one)) == list(map(str, other))


def test_runs_hold_all_common_values():
    rng = random.Random(1)
    for _ in range(500):
        a = sorted(rng.sample(range(200), rng.randint(0, 150))) + [200]
        b = [x for x in a if rng.random() < 0.97 or x == 200] if rng.random() < 0.5 else sorted(rng.sample(range(200), 80)) + [200]
        runs = alignment.matching_runs(a, b)
        common = sorted({*a} & {*b})
        assert [x for i, _, n in runs for x in a[i : i + n]] == common == [x for _, j, n in runs for x in b[j : j + n]]


def test_white_space_of_any_length_is_encoded():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in (" " * 1_000_000 + "x", "\n" * 3_000_000, "<|endoftext|>" + " " * 1_000_000):
        assert tokens.encoder(queries.ranks_file())(text) == tokenizer.encode(text, add_special_tokens=False).ids
