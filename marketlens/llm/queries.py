"""The training-data jobs as named queries over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import alignment, codes, contamination, dedup, language, neighbours, packing, repeats, scoring, secrets, simhash, tokens
from marketlens.llm.frames import saved
from marketlens.session import read_table

# Longest sequence that a model is trained on.
SEQUENCE_TOKENS = 2048
# Context limits that models commonly have.
USUAL_LIMITS = tuple(2**n for n in range(7, 21))


def ranks_file() -> str:
    """The byte-level BPE rank file of the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def subword_model() -> str:
    """The subword model of the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens kept and lost at every context limit, over all documents."""
    docs = read_table(spark, data_dir, "documents")
    return tokens.context_limits(saved(tokens.length_histogram(docs, ranks_file())), USUAL_LIMITS)


def fold(folds: int = 5) -> Column:
    """The fold of a document, from the CRC-32 of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four of five folds."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold() == 0)
    model = language.fit(docs.where("NOT held_out"))
    return language.identify(docs.select("doc_id", "text", "held_out"), model).drop("text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document, learnt from four of five folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold() == 1).alias("held_out"))
    training = docs.where("NOT held_out")
    counts = saved(scoring.word_counts(training))
    vocab = scoring.vocabulary(counts)
    found = scoring.score(docs, counts, vocab, scoring.train(training, vocab))
    return found.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(vocab.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group."""
    docs = read_table(spark, data_dir, "documents")
    prints = docs.select("doc_id", simhash.fingerprints(F.col("text")).alias("fingerprint"))
    return simhash.near_duplicates(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the place."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = contamination.leaks(F.col("text"), benchmark)
    return docs.select("doc_id", F.inline(found))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = read_table(spark, data_dir, "documents")
    rows = packing.pieces(docs, ranks_file(), SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(rows, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document, counted, digested and listed."""
    docs = read_table(spark, data_dir, "documents")
    spans = secrets.credentials(F.col("text"), secrets.learn_formats(docs))
    found = docs.select("doc_id", spans.alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("found", lambda s: s["kind"] != secrets.INFERRED)
    return found.select(
        "doc_id",
        *(count(kind) for kind, *_ in secrets.PATTERNS),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that repeat."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual their links are."""
    found = alignment.align(read_table(spark, data_dir, "documents"), ranks_file(), subword_model())
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    aligned = saved(found.withColumn("groups_sha256", digest).drop("groups"))
    return alignment.with_agreement(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product with every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 20)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes, and what that costs, alone and over its label."""
    vectors = read_table(spark, data_dir, "embeddings")
    books = codes.fit(vectors)
    coded = saved(codes.encode(vectors, books))
    return codes.with_label_error(coded).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codes.digest(books)).alias("codebooks_sha256"),
    )
