"""From raw documents to packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import contamination, dedup, language, packing, simhash
from marketlens.llm.frames import saved
from marketlens.llm.queries import SEQUENCE_TOKENS, ranks_file
from marketlens.session import read_table


# A shorter benchmark item, such as a one-word answer, stands in clean documents too.
LEAST_LEAK = 16


def _own_columns_aside(docs: DataFrame) -> DataFrame:
    """Documents with all columns but id and text in one struct, so that no operator overwrites them."""
    return docs.select("doc_id", "text", F.struct(F.lit(0), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("own_columns"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(c if c in ("doc_id", "text") else F.col("own_columns")[c].alias(c) for c in docs.columns))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages.

    Null texts and texts without letters go too.  Repeated rows are judged alike.
    """
    found = language.identify(_own_columns_aside(docs), language.fit(docs))
    return _restored(found.where("NOT rejected"), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id.

    Null texts count as empty.  Of rows with that id too, one stays.
    """
    return _restored(dedup.exact_duplicates(_own_columns_aside(docs)).where("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; texts without words are one group."""
    printed = _own_columns_aside(docs).withColumn("fingerprint", simhash.fingerprints(F.col("text")))
    return _restored(simhash.near_duplicates(printed).where("kept"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark of at least ``LEAST_LEAK`` bytes; null texts stay."""
    leaks = contamination.leaks(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return docs.where(~F.exists(leaks, lambda leak: leak["end"] - leak["start"] >= LEAST_LEAK))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in the training sequences.

    Null and empty texts have only their end.  Every row is packed, repeated ones too.
    """
    return packing.pack(packing.pieces(docs, ranks_file(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language identification", drop_unknown_languages),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages to the documents, each to what its predecessor kept."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
