"""Text operators over documents: lines, tokens, word counts.

Lines are the pieces of a text split on ``\\n``; tokens are the pieces of a
line split on the space character with empty pieces dropped.  Whole texts are
processed; splitting and exploding happen inside Spark's generated code, and
word counts are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import lines as split_lines
from marketlens.functions.text import tokens


def document_lines(docs: DataFrame, text: str = "text", keep=("doc_id",)) -> DataFrame:
    """One row per line of each text; null texts give none."""
    return docs.select(*keep, F.explode(split_lines(text)).alias("line"))


def tokens_of(docs: DataFrame, text: str = "text", name: str = "token") -> DataFrame:
    """One row per token of every line of the texts.

    Splitting on runs of spaces and newlines leaves at most one empty piece
    per text (before a leading separator), dropped by a plain filter that
    stays in generated code."""
    return docs.select(F.explode(F.split(F.col(text), "[ \n]+")).alias(name)).where(F.col(name) != "")


def token_pairs(docs: DataFrame, text: str = "text") -> DataFrame:
    """One ``(token, 1)`` row per token occurrence."""
    return tokens_of(docs, text).select("token", F.lit(1).alias("one"))


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each exact, case-sensitive token, counted map-side first."""
    return tokens_of(docs, text, "word").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def filter_contains(pairs: DataFrame, needle: str, column: str = "token") -> DataFrame:
    """Rows whose column holds the substring, case-sensitive."""
    return pairs.where(F.col(column).contains(needle))


def line_features(docs: DataFrame, keyword: str) -> DataFrame:
    """Per line: lower and upper case, length in characters, keyword flag
    (tested on the line as written)."""
    line = F.col("line")
    return document_lines(docs).select(
        "doc_id",
        F.lower(line).alias("line_lower"),
        F.upper(line).alias("line_upper"),
        F.length(line).alias("length"),
        line.contains(keyword).alias("has_keyword"),
    )


def line_tokens(docs: DataFrame) -> DataFrame:
    """Per line: its tokens, their number and the first one in lower case."""
    return (
        document_lines(docs)
        .select("doc_id", tokens("line").alias("tokens"))
        .select(
            "doc_id",
            "tokens",
            F.size("tokens").alias("n_tokens"),
            F.lower(F.get("tokens", 0)).alias("first_token"),
        )
    )


def tuple_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows as ``(a,b,...)`` text lines, values in their text form, unescaped."""
    parts = [F.col(c).cast("string") for c in columns]
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("value"))


def parse_count_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(word,count)`` lines back to columns; the word ends at the last comma."""
    pattern = r"(?s)^\((.*),(-?[0-9]+)\)\z"
    c = F.col(column)
    return lines.select(
        F.regexp_extract(c, pattern, 1).alias("word"),
        F.regexp_extract(c, pattern, 2).cast("long").alias("count"),
    )
