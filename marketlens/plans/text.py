"""Text queries over ``documents.text``; one also reads the post messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import phrases
from marketlens.operators import text as ops
from marketlens.plans import posts
from marketlens.session import read_table

KEYWORD = "data"
NEEDLE = "data"


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated, case-sensitive word of the documents."""
    return ops.word_count(_docs(spark, data_dir))


def token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(token, 1)`` row per token occurrence of the documents."""
    return ops.token_pairs(_docs(spark, data_dir))


def filter_contains(spark: SparkSession, data_dir: str, needle: str = NEEDLE) -> DataFrame:
    """Token occurrences that contain ``needle``, case-sensitive."""
    return ops.filter_contains(ops.token_pairs(_docs(spark, data_dir)), needle)


def line_features(spark: SparkSession, data_dir: str, keyword: str = KEYWORD) -> DataFrame:
    """Per document line: lower and upper case, length and keyword flag."""
    return ops.line_features(_docs(spark, data_dir), keyword)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document line: its tokens, their number and the first in lower case."""
    return ops.line_tokens(_docs(spark, data_dir))


def line_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that mention what people post about: every hashtag, without its ``#``, looked up in every line."""
    topics = posts.hashtags(spark, data_dir).select(F.expr("substring(hashtag, 2)").alias("phrase"))
    return phrases.phrases_in_lines(_docs(spark, data_dir), topics)


TOKENS_SQL = r"""
SELECT token FROM (SELECT unnest(string_split_regex(text, '[ \n]')) AS token FROM documents)
WHERE token <> ''
"""

WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY token"

TOKEN_PAIRS_SQL = f"SELECT token, 1 AS one FROM ({TOKENS_SQL})"

FILTER_CONTAINS_SQL = f"SELECT token, 1 AS one FROM ({TOKENS_SQL}) WHERE contains(token, 'data')"

LINES_SQL = "SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents"

# Unicode full case mapping upper-cases 'ß' to 'SS'; DuckDB's upper() gives
# 'ẞ', so the SQL statement spells that mapping out.
LINE_FEATURES_SQL = f"""
SELECT doc_id, lower(line) AS line_lower, replace(upper(line), 'ẞ', 'SS') AS line_upper,
       CAST(length(line) AS INTEGER) AS length, contains(line, 'data') AS has_keyword
FROM ({LINES_SQL})
"""

LINE_TOKENS_SQL = f"""
SELECT doc_id, toks AS tokens, CAST(len(toks) AS INTEGER) AS n_tokens, lower(toks[1]) AS first_token
FROM (SELECT doc_id, list_filter(string_split(line, ' '), lambda x: x <> '') AS toks FROM ({LINES_SQL}))
"""

LINE_PHRASE_SEARCH_SQL = f"""
SELECT doc_id, phrase, count(*) AS lines, CAST(sum(n) AS BIGINT) AS matches
FROM (
  SELECT doc_id, phrase,
         len(list_filter(range(1, length(line) + 1), lambda i: substring(line, i, length(phrase)) = phrase)) AS n
  FROM ({LINES_SQL}) JOIN (SELECT DISTINCT substring(hashtag, 2) AS phrase FROM ({posts.HASHTAGS_SQL}))
    ON phrase <> '' AND contains(line, phrase)
)
GROUP BY doc_id, phrase
"""
