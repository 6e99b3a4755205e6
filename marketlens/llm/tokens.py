"""Token ids of whole texts, and exact statistics of encoded lengths."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The special token of the vocabulary, which follows the ids of the rank file.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# How the byte-level vocabulary splits text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def ranks(ranks_file: str) -> dict[bytes, int]:
    """The ids of all tokens' bytes from a rank file (a base64 token and its id a line)."""
    lines = Path(ranks_file).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def encoder(ranks_file: str, special: bool = True) -> Callable[[str], list[int]]:
    """Encodes with a byte-level BPE rank file.  Kept from task to task.

    With ``special``, the string of the special token is one token in a text too;
    without, it is text like any other.  White space of a million characters is too
    long for the pattern search of this encoder; the same vocabulary's tokenizer
    file, which lies beside the rank file as ``.json``, then gives the ids.
    """
    import tiktoken

    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(ranks_file), special_tokens=SPECIAL_TOKENS
    )
    allowed = set(SPECIAL_TOKENS) if special else set()

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special=allowed, disallowed_special=())
        except ValueError:
            return _slow_encoder(str(Path(ranks_file).with_suffix(".json")), special)(text)

    return encode


@lru_cache(maxsize=4)
def _slow_encoder(tokenizer_file: str, special: bool) -> Callable[[str], list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = not special
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def token_count(text: Column, ranks_file: str) -> Column:
    """How many tokens a text has; a null text has none."""

    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(ranks_file)
        for part in parts:
            yield pd.Series([len(encode(text)) for text in part.fillna("")], dtype="int64")

    return count(text)


def length_histogram(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``n_docs`` for every encoded length ``n_tokens`` that occurs.

    Null and empty texts have length 0, repeated rows count each time, and no
    rows give no rows.
    """
    lengths = docs.select(token_count(F.col("text"), ranks_file).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(histogram: DataFrame, limits: Sequence[int] = (), block: int = 4096) -> DataFrame:
    """What every context limit costs, from suffix sums over the histogram.

    One row per limit ``n_tokens`` at which anything changes, and for each of the
    given ``limits``: ``n_docs`` of
    just that length, ``docs_over`` and ``tokens_over`` of the longer ones,
    ``docs_within``, ``quantile`` (the share of documents within the limit),
    ``total_tokens`` of the whole table, ``truncated_tokens`` that are left when
    every text is cut at the limit, and ``lost_tokens``.  Sums run inside blocks of
    neighbouring lengths, then over the few blocks, so no task holds them all.
    Without any document, quantiles are null.
    """
    if limits:
        asked = histogram.sparkSession.createDataFrame([(limit, 0) for limit in limits], histogram.schema)
        histogram = histogram.union(asked).groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    lengths = histogram.withColumns(
        {"block": F.floor(F.col("n_tokens") / block), "tokens": F.col("n_tokens") * F.col("n_docs")}
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = lengths.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum_tokens"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("sum_tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("docs").over(everything).alias("total_docs"),
        F.sum("sum_tokens").over(everything).alias("total_tokens"),
    )
    within = lengths.withColumns(
        {
            "docs_in_block": F.coalesce(F.sum("n_docs").over(longer), F.lit(0)),
            "tokens_in_block": F.coalesce(F.sum("tokens").over(longer), F.lit(0)),
        }
    )
    sums = within.join(blocks, "block").withColumns(
        {
            "docs_over": F.col("docs_in_block") + F.col("later_docs"),
            "tokens_over": F.col("tokens_in_block") + F.col("later_tokens"),
        }
    )
    lost = F.col("tokens_over") - F.col("docs_over") * F.col("n_tokens")
    return sums.select(
        "n_tokens",
        "n_docs",
        "docs_over",
        "tokens_over",
        (F.col("total_docs") - F.col("docs_over")).alias("docs_within"),
        (1 - F.try_divide("docs_over", "total_docs")).alias("quantile"),
        "total_tokens",
        (F.col("total_tokens") - lost).alias("truncated_tokens"),
        lost.alias("lost_tokens"),
    )
