"""Chat transcripts as training text, with a loss mask, in Spark expressions only.

A formatted conversation is a run of messages::

    <turn:ROLE>
    text</turn>

Neighbouring turns of one role become one message whose texts are kept apart
by ``<turn+>``.  Inside a text every ``<turn`` or ``</turn`` gets a backslash
after its ``<`` (one more if it has some), so a text can neither open nor close
a turn, and taking that backslash away restores it exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, JOIN, CLOSE = "<turn:", "<turn+>", "</turn>\n"
_CHUNK = 64


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used.

    An array that is named inside a function over its own items would otherwise
    be put together again for every item.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def escape(text: Column) -> Column:
    """A text in which no control string of the template occurs."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def _escape_role(role: Column) -> Column:
    for char, code in (("%", "%25"), ("<", "%3C"), (">", "%3E")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for char, code in ((">", "%3E"), ("<", "%3C"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def running_totals(values: Column) -> Column:
    """For each item the sum of the items before it.

    Sums of each 64 neighbours are taken first, so a conversation of a million
    turns costs a few dozen additions a turn.
    """

    def chunk(i: Column) -> Column:
        return F.floor(i / _CHUNK).cast("int")

    def totals(values: Column) -> Column:
        chunks = F.transform(
            F.sequence(F.lit(0), chunk(F.size(values) - 1)), lambda k: _total(F.slice(values, k * _CHUNK + 1, _CHUNK))
        )
        return once(
            chunks,
            lambda sums: F.transform(
                values,
                lambda _, i: _total(F.slice(sums, 1, chunk(i))) + _total(F.slice(values, chunk(i) * _CHUNK + 1, i % _CHUNK)),
            ),
        )

    return once(values, totals)


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text, ``n_messages`` after merging,
    and ``loss_spans``, the texts of ``loss_role`` as (start, length) in the
    UTF-8 bytes of ``formatted``.

    Turns are ordered by turn number; equal numbers by role, then text, and
    repeated rows stay as turns of their own.  A null role or text counts as
    empty, a null turn number comes first, and null conversation ids form one
    conversation.  Other columns are ignored; no rows give no rows.
    """
    by_conversation = turns.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )

    def pieces(turns: Column) -> Column:
        def piece(turn: Column, i: Column) -> Column:
            before, after = F.get(turns, i - 1)["role"], F.get(turns, i + 1)["role"]
            return F.struct(
                F.when(before == turn["role"], F.lit(JOIN))
                .otherwise(F.concat(F.lit(OPEN), _escape_role(turn["role"]), F.lit(">\n")))
                .alias("lead"),
                escape(turn["text"]).alias("body"),
                F.when(after == turn["role"], F.lit("")).otherwise(F.lit(CLOSE)).alias("tail"),
                (turn["role"] == loss_role).alias("loss"),
            )

        return F.transform(turns, piece)

    def formatted(pieces: Column) -> Column:
        texts = F.transform(pieces, lambda p: F.concat(p["lead"], p["body"], p["tail"]))
        starts = running_totals(F.transform(texts, lambda text: F.octet_length(text).cast("long")))
        spans = F.zip_with(
            pieces,
            starts,
            lambda p, start: F.struct(
                (start + F.octet_length(p["lead"])).alias("start"),
                F.octet_length(p["body"]).cast("long").alias("length"),
                p["loss"].alias("loss"),
            ),
        )
        return F.struct(
            F.array_join(texts, "").alias("formatted"),
            F.aggregate(pieces, F.lit(0).cast("long"), lambda n, p: n + (p["tail"] != "").cast("long")).alias("n_messages"),
            F.transform(F.filter(spans, lambda s: s["loss"]), lambda s: F.struct(s["start"], s["length"])).alias("loss_spans"),
        )

    # A generator keeps the result in one piece for whatever reads its columns.
    return by_conversation.select("conv_id", F.inline(F.array(once(once(F.col("turns"), pieces), formatted))))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    messages = once(F.split(formatted, CLOSE), lambda parts: F.slice(parts, 1, F.size(parts) - 1))
    return F.flatten(
        F.transform(
            messages,
            lambda m: F.transform(
                F.split(F.substr(m, F.instr(m, ">") + 2), r"<turn\+>"),
                lambda text: F.struct(
                    _unescape_role(F.substr(F.substring_index(m, ">", 1), F.lit(len(OPEN) + 1))).alias("role"),
                    unescape(text).alias("text"),
                ),
            ),
        )
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""

    def read(data: Column) -> Column:
        def text(span: Column) -> Column:
            return F.decode(F.substr(data, (span["start"] + 1).cast("int"), span["length"].cast("int")), "UTF-8")

        return F.array_join(F.transform(spans, lambda span: unescape(text(span))), "")

    return once(F.encode(formatted, "UTF-8"), read)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of what is read back from formatted conversations.

    ``turns_sha256`` covers role, newline, text, newline of every turn,
    ``loss_sha256`` the text a model is trained on; a pipeline compares them
    with its source to prove that formatting lost nothing.
    """
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_messages",
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )
