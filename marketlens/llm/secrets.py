"""Credentials in text: by fixed patterns, and by formats learnt from those found."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.automata import Automaton, likeliest
from marketlens.llm.frames import saved

# Kind, pattern, the group that holds the credential, its least length, and
# characters of which a text with a match has one.
PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        2,
        12,
        (":", "="),
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18, ("AKIA",)),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16, ("",)),
)
INFERRED, PLAIN = "inferred", "plain"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
LEAST = 12
# Characters of a run at which a credential may start or end as well.
SEPARATORS = "=/.+-"
_SEPARATOR = re.compile(f"[{SEPARATORS}]")
_SEPARATES = np.array([chr(b) in SEPARATORS for b in range(256)])
# Examples of each kind that formats are learnt from.  Those with more characters than
# this are learnt apart, from as many characters in all as the others have at most.
EXAMPLES, HEAD = 600, 128
# Runs beyond that, such as embedded images, have too many parts to score each alone.
LONG_RUN = 1000
# How much likelier (natural logarithm) a credential format must be than plain text.
MARGIN = 12.0
# What a symbol costs that plain examples never had in its place.
_UNSEEN_PLAIN = -9.0


def matches(text: str) -> list[tuple[int, int, int, str]]:
    """Start, number of the kind, end and credential of each pattern match."""
    return sorted(
        (m.start(), kind, m.end(), m[group])
        for kind, (_, pattern, group, least, needed) in enumerate(PATTERNS)
        if any(n in text for n in needed)
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    )


def candidates(text: str, taken: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int]]:
    """Start and end of the runs of credential characters outside pattern matches.

    A run that a match touches is left with what separators part from the match.
    """
    rest = iter(taken)
    span = next(rest, None)
    last = 0
    for run in CANDIDATE.finditer(text):
        first = run.start()
        if last > first:
            first = _after_separator(text, last, run.end())
        while span and span[0] < run.end():
            if span[0] > first:
                end = max(text.rfind(c, first, span[0]) for c in SEPARATORS)
                if end - first >= LEAST:
                    yield first, end
            last = max(last, span[2])
            if last > first:
                first = _after_separator(text, last, run.end())
            span = next(rest, None)
        if run.end() - first >= LEAST:
            yield first, run.end()


def _after_separator(text: str, first: int, end: int) -> int:
    found = _SEPARATOR.search(text, first, end)
    return found.end() if found else end


class Formats(NamedTuple):
    """Automata of the credential kinds that have examples, of long credentials, which
    may end anywhere, and of plain text."""

    credentials: list[Automaton]
    heads: list[Automaton]
    plain: Automaton | None


def learn_formats(docs: DataFrame, examples: int = EXAMPLES) -> Formats:
    """Infers the formats of credentials from those that the patterns find.

    Each kind is learnt from at most ``examples`` distinct strings of up to 128
    characters and from longer ones, of which one gives 1,000 characters at most; those
    with the smallest CRC-32 of the whole table.  The other candidates and their parts
    give as many examples of plain text.
    """

    def sample(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found: dict[str, set[str]] = {}
            for text in part["text"]:
                taken = matches(text)
                for _, kind, _, value in taken:
                    name = PATTERNS[kind][0]
                    found.setdefault(name if len(value) <= HEAD else f"{name} long", set()).add(value[:LONG_RUN])
                for first, end in candidates(text, taken):
                    parts = [text[first:end], *_SEPARATOR.split(text[first:end])]
                    found.setdefault(PLAIN, set()).update(part[:HEAD] for part in parts if len(part) >= LEAST)
            rows = [
                (kind, rank, value)
                for kind, values in found.items()
                for rank, value in sorted((crc32(v.encode()), v) for v in values)[:examples]
            ]
            yield pd.DataFrame(rows, columns=["kind", "rank", "value"])

    texts = docs.select("text").where("text IS NOT NULL")
    rows = saved(texts.mapInPandas(sample, "kind string, rank long, value string"))

    def automaton(kind: str, whole: bool = True) -> Automaton | None:
        first = rows.where(F.col("kind") == kind).select("rank", "value").distinct().orderBy("rank", "value").limit(examples)
        values = [row["value"].encode() for row in first.collect()]
        within = np.cumsum([len(value) for value in values]) <= examples * HEAD
        values = [value for value, fits in zip(values, within, strict=True) if fits or value is values[0]]
        return Automaton(values, whole=whole) if values else None

    learnt = [automaton(kind) for kind, *_ in PATTERNS]
    heads = [automaton(f"{kind} long", whole=False) for kind, *_ in PATTERNS]
    return Formats([a for a in learnt if a], [a for a in heads if a], automaton(PLAIN))


def _fitting(runs: list[bytes], formats: Formats, margin: float) -> Iterator[tuple[int, int, int]]:
    """Strings in the runs that have a learnt format: number of the run, start and end in it.

    Of strings that overlap, the longest counts.
    """
    data = np.frombuffer(b"".join(runs), np.uint8)
    size = np.array([len(run) for run in runs], np.int64)
    stops = np.cumsum(size)
    separates = _SEPARATES[data]
    border = np.append(np.append(True, separates[:-1]), True)
    border[stops] = True
    start = np.flatnonzero(border[:-1])
    stop = stops[np.searchsorted(stops, start, "right")]
    border[:-1] |= separates
    # A full stop that ends a run ends a sentence, not a long credential.
    last_of = stops - [len(run) - len(run.rstrip(b".")) for run in runs]
    inside = border.copy()
    for last, end in zip(last_of, stops, strict=True):
        inside[last + 1 : end + 1] = False
    inside[last_of] = True
    kinds = [(a, border, LEAST) for a in formats.credentials] + [(a, inside, HEAD + 1) for a in formats.heads]
    long = size > LONG_RUN
    likely: dict[tuple[int, int], None] = {}
    for run in np.flatnonzero(long):
        first, last = stops[run] - size[run], stops[run]
        may_start = np.isin(np.arange(first, last + 1), start)
        for automaton, may_end, least in kinds:
            made = likeliest(runs[run], may_start, may_end[first : last + 1], automaton, formats.plain, _UNSEEN_PLAIN, least)
            likely |= {(int(first + a), int(first + b)): None for a, b, score in made if score >= margin}
    short = ~long[np.searchsorted(stops, start, "right")]
    best: dict[tuple[int, int], float] = {}
    for automaton, may_end, least in kinds:
        for first, end, score in zip(*automaton.accepted(data, start[short], stop[short], may_end), strict=True):
            if end - first >= least:
                best[first, end] = max(best.get((first, end), -np.inf), score)
    texts = [data[first:end].tobytes() for first, end in best]
    plain = formats.plain.score(texts, _UNSEEN_PLAIN) if formats.plain and texts else [-np.inf] * len(texts)
    likely |= {span: None for span, against in zip(best, plain, strict=True) if best[span] - against >= margin}
    used = np.zeros(len(data), bool)
    for first, last in sorted(likely, key=lambda span: (span[0] - span[1], span)):
        if not used[first:last].any():
            used[first:last] = True
            run = int(np.searchsorted(stops, first, "right"))
            begin = int(stops[run] - size[run])
            yield run, int(first) - begin, int(last) - begin


def find(texts: list[str], formats: Formats, margin: float = MARGIN) -> Iterator[list[tuple[str, int, int]]]:
    """For each text its credentials: kind, start and end in characters, by start."""
    taken = [matches(text) for text in texts]
    runs = [(i, *run) for i, text in enumerate(texts) for run in candidates(text, taken[i])]
    inferred: dict[int, list[tuple[int, int, int, str]]] = {}
    if runs and (formats.credentials or formats.heads):
        for run, first, end in _fitting([texts[i][a:b].encode() for i, a, b in runs], formats, margin):
            i, begin, _ = runs[run]
            inferred.setdefault(i, []).append((begin + first, len(PATTERNS), begin + end, texts[i][begin + first : begin + end]))
    names = [*(kind for kind, *_ in PATTERNS), INFERRED]
    for i, spans in enumerate(taken):
        yield [(names[kind], start, end) for start, kind, end, _ in sorted(spans + inferred.get(i, []))]


def credentials(text: Column, formats: Formats) -> Column:
    """All credentials of a text: an array of ``kind``, ``start``, ``end``.

    Positions are characters, ``end`` exclusive.  Kinds are those of the
    patterns, and ``inferred`` for strings that only look like a learnt format.
    A null text has none.
    """

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(list(find(part.fillna("").tolist(), formats)), dtype=object)

    return of(text)
