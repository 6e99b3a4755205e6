"""Many phrases looked up in many texts at once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.tables import materialize

# Characters of phrases that one pass over the texts looks for; a task's automaton
# of them takes some hundred bytes each.
PASS_CHARS = 2_000_000
# Result rows that a task hands over at once.
_ROWS = 50_000


def phrases_in_lines(docs: DataFrame, phrases: DataFrame, pass_chars: int = PASS_CHARS) -> DataFrame:
    """How often each ``phrase`` occurs in the lines of each text.

    Returns ``doc_id``, ``phrase``, ``lines`` (those that hold it) and ``matches``
    (places where it begins, overlapping ones too) for every row of ``docs`` and
    phrase that match.  Phrases are substrings, compared character by character;
    repeated ones count once, empty and null ones never match, nor do null texts.

    All phrases form one automaton, which reads each line once however many there
    are.  Phrases beyond ``pass_chars`` are looked for in further passes.
    """
    # Nothing in a line holds a line feed.
    wanted = phrases.select("phrase").where((F.col("phrase") != "") & ~F.contains("phrase", F.lit("\n")))
    wanted = materialize(wanted.distinct())
    chars = wanted.agg(F.sum(F.length("phrase"))).first()[0] or 0
    passes = 1 + chars // pass_chars
    share = F.pmod(F.xxhash64("phrase"), F.lit(passes))
    return reduce(DataFrame.union, (_search(docs, wanted.where(share == i)) for i in range(passes)))


def _search(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    # One pass of phrases, bounded by its number of characters.
    sent = docs.sparkSession.sparkContext.broadcast(phrases.agg(F.collect_list("phrase")).first()[0])

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for phrase in sent.value:
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()
        rows = []
        for part in parts if len(automaton) else ():
            for doc, text in zip(part["doc_id"], part["text"], strict=True):
                lines, matches = Counter(), Counter()
                for line in text.split("\n"):
                    found = Counter(phrase for _, phrase in automaton.iter(line))
                    lines.update(found.keys())
                    matches.update(found)
                rows += [(doc, phrase, lines[phrase], n) for phrase, n in matches.items()]
                if len(rows) >= _ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "phrase", "lines", "matches"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    return texts.mapInPandas(search, f"doc_id {kind}, phrase string, lines long, matches long")
