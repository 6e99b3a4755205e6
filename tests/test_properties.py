"""Operators checked against plain-Python statements of the same rules on
generated input."""

import re
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.numbers import decimal_text, integer_or_zero, integer_text
from marketlens.functions.text import is_valid_phone, strip_control
from marketlens.operators import text
from marketlens.session import read_table
from tests.helpers import odd_dir

NUMBERISH = st.lists(
    st.text(alphabet="0123456789-., a\t\n+", max_size=12) | st.none(), min_size=1, max_size=200
)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _int_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if re.fullmatch(r"-?[0-9]+", t):
        v = int(t)
        return v if -(2**31) <= v < 2**31 else None
    return None


def _dec_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        v = Decimal(t).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        return v if abs(v) < Decimal(10) ** 16 else None
    return None


def _int_or_zero_rule(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return 0
    v = int(s)
    return v if -(2**31) <= v < 2**31 else 0


def _strip_rule(s):
    return None if s is None else s.strip("".join(chr(i) for i in range(33)))


@SETTINGS
@given(NUMBERISH)
def test_text_numbers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(
        integer_text("s").alias("i"), decimal_text("s").alias("d"), integer_or_zero("s").alias("z"),
        strip_control("s").alias("t"),
    ).collect()
    for v, r in zip(values, got):
        assert (r.i, r.d, r.z, r.t) == (_int_rule(v), _dec_rule(v), _int_or_zero_rule(v), _strip_rule(v)), v


PHONEISH = st.lists(st.text(alphabet="0123456789 O+\t\n", max_size=14) | st.none(), min_size=1, max_size=200)


@SETTINGS
@given(PHONEISH)
def test_phone_check_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(is_valid_phone("s")).collect()]
    want = [bool(v is not None and re.fullmatch(r"0[0-9]{9}", _strip_rule(v))) for v in values]
    assert got == want


def test_word_count_equals_python_count(spark):
    docs = read_table(spark, odd_dir(), "documents").select("doc_id", "text")
    want = Counter(
        tok
        for (t,) in docs.select("text").collect()
        if t is not None
        for line in t.split("\n")
        for tok in line.split(" ")
        if tok
    )
    got = {r.word: r["count"] for r in text.word_count(docs).collect()}
    assert got == dict(want)
    assert text.token_pairs(docs).agg(F.sum("one")).first()[0] == sum(want.values())
