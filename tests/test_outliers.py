"""Unusual prices against medians of exact fractions."""

import re
from collections import defaultdict
from fractions import Fraction
from statistics import median

import pytest

from marketlens.operators import retail as ops
from marketlens.plans import retail
from marketlens.session import read_table
from tests.helpers import data_dir, odd_dir


def brute_force(rows):
    items = defaultdict(list)
    for row_id, (item, price) in {r[0]: r[1:] for r in rows}.items():
        if item is not None and price is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", price.strip(" ")):
            items[item].append((row_id, Fraction(price.strip(" "))))
    found = {}
    for item, lines in items.items():
        usual = median(price for _, price in lines)
        spread = median(abs(price - usual) for _, price in lines)
        found |= {i: (item, float(p), float(usual), float(spread)) for i, p in lines if abs(p - usual) > 10 * spread}
    return found


def check(result, rows):
    got = result.collect()
    assert {r["id"]: tuple(r)[1:] for r in got} == {i: (v[0], *map(pytest.approx, v[1:])) for i, v in brute_force(rows).items()}
    assert len(got) == len({r["id"] for r in got})
    return len(got)


@pytest.mark.parametrize("folder", [data_dir("0.001"), data_dir("0.1"), odd_dir()], ids=["sf0.001", "sf0.1", "odd"])
def test_invoices(spark, folder):
    rows = read_table(spark, folder, "invoice_rows").select("id", "StockCode", "UnitPrice").collect()
    check(retail.price_outliers(spark, folder), [tuple(r) for r in rows])


def test_planted_errors_are_found(spark):
    # Made-up prices: exactly ten times the spread is no outlier, without spread every other price is one.
    prices = {"a": ["1.0", "1.1", "0.9", "1.1", "0.9", "2.0", "2.01", "100"], "b": ["5"] * 5 + ["5.01"], "c": ["1", "900"], "d": ["7"]}
    rows = [(10 * n + i, item, p) for n, (item, ps) in enumerate(prices.items()) for i, p in enumerate(ps)]
    rows += [rows[0], rows[7], (90, None, "1"), (91, "a", "1,5"), (92, "a", None), (93, "a", " 1.0 ")]
    table = spark.createDataFrame(rows, "id long, StockCode string, UnitPrice string")
    assert check(ops.price_outliers(table), rows) >= 2
    assert ops.price_outliers(table.limit(0)).count() == 0
