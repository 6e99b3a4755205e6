"""Customer scores against their SQL and against counting who is worse."""

import datetime as dt
import random

import pytest

from marketlens.operators import segments
from marketlens.plans import customers
from tests.helpers import assert_same_rows, data_dir, duck, odd_dir


@pytest.mark.parametrize("folder", [data_dir("0.001"), data_dir("0.1"), odd_dir()], ids=["sf0.001", "sf0.1", "odd"])
def test_matches_sql(spark, folder):
    assert assert_same_rows(customers.customer_segments(spark, folder), duck(folder), customers.CUSTOMER_SEGMENTS_SQL)


@pytest.mark.parametrize("number", [0, 1, 4, 5, 333])
def test_scores_count_the_customers_that_are_worse(spark, number):
    # Made-up orders: many customers spend the same, prices are missing or no numbers.
    draw = random.Random(number)
    prices = [None, float("nan"), 0.005, 1.005, 10.0, 10.0, 1e9]
    rows = [(i, dt.datetime(2024, 12, draw.randrange(1, 32), 12), draw.choice(prices)) for i in range(number) for _ in range(draw.randrange(1, 4))]
    rows += [(-1, None, 5.0), (-2, dt.datetime(2025, 1, 1), 5.0)]
    found = segments.segment_customers(spark.createDataFrame(rows, "customerid long, orderdate timestamp, totalprice double"), "2025-01-01").collect()
    assert sorted(r["customerid"] for r in found) == list(range(number))
    for row in found:
        for score, value in {"recency": lambda r: -r["days_since"], "frequency": lambda r: r["orders"], "money": lambda r: r["spent"]}.items():
            assert row[score] == 1 + 5 * sum(value(r) < value(row) for r in found) // number
