"""Sales forecasts against their SQL, a plain replay and held-out months."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from marketlens.operators.forecast import forecast_next_month
from marketlens.plans import orders
from tests.helpers import assert_same_rows, data_dir, duck, odd_dir

MONTHS = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(60)]


def replay(sales):
    level = sum(sales[:12]) / 12
    season = [x - level for x in sales[:12]]
    for month, x in enumerate(sales[12:]):
        level = 0.3 * (x - season[month]) + 0.7 * level
        season.append(0.2 * (x - level) + 0.8 * season[month])
    return level + season[-12]


@pytest.mark.parametrize("folder", [data_dir("0.001"), data_dir("0.01"), odd_dir()], ids=["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, folder):
    assert assert_same_rows(orders.demand_forecast(spark, folder), duck(folder), orders.DEMAND_FORECAST_SQL)


def forecasts(spark, series):
    rows = [(name, month, Decimal(x)) for name, values in series.items() for month, x in zip(MONTHS, values) if x]
    table = spark.createDataFrame(rows, "item string, month date, sales decimal(38,3)")
    return {r["item"]: r for r in forecast_next_month(table, "item").collect()}


def test_growing_seasonal_sales_are_forecast_better_than_by_last_year(spark):
    # Made-up sales: growth, a yearly wave and a little disturbance.
    sales = [round(1000 + 20 * m + 300 * math.sin(m * math.pi / 6) + 37 * m % 50) for m in range(60)]
    errors, naive = 0, 0
    for upto in (36, 43, 50, 59):
        found = forecasts(spark, {"a": sales[:upto]})["a"]
        assert found["forecast"] == pytest.approx(replay(sales[:upto])) and found["forecast_month"] == MONTHS[upto]
        errors += abs(found["forecast"] - sales[upto])
        naive += abs(float(found["last_year"]) - sales[upto])
    assert errors < naive / 2


def test_short_and_missing_months(spark):
    assert forecasts(spark, {"a": [5] * 11}) == {} == forecasts(spark, {})
    found = forecasts(spark, {"a": [12] * 12, "b": [24] + [0] * 11, None: [0] * 11 + [6]})
    assert {k: (r["forecast"], r["last_year"]) for k, r in found.items()} == {"a": (12, 12), "b": (24, 24), None: (0, 0)}
