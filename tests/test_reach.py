"""Customers from merged summaries against exact counts."""

import pytest
from pyspark.sql import functions as F

from marketlens.plans import reach
from marketlens.session import fresh_path, read_table
from tests.helpers import data_dir, duck, odd_dir

EXACT_SQL = """
WITH o AS (SELECT *, CAST(date_trunc('month', orderdate) AS DATE) AS month FROM shop_orders WHERE orderdate IS NOT NULL)
SELECT month, state, city, grouping(month) = 1, grouping(state) = 1, grouping(city) = 1, count(DISTINCT customerid)
FROM o GROUP BY CUBE (month, state, city)
"""


def exact(folder):
    return {tuple(row[:6]): row[6] for row in duck(folder).execute(EXACT_SQL).fetchall()}


@pytest.mark.parametrize("folder", [data_dir("0.01"), data_dir("0.1"), odd_dir()], ids=["sf0.01", "sf0.1", "odd"])
def test_every_count_is_close(spark, folder):
    rows = reach.customer_reach(spark, folder).collect()
    want = exact(folder)
    got = {tuple(row)[:6]: row["customers"] for row in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(abs(got[key] - n) <= 0.05 * n for key, n in want.items())


def test_months_and_repeated_orders_are_added_apart(spark):
    orders = read_table(spark, data_dir("0.01"), "shop_orders")
    store = fresh_path(spark, "reach")
    first = orders.where("orderdate < '2024-01-01'")
    for part in (first, orders.where("orderdate >= '2024-01-01'"), first):
        reach.add_orders(part, store)
    whole = fresh_path(spark, "reach")
    reach.add_orders(orders, whole)
    parts, once = ({tuple(r)[:6]: r["customers"] for r in reach.reach(spark, path).collect()} for path in (store, whole))
    assert parts.keys() == once.keys()
    assert all(parts[key] == pytest.approx(n, rel=0.01) for key, n in once.items())


def test_no_orders(spark):
    store = fresh_path(spark, "reach")
    reach.add_orders(read_table(spark, data_dir("0.001"), "shop_orders").where(F.lit(False)), store)
    assert reach.reach(spark, store).count() == 0
