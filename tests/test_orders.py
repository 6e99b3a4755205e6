import pytest

from marketlens.plans import orders as q
from tests.helpers import assert_same_rows, data_dir, duck, odd_dir

CASES = [
    (q.join_lines_orders, q.JOIN_LINES_ORDERS_SQL),
    (q.join_order_facts, q.ORDER_FACTS_SQL),
    (q.sales_by_city, q.SALES_BY_CITY_SQL),
    (q.state_sales_window, q.STATE_SALES_WINDOW_SQL),
    (q.order_time_bucket, q.ORDER_TIME_BUCKET_SQL),
    (q.filter_equals, q.FILTER_EQUALS_SQL),
    (q.first_n, q.FIRST_N_SQL),
    (q.product_strings, q.PRODUCT_STRINGS_SQL),
    (q.product_id_valid, q.PRODUCT_ID_VALID_SQL),
    (q.product_id_invalid, q.PRODUCT_ID_INVALID_SQL),
]


@pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    assert_same_rows(query(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_sales_report_in_spark_sql(spark, folder):
    assert_same_rows(q.sales_report_sql(spark, folder), duck(folder), q.SALES_BY_CITY_WHOLE_SQL)


def test_order_messages_parse_to_the_same_objects(spark):
    import json

    folder = data_dir("0.01")
    got = {r.key: json.loads(r.value) for r in q.order_messages(spark, folder).collect()}
    want = {k: json.loads(v) for _, k, v in duck(folder).execute(q.ORDER_MESSAGES_SQL).fetchall()}
    assert got == want
    assert all(len(v) == 11 for v in got.values())
