import datetime as dt

import pytest

from marketlens.operators import customers as ops
from marketlens.plans import customers as q
from tests.helpers import assert_same_rows, data_dir, duck, odd_dir

CASES = [
    (q.order_reconciliation, q.ORDER_RECONCILIATION_SQL),
    (q.customer_retention, q.CUSTOMER_RETENTION_SQL),
    (q.product_affinity, q.PRODUCT_AFFINITY_SQL),
    (q.cancellation_matching, q.CANCELLATION_MATCHING_SQL),
]


@pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    assert assert_same_rows(query(spark, folder), duck(folder), sql)


def test_a_cancellation_takes_the_latest_strictly_earlier_purchase(spark):
    # Made-up invoice lines of one item: ties, copies, no customer, unreadable time.
    rows = [
        (1, "500", "7", "2024-01-01 10:00:00"),
        (3, "501", "7", "2024-01-02 10:00:00"),
        (2, "502", "7", "2024-01-02 10:00:00"),
        (4, "503", "7", "2024-01-03 10:00:00"),
        (5, "C1", "7", "2024-01-03 10:00:00"),
        (5, "C1", "7", "2024-01-03 10:00:00"),
        (6, "C2", "7", "2024-01-01 10:00:00"),
        (7, "C3", None, "2024-01-09 10:00:00"),
        (8, "C4", "7", "soon"),
        (9, None, "7", "2024-01-02 12:00:00"),
        (10, "c5", None, "2024-01-02 12:00:00"),
    ]
    table = spark.createDataFrame(
        [(*row[:3], "A1", row[3]) for row in rows],
        "id long, InvoiceNo string, CustomerID string, StockCode string, InvoiceTimestamp string",
    )
    got = {r["id"]: (r["purchase_id"], r["purchase_invoice"], r["purchase_time"]) for r in ops.match_cancellations(table).collect()}
    nothing = (None, None, None)
    assert got == {5: (2, "502", dt.datetime(2024, 1, 2, 10)), 6: nothing, 7: nothing, 8: nothing}
