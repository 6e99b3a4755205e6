import pytest

from marketlens.plans import retail as q
from tests.helpers import assert_same_rows, data_dir, duck, odd_dir

CASES = [
    (q.union_daily_files, q.UNION_DAILY_FILES_SQL),
    (q.select_cast_alias, q.SELECT_CAST_ALIAS_SQL),
    (q.with_columns, q.WITH_COLUMNS_SQL),
    (q.invoice_amounts, q.INVOICE_AMOUNTS_SQL),
    (q.flat_discount, q.FLAT_DISCOUNT_SQL),
    (q.tiered_discount, q.TIERED_DISCOUNT_SQL),
    (q.undiscounted_lines, q.UNDISCOUNTED_LINES_SQL),
    (q.date_parse, q.DATE_PARSE_SQL),
    (q.date_arithmetic, q.DATE_ARITHMETIC_SQL),
    (q.date_epoch_format, q.DATE_EPOCH_FORMAT_SQL),
    (q.load_stamps, q.LOAD_STAMPS_SQL),
    (q.clean_columns, q.CLEAN_COLUMNS_SQL),
]


@pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    assert_same_rows(query(spark, folder), duck(folder), sql)
