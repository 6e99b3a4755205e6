import pytest

from marketlens.plans import addresses, posts, text
from tests.helpers import assert_same_rows, data_dir, duck, odd_dir

CASES = [
    (addresses.distinct_departments, addresses.DISTINCT_DEPARTMENTS_SQL),
    (addresses.address_enrichment, addresses.ADDRESS_ENRICHMENT_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.token_pairs, text.TOKEN_PAIRS_SQL),
    (text.filter_contains, text.FILTER_CONTAINS_SQL),
    (text.line_features, text.LINE_FEATURES_SQL),
    (text.line_tokens, text.LINE_TOKENS_SQL),
    (posts.post_parse, posts.POST_PARSE_SQL),
    (posts.struct_flatten, posts.STRUCT_FLATTEN_SQL),
    (posts.filter_language, posts.FILTER_LANGUAGE_SQL),
    (posts.hashtags, posts.HASHTAGS_SQL),
    (posts.post_payloads, posts.POST_PAYLOADS_SQL),
    (posts.quarter_hour_label, posts.QUARTER_HOUR_LABEL_SQL),
    (posts.retweet_rate, posts.RETWEET_RATE_SQL),
    (posts.post_kpis, posts.POST_KPIS_SQL),
    (posts.post_kpi_window, posts.POST_KPI_WINDOW_SQL),
    (posts.sort_by_slot, posts.SORT_BY_SLOT_SQL),
    (posts.default_event_date, posts.DEFAULT_EVENT_DATE_SQL),
    (posts.row_count, posts.ROW_COUNT_SQL),
    (posts.phone_validation, posts.PHONE_VALIDATION_SQL),
    (posts.phone_check_sql, posts.PHONE_VALIDATION_SQL),
    (posts.json_parse, posts.PARSED_ZIPCODES_SQL),
    (posts.global_view_sql, posts.ROWS_PER_STATE_SQL),
]


@pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    assert_same_rows(query(spark, folder), duck(folder), sql)
