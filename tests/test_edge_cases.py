"""Hand-built rows for the boundary cases of each operator."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import addresses, contacts, orders, posts, retail, text
from marketlens.operators.tables import row_count, union_by_position
from marketlens.functions.dates import quarter_hour_label

INVOICE_COLS = (
    "id long, source_file string, InvoiceNo string, StockCode string, Description string, "
    "Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string, "
    "InvoiceTimestamp string"
)


def _invoices(spark, rows):
    full = [
        (i, "f.csv", r.get("no", "536000"), r.get("code", "10001"), r.get("desc"), r.get("q", "1"),
         r.get("date", "2024-01-01"), r.get("p", "1.00"), r.get("cust"), r.get("country", "France"),
         r.get("ts", "2024-01-01 10:00:00"))
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(full, INVOICE_COLS)


def test_discount_boundaries(spark):
    amounts = ["14.99", "15", "15.01", "20", "20.01", None]
    inv = _invoices(spark, [{"q": "1", "p": a} for a in amounts])
    flat = [r.discount_flat for r in retail.with_flat_discount(inv).orderBy("id").collect()]
    tiered = [(r.discount, r.net_income) for r in retail.with_tiered_discount(inv).orderBy("id").collect()]
    assert flat == [0, 0, 3, 3, 3, 0]
    assert tiered == [
        (0, Decimal("14.99")),
        (3, Decimal("12.00")),
        (3, Decimal("12.01")),
        (3, Decimal("17.00")),
        (4, Decimal("16.01")),
        (None, None),
    ]


def test_amounts_round_half_away_from_zero_and_keep_cancellations(spark):
    inv = _invoices(spark, [{"q": "3", "p": "0.125"}, {"q": "-3", "p": "0.125"}, {"q": " 4", "p": "1,25"},
                            {"q": "1.5", "p": "2"}, {"q": "abc", "p": "1"}])
    got = [r.total_amount for r in retail.invoice_amounts(inv).orderBy("id").collect()]
    assert got == [Decimal("0.38"), Decimal("-0.38"), None, Decimal("3.00"), None]


def test_order_id_skips_null_client(spark):
    inv = _invoices(spark, [{"no": "536001", "cust": "17850"}, {"no": "C536002", "cust": None}])
    assert [r.order_id for r in retail.invoice_amounts(inv).orderBy("id").collect()] == ["536001|17850", "C536002"]


def test_stock_code_cast(spark):
    inv = _invoices(spark, [{"code": "12345"}, {"code": "12345A"}, {"code": " 42 "}, {"code": "POST"},
                            {"code": "99999999999"}])
    assert [r.stock_code for r in retail.select_cast_alias(inv).orderBy("id").collect()] == [12345, None, 42, None, None]


def test_dates(spark):
    inv = _invoices(spark, [{"date": "2024-01-31"}, {"date": "2023-12-30"}, {"date": "05/01/2024"},
                            {"date": "2024-02-30"}, {"date": "2011-02-28"}, {"date": "2010-12-31"}])
    rows = retail.date_arithmetic(inv, dt.date(2024, 6, 30)).orderBy("id").collect()
    assert [r.plus_2_months for r in rows] == [
        dt.date(2024, 3, 31), dt.date(2024, 2, 29), None, None, dt.date(2011, 4, 28), dt.date(2011, 2, 28)
    ]
    assert rows[0].age_days == 151 and rows[0].quarter == 1
    epoch = retail.date_epoch_format(inv).orderBy("id").first()
    assert (epoch.epoch_seconds, epoch.date_dmy, epoch.date_ymd) == (1706659200, "31-01-2024", "2024-01-31")


def test_load_stamps_midnight_twelve_hour_clock(spark):
    inv = _invoices(spark, [{}])
    r = retail.load_stamps(inv, dt.datetime(2024, 6, 30, 14, 5, 9)).first()
    assert r.load_date == "30/June/2024 12:00:00"


def test_clean_columns(spark):
    inv = _invoices(spark, [
        {"desc": "\t ab \n", "q": "15", "p": "2"},
        {"desc": None, "q": "1.5", "p": "2"},
        {"desc": "x", "q": "-7", "p": "2"},
        {"desc": "x", "q": "12", "p": "0"},
        {"desc": "x", "q": " 10", "p": "abc"},
    ])
    got = [(r.description_length, r.quantity_int, r.price_int, r.quantity_per_price)
           for r in retail.clean_columns(inv).orderBy("id").collect()]
    assert got == [(2, 15, 2, 7), (None, 0, 2, 0), (1, -7, 2, -3), (1, 12, 0, 0), (1, 0, 0, 0)]


def test_union_keeps_copies(spark):
    a = spark.createDataFrame([(1, "x")], "a long, b string")
    b = spark.createDataFrame([(1, "x")], "c long, d string")
    assert union_by_position(a, b).count() == 2


def test_product_id_checks(spark):
    ids = ["12345", "  12345 ", "1234", "123456", "", "P12345"]
    df = spark.createDataFrame([(i, "G", "gc", "Y", "1") for i in ids],
                               "PRODUCTID string, PRODUCTGROUPNAME string, PRODUCTGROUPCODE string, INSTOCKFLAG string, FULLPRICE string")
    assert sorted(r.PRODUCTID for r in orders.product_id_valid(df).collect()) == ["  12345 ", "12345"]
    assert sorted(r.PRODUCTID for r in orders.product_id_invalid(df).collect()) == ["", "1234"]


def test_phone_validation(spark):
    # Made-up phone numbers.
    numbers = ["0612345678", " \t0612345678\n", "+33612345678", "06123456789", "06O2345678", "", None, "06 12 34 56 78"]
    df = spark.createDataFrame(list(enumerate(numbers)), "contact_id long, phone_number string")
    got = [r.is_valid for r in contacts.phone_validation(df).orderBy("contact_id").collect()]
    assert got == [True, True, False, False, False, False, False, False]
    sql = [r.is_valid for r in contacts.phone_check_sql(spark, df, "phones_edge").orderBy("contact_id").collect()]
    assert sql == got


def test_departments_and_labels(spark):
    df = spark.createDataFrame(
        [("1", "01400", "C+O"), ("2", "97400", "osm"), ("3", None, None), ("4", " 75011", "OSM"), ("5", "1400", "XX")],
        "id_bano string, code_postal string, code_source_bano string",
    )
    rows = {r.id_bano: (r.department, r.source_label) for r in addresses.enrich(df).collect()}
    assert rows == {"1": ("01", "Cadastre OSM"), "2": ("97", None), "3": (None, None), "4": (" 7", "OpenStreetMap"), "5": ("14", None)}
    assert sorted(r.department for r in addresses.distinct_departments(df).collect()) == [" 7", "01", "14", "97"]


def test_word_count_drops_empty_tokens(spark):
    df = spark.createDataFrame([(1, "a  A a "), (2, " a\n\nb\tc"), (3, None)], "doc_id long, text string")
    got = {r.word: r["count"] for r in text.word_count(df).collect()}
    assert got == {"a": 3, "A": 1, "b\tc": 1}
    pairs = text.token_pairs(df)
    assert pairs.count() == sum(got.values())


def test_line_tokens_and_features(spark):
    df = spark.createDataFrame([(1, "Data data\n  \nÉté ß")], "doc_id long, text string")
    toks = [(r.tokens, r.n_tokens, r.first_token) for r in text.line_tokens(df).collect()]
    assert toks == [(["Data", "data"], 2, "data"), ([], 0, None), (["Été", "ß"], 2, "été")]
    feats = [(r.line_upper, r.length, r.has_keyword) for r in text.line_features(df, "data").collect()]
    assert feats == [("DATA DATA", 9, True), ("  ", 2, False), ("ÉTÉ SS", 5, False)]


def test_quarter_hour_labels(spark):
    ts = ["2024-03-01 09:14:59", "2024-03-01 09:15:00", "2024-03-01 23:45:00", None]
    df = spark.createDataFrame([(t,) for t in ts], "t string").select(F.to_timestamp("t").alias("t"))
    assert [r[0] for r in df.select(quarter_hour_label("t")).collect()] == [
        "09:00 - 09:15", "09:15 - 09:30", "23:45 - 23:60", None
    ]


def _messages(spark, posts_json):
    # Made-up post messages.
    return spark.createDataFrame([(v,) for v in posts_json], "value string")


def test_post_kpis_counting_rules(spark):
    base = {"event_date": "2024-03-01T10:01:00Z", "lang": "fr"}
    msgs = _messages(spark, [
        json.dumps({**base, "id": "1", "retweetCount": 0}),
        json.dumps({**base, "id": "2", "retweetCount": 5}),
        json.dumps({**base, "id": "3", "retweetCount": None}),
        json.dumps({**base, "id": None, "retweetCount": 2}),
        json.dumps({**base, "id": "5", "retweetCount": "7", "lang": "es"}),
        "not json",
    ])
    parsed = posts.post_parse(msgs)
    (k,) = posts.post_kpis(parsed).collect()
    assert (k.slot, k.posts, k.retweeted, k.rate) == ("10:00 - 10:15", 3, 2, 66.67)
    per_post = posts.post_kpi_window(parsed).collect()
    assert len(per_post) == 4 and {(r.posts, r.retweeted) for r in per_post} == {(3, 2)}


def test_rate_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (0, 0)], "r long, p long")
    from marketlens.functions.posts import rate_percent

    assert [x[0] for x in df.select(rate_percent("r", "p")).collect()] == [3.13, 33.33, 66.67, None]


def test_parse_rules(spark):
    msgs = _messages(spark, [
        '{"event_date": "2024-03-01T10:01:00Z", "id": "1", "lang": "fr", "retweetCount": "3", "ID": "x"}',
        '{"event_date": "bad", "id": "2", "lang": "FR"',
        "heartbeat",
        None,
    ])
    rows = posts.parse_posts(msgs).collect()
    assert rows[0].retweetCount is None and rows[0].id == "1" and rows[0].event_date is not None
    assert all(r.id is None for r in rows[1:])
    assert posts.post_parse(msgs).count() == 1
    payloads = posts.post_payloads(msgs).collect()
    assert [(r.text_payload, r.full_payload) for r in payloads] == [(None, "fr")]


def test_hashtags_as_written(spark):
    msgs = _messages(spark, [json.dumps({"id": "1", "lang": "en", "text": "go #Spark, now a#b #x #x"})])
    assert [r.hashtag for r in posts.hashtags(posts.parse_posts(msgs)).collect()] == ["#Spark,", "#x", "#x"]


def test_tracked_terms_whole_words(spark):
    texts = ["Spark rocks", "DATA now", "#spark", "spark,", "sparkle", None]
    msgs = _messages(spark, [json.dumps({"id": str(i), "text": t}) for i, t in enumerate(texts)])
    got = sorted(r.id for r in posts.track_terms(posts.parse_posts(msgs), ["spark", "data"]).collect())
    assert got == ["0", "1"]


def test_sort_by_slot_numbers_rows(spark):
    kpis = spark.createDataFrame(
        [(dt.date(2024, 3, 2), "00:00 - 00:15", 1, 0, 0.0), (None, None, 2, 1, 50.0),
         (dt.date(2024, 3, 1), "00:00 - 00:15", 1, 1, 100.0), (dt.date(2024, 3, 1), "00:15 - 00:30", 1, 0, 0.0)],
        "event_day date, slot string, posts long, retweeted long, rate double",
    )
    got = [(r.position, r.event_day, r.slot) for r in posts.sort_by_slot(kpis).orderBy("position").collect()]
    assert got == [
        (1, None, None),
        (2, dt.date(2024, 3, 1), "00:00 - 00:15"),
        (3, dt.date(2024, 3, 2), "00:00 - 00:15"),
        (4, dt.date(2024, 3, 1), "00:15 - 00:30"),
    ]


def test_row_count_of_empty_table(spark):
    empty = spark.createDataFrame([], "a long")
    assert tuple(row_count(empty).first()) == (0, True)


def test_line_value_rounds_before_summing(spark):
    lines = spark.createDataFrame(
        [("1", "1", "P1", "1", "0.50"), ("2", "1", "P1", "1", "0.50"), ("3", "9", "P1", "1", "1.00"),
         ("4", "1", "P9", "1", "1.00"), ("5", " 1 ", "P1", "x", "1.00")],
        "orderlineid string, orderid string, productid string, numunits string, totalprice string",
    )
    orders_df = spark.createDataFrame([(1, "NY", "A")], "orderid long, state string, city string").withColumns(
        {"totalprice": F.lit(1.0), "customerid": F.lit(1), "orderdate": F.current_timestamp(), "zipcode": F.lit("1")}
    )
    products = spark.createDataFrame([("P1", "g", "gc", "Y")], "PRODUCTID string, PRODUCTGROUPNAME string, PRODUCTGROUPCODE string, INSTOCKFLAG string")
    (r,) = orders.sales_by_city_from_lines(lines, orders_df, products, scale=0, out_scale=2).collect()
    assert r.total_sales == Decimal("2.00")
    facts = orders.join_order_facts(lines, orders_df, products)
    assert sorted(x.orderlineid for x in facts.collect()) == ["1", "2", "5"]


def test_command_line_lists_every_plan_query():
    import inspect

    from marketlens.__main__ import QUERIES
    from marketlens.plans import addresses as a, files as f, orders as o, posts as p, retail as r, streams as s, text as t

    for module in (a, f, o, p, r, s, t):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                assert name in QUERIES, name


def test_sales_use_prices_with_all_their_places(spark):
    lines = spark.createDataFrame(
        [("1", "7", "p", "1000", "1.00005"), ("2", "7", "p", "3", "0.335")],
        "orderlineid string, orderid string, productid string, numunits string, totalprice string",
    )
    orders_df = spark.sql(
        "SELECT 7L AS orderid, 1L AS customerid, current_timestamp() AS orderdate, 'B' AS city, 'MA' AS state, '1' AS zipcode, 1d AS totalprice"
    )
    products = spark.sql("SELECT 'p' AS PRODUCTID, 'G' AS PRODUCTGROUPNAME, 'GG' AS PRODUCTGROUPCODE, 'Y' AS INSTOCKFLAG")
    (city,) = orders.sales_by_city_from_lines(lines, orders_df, products).collect()
    assert str(city.total_sales) == "1001.055"
    per_line = orders.state_sales_window(lines, orders_df, products).collect()
    assert {str(r.state_sales) for r in per_line} == {"1001.055"} and len(per_line) == 2
