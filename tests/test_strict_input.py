"""Input that is allowed but rare: odd JSON, long fractions, line breaks in values, empty tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions import numbers
from marketlens.operators import posts, retail, text, zipcodes
from marketlens.plans import jobs, streams
from marketlens.session import fresh_path
from marketlens.sources import files


def test_json_types_are_strict(spark):
    values = [
        '{"id": 5, "text": "a", "event_date": 1700000000, "retweetCount": 3}',
        '{"id": "5", "event_date": "2024-01-02T03:04:05Z", "retweetCount": "3"}',
        '{"id": "5"} tail', "{'id': '5'}", '{"id": "5"},{"id": "6"}', "[1]", "5", "", None, ' {"id": "7"}\n',
    ]
    rows = posts.parse_posts(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, value string"), keep=["n"])
    got = {r["n"]: r for r in rows.collect()}
    assert (got[0]["id"], got[0]["text"], got[0]["event_date"], got[0]["retweetCount"]) == (None, "a", None, 3)
    assert got[1]["id"] == "5" and got[1]["event_date"].hour == 3 and got[1]["retweetCount"] is None
    assert [got[i]["id"] for i in range(2, 10)] == [None] * 7 + ["7"]
    zips = spark.createDataFrame([(0, 1, '{"Zipcode": 704, "City": 5, "State": "PR"}')], "partition int, offset int, value string")
    assert tuple(zipcodes.parse_zipcodes(zips).first())[2:] == (704, None, None, "PR")


def test_timestamps_have_a_date(spark):
    times = ["10:15:00", "T10:15:00Z", "2024", "2024-03", "2024-03-01T10:15:00Z", "2024-03-01T12:15:00+02:00", "soon"]
    table = spark.createDataFrame([(i, f'{{"event_date": "{t}"}}') for i, t in enumerate(times)], "n int, value string")
    got = {r["n"]: r["event_date"] for r in posts.parse_posts(table, keep=["n"]).collect()}
    assert [got[i] and got[i].hour for i in range(7)] == [None] * 4 + [10, 10, None]


def test_inferred_codes_come_back_as_stored(spark):
    path = fresh_path(spark, "codes")
    # Made-up columns that look like numbers, switches and times.
    lines = ["a;b;c;d;e;n", "01047;TRUE;1E3;2024-01-01 10:00; x ;1", "00;false;2;;7;2", ";;;;;3"]
    files.write_text(spark.createDataFrame([("\n".join(lines),)], "value string"), path)
    got = files.read_csv_infer(spark, path, sep=";", codes=["a", "b", "c", "d", "e"]).orderBy("n").collect()
    assert [tuple(r) for r in got] == [
        ("1047", "TRUE", "1E3", "2024-01-01 10:00", " x ", 1), ("0", "false", "2", None, "7", 2), (None, None, None, None, None, 3),
    ]


def test_amounts_keep_every_decimal(spark):
    rows = [("1000", "1.00005"), ("3", "0.00166667"), ("99999999999999", "2"), ("x", "1"), ("10000000000", "1.00005"), ("1", "0.0000000001")]
    amounts = spark.createDataFrame(rows, "Quantity string, UnitPrice string").select(retail.total_amount()).collect()
    assert [r[0] for r in amounts] == [Decimal("1000.05"), Decimal("0.01"), Decimal("199999999999998.00"), None, Decimal("10000500000.00"), None]


def test_extreme_division_and_carriage_returns(spark):
    row = spark.range(1).select(numbers.truncating_division_or_zero(F.lit(-(2**31)), F.lit(-1))).first()
    assert row[0] == 0
    assert tuple(text.parse_count_lines(spark.createDataFrame([("(a\r,3)",)], "value string")).first()) == ("a\r", 3)


def test_address_with_a_line_break(spark):
    columns = "id_bano,numero_voie,nom_voie,code_postal,nom_commune,code_source_bano,latitude,longitude"
    path = fresh_path(spark, "addresses")
    # A made-up address whose street name spans two lines.
    files.write_text(spark.createDataFrame([(f'{columns}\n1,2,"Rue\nBasse",75001,Paris,OSM,1.0,2.0',)], "value string"), path)
    row = jobs.address_department_export(spark, path, fresh_path(spark, "out")).first()
    assert row["nom_voie"] == "Rue\nBasse"
    with pytest.raises(Exception, match="Malformed"):
        jobs.address_department_export(spark, path, fresh_path(spark, "out"), multi_line=False).collect()


def test_slots_come_sorted(spark):
    kpis = spark.range(60).select(
        F.lit(None).cast("date").alias("event_day"), F.format_string("%02d", (F.col("id") * 7) % 60).alias("slot"),
        F.lit(1).alias("posts"), F.lit(0).alias("retweeted"), F.lit(0.0).alias("rate"),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert [r["position"] for r in posts.sort_by_slot(kpis).collect()] == list(range(1, 61))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_manifest_of_a_folder_with_a_scheme(spark):
    path = fresh_path(spark, "listed").removeprefix("file:")
    spark.range(1).coalesce(1).write.parquet(path)
    for folder in (path, f"file:{path}", f"file://{path}/"):
        assert files.file_manifest(spark, folder).count() == 1


def test_every_bad_spool_row_is_kept(spark):
    spool, out, errors, archive, checkpoint = (fresh_path(spark, n).removeprefix("file:") for n in "soeac")
    header = "id,source_file,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,InvoiceTimestamp"
    # Made-up rows without an id, two of them equal.
    bad = [f",f,{i},,,,,,,," for i in (1, 2, 3, 3)] + ["9,short"]
    files.write_text(spark.createDataFrame([("\n".join([header, *bad]),)], "value string").coalesce(1), spool)
    streams.ingest_spool(spark, spool, "part-*.txt", out, errors, archive, checkpoint)
    assert spark.read.parquet(errors).count() == 5 and streams.spooled_rows(spark, out).count() == 0


def test_no_kpi_batches(spark):
    assert streams.read_kpi_batches(spark, fresh_path(spark, "never-written")).count() == 0
