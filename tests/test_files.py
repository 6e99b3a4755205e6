import os

from pyspark.sql import functions as F

from marketlens.plans import files as q
from marketlens.session import fresh_path
from marketlens.sources import files
from tests.helpers import assert_same_rows, data_dir, duck, odd_dir

FOLDERS = [data_dir("0.01"), odd_dir()]


def _data_files(path):
    path = path.removeprefix("file:")
    return [f for f in os.listdir(path) if not f.startswith((".", "_"))]


def test_csv_sink_overwrite_leaves_one_file(spark):
    for folder in FOLDERS:
        df = q.csv_sink_overwrite(spark, folder)
        assert_same_rows(df, duck(folder), q.CSV_SINK_OVERWRITE_SQL)
        path = df.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
        (only,) = _data_files(path)
        with open(os.path.join(path, only)) as fh:
            head = fh.readline().rstrip("\n")
        assert head == "orderid,state,city,totalprice"


def test_csv_sink_append_keeps_earlier_files(spark):
    for folder in FOLDERS:
        df = q.csv_sink_append(spark, folder)
        assert_same_rows(df, duck(folder), q.CSV_SINK_APPEND_SQL)
        path = df.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
        for name in _data_files(path):
            with open(os.path.join(path, name)) as fh:
                assert not fh.readline().startswith("orderid,")


def test_orc_round_trip(spark):
    for folder in FOLDERS:
        assert_same_rows(q.orc_sink(spark, folder), duck(folder), q.ORC_SINK_SQL)


def test_table_round_trip(spark):
    for folder in FOLDERS:
        assert_same_rows(q.table_scan(spark, folder), duck(folder), q.TABLE_SCAN_SQL)


def test_text_sink_lines(spark):
    for folder in FOLDERS:
        assert_same_rows(q.text_sink(spark, folder), duck(folder), q.TEXT_SINK_SQL)


def test_csv_values_survive(spark):
    # Made-up values covering quoting, spaces, newlines and empties.
    values = [None, "", "a,b", 'a"b', "a\\b", "a\nb", " x ", "\tx\t", "é", "a\r\nb", '"q"']
    df = spark.createDataFrame(list(enumerate(values)), "id long, v string")
    out = fresh_path(spark, "csv-values")
    files.write_csv(df, out, sep="\t")
    back = {r.id: r.v for r in files.read_csv_text(spark, out, sep="\t").collect()}
    assert {int(k): v for k, v in back.items()} == {
        i: (v if v else None) for i, v in enumerate(values)
    }


def test_partitioned_export_single_pass_keeps_leading_zero(spark):
    # Made-up addresses: two departments, one with a leading zero, one null.
    rows = [("1", "01400"), ("2", "01500"), ("3", "97400"), ("4", None)]
    df = spark.createDataFrame(rows, "id string, code string").withColumn(
        "dep", F.substring("code", 1, 2)
    )
    out = fresh_path(spark, "export")
    files.write_csv_partitioned(df.where("dep IS NOT NULL"), "dep", out, folder_column="dep_folder")
    assert sorted(_data_files(out.removeprefix("file:"))) == ["dep_folder=01", "dep_folder=97"]
    for sub in ("dep_folder=01", "dep_folder=97"):
        assert len(_data_files(os.path.join(out, sub))) == 1
    # A second export of one department replaces only that folder.
    files.write_csv_partitioned(df.where("dep = '97'"), "dep", out, folder_column="dep_folder")
    back = files.read_csv_partitioned(spark, out, df.schema, "dep_folder")
    assert sorted((r.id, r.dep) for r in back.collect()) == [("1", "01"), ("2", "01"), ("3", "97")]


def test_file_manifest_lists_direct_files_only(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(b"12345")
    (tmp_path / "b.bin").write_bytes(b"1")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "c.bin").write_bytes(b"123")
    got = {r.path.rsplit("/", 1)[1]: r.length for r in files.file_manifest(spark, str(tmp_path)).collect()}
    assert got == {"a.bin": 5, "b.bin": 1}


def test_csv_scan_infer_types(spark, tmp_path):
    # Made-up semicolon file.
    (tmp_path / "a.csv").write_text("id;price;name\n1;2.5;x\n2;3;y\n")
    df = files.read_csv_infer(spark, str(tmp_path / "a.csv"), sep=";")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "string"]


def test_persisted_releases_the_table(spark):
    from marketlens.operators.tables import persisted

    df = spark.range(10)
    with persisted(df) as kept:
        assert kept.is_cached and kept.count() == 10
    assert not df.is_cached


def test_declared_schema_nulls_bad_fields_and_keeps_rows(spark, tmp_path):
    from marketlens.schemas import ORDERS

    # Made-up order rows; the second has text where numbers belong.
    header = "\t".join(f.name for f in ORDERS.fields)
    good = "1\t2\t3\t2024-01-01T10:00:00.000Z\tBoston\tMA\t02101\tVI\t9.5\t1\t2"
    bad = "4\tx\t3\tnot a time\tBoston\tMA\t02101\tVI\tcheap\t1\t2"
    (tmp_path / "o.tsv").write_text(f"{header}\n{good}\n{bad}\n")
    rows = files.read_csv_schema(spark, str(tmp_path / "o.tsv"), ORDERS, sep="\t").orderBy("orderid").collect()
    assert [r.orderid for r in rows] == [1, 4]
    assert (rows[1].customerid, rows[1].orderdate, rows[1].totalprice, rows[1].zipcode) == (None, None, None, "02101")


def test_hot_key_spread_over_several_files(spark):
    df = spark.range(1000).select(F.lit("75").alias("dep"), F.col("id").cast("string").alias("id"))
    out = fresh_path(spark, "spread")
    files.write_csv_partitioned(df, "dep", out, files_per_key=3, folder_column="dep_folder")
    assert 1 < len(_data_files(os.path.join(out, "dep_folder=75"))) <= 3
    back = files.read_csv_partitioned(spark, out, df.schema, "dep_folder")
    assert back.count() == 1000 and back.select("id").distinct().count() == 1000


def test_orc_files_record_the_order_id_bloom_filter(spark):
    df = q.orc_sink(spark, data_dir("0.001"))
    jvm = spark._jvm
    reader = jvm.org.apache.orc.OrcFile.createReader(
        jvm.org.apache.hadoop.fs.Path(df.inputFiles()[0]),
        jvm.org.apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration()),
    )
    columns = reader.getSchema().getMaximumId() + 1
    gateway = spark.sparkContext._gateway
    included, wanted = gateway.new_array(jvm.boolean, columns), gateway.new_array(jvm.boolean, columns)
    for i in range(columns):
        included[i] = True
    wanted[1] = wanted[2] = True  # orderid and customerid
    index = reader.rows().readRowIndex(0, included, wanted).getBloomFilterIndex()
    assert index[1] is not None and index[2] is None


def test_line_splittable_csv_spreads_one_file_over_tasks(spark, tmp_path):
    # Made-up rows: one 4 MB file.
    path = tmp_path / "big.csv"
    path.write_text("a,b\n" + "".join(f"{i},{'x' * 40}\n" for i in range(90_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(1024 * 1024))
    try:
        split = files.read_csv_text(spark, str(path), multi_line=False)
        whole = files.read_csv_text(spark, str(path), multi_line=True)
        assert split.rdd.getNumPartitions() >= 4
        assert whole.rdd.getNumPartitions() == 1
        assert split.count() == whole.count() == 90_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_many_small_texts_are_read_in_few_tasks(spark, tmp_path):
    texts = ["one line", "ends\n", "\n", "", "é\r\n\n", "two\n\nlines", "\ufeffmark\nkept"]
    for n in range(40 * len(texts)):
        (tmp_path / f"{n}.txt").write_bytes(texts[n % len(texts)].encode())
    lines = files.read_small_texts(spark, str(tmp_path))
    want = ["one line", "ends", "", "é\r", "", "two", "", "lines", "\ufeffmark", "kept"]
    assert sorted(r.value for r in lines.collect()) == sorted(40 * want)
    assert lines.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
