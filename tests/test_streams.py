import pytest
from pyspark.sql import functions as F

from marketlens.plans import posts, streams
from marketlens.session import fresh_path
from marketlens.streaming import jobs, sinks, sources
from tests.helpers import assert_same_rows, data_dir, duck, odd_dir

CASES = [
    (streams.stream_values, streams.STREAM_VALUES_SQL),
    (streams.stream_envelope, streams.STREAM_ENVELOPE_SQL),
    (streams.stream_offset_audit, streams.STREAM_OFFSET_AUDIT_SQL),
    (streams.stream_post_kpis, streams.STREAM_POST_KPIS_SQL),
    (streams.hashtag_window_stream, streams.HASHTAG_WINDOW_STREAM_SQL),
    (streams.hashtag_burst_stream, streams.HASHTAG_BURST_STREAM_SQL),
    (streams.tracked_term_stream, streams.TRACKED_TERM_STREAM_SQL),
    (streams.stream_idempotent_delivery, streams.STREAM_IDEMPOTENT_DELIVERY_SQL),
    (streams.author_sessions_stream, streams.AUTHOR_SESSIONS_STREAM_SQL),
    (streams.zipcode_stream_consumer, streams.ZIPCODE_STREAM_CONSUMER_SQL),
]


@pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    assert_same_rows(query(spark, folder), duck(folder), sql)


@pytest.fixture(scope="module")
def tables_in_parts(spark, tmp_path_factory):
    """Message tables as folders of several files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("post_messages", "zipcode_messages"):
        spark.read.parquet(f"{data_dir('0.001')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


IN_PARTS = [
    (streams.author_sessions_stream, streams.AUTHOR_SESSIONS_STREAM_SQL),
    (streams.hashtag_window_stream, streams.HASHTAG_WINDOW_STREAM_SQL),
    (streams.stream_envelope, streams.STREAM_ENVELOPE_SQL),
    (streams.hashtag_burst_stream, streams.HASHTAG_BURST_STREAM_SQL),
    (streams.stream_idempotent_delivery, streams.STREAM_IDEMPOTENT_DELIVERY_SQL),
    (streams.stream_offset_audit, streams.STREAM_OFFSET_AUDIT_SQL),
    (streams.stream_post_kpis, streams.STREAM_POST_KPIS_SQL),
    (streams.stream_values, streams.STREAM_VALUES_SQL),
    (streams.tracked_term_stream, streams.TRACKED_TERM_STREAM_SQL),
    (streams.zipcode_stream_consumer, streams.ZIPCODE_STREAM_CONSUMER_SQL),
]


@pytest.mark.parametrize("query,sql", IN_PARTS, ids=[c[0].__name__ for c in IN_PARTS])
def test_reads_a_table_of_several_files(spark, tables_in_parts, query, sql):
    assert_same_rows(query(spark, tables_in_parts), duck(data_dir("0.001")), sql)


def test_event_time_kpis_equal_batch_kpis(spark):
    folder = data_dir("0.01")
    batch = posts.post_kpis(spark, folder).where("event_day IS NOT NULL")
    stream = streams.stream_post_kpis(spark, folder)
    a = {(r.event_day, r.slot): (r.posts, r.retweeted, r.rate) for r in batch.collect()}
    b = {
        (r.window_start.date(), f"{r.window_start:%H:%M} - {r.window_start:%H}:{r.window_start.minute + 15:02d}"): (
            r.posts,
            r.retweeted,
            r.rate,
        )
        for r in stream.collect()
    }
    assert a == b


def _post(spark, rows):
    # Made-up post messages for the window tests.
    import json

    env = [
        (None, json.dumps({"event_date": ts, "id": i, "text": t, "lang": "fr"}), "posts", 0, n, ts.replace("T", " ").rstrip("Z"))
        for n, (i, ts, t) in enumerate(rows)
    ]
    return spark.createDataFrame(env, "key string, value string, topic string, partition int, offset long, timestamp string").withColumn(
        "timestamp", F.to_timestamp("timestamp")
    )


def test_one_hashtag_falls_in_twelve_windows(spark):
    df = _post(spark, [("1", "2024-03-01T10:00:07Z", "go #x")])
    slices = jobs.hashtag_slices(df, "1 day")
    got = jobs.hashtag_windows(slices).collect()
    assert slices.count() == 1
    assert len(got) == 12 and {r["count"] for r in got} == {1}


def test_late_row_beyond_delay_is_dropped_in_append_mode(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    out, ckpt = fresh_path(spark, "late"), fresh_path(spark, "late-ckpt")

    def deliver(rows):
        _post(spark, rows).coalesce(1).write.mode("append").parquet(str(folder))
        stream = sources.message_files(spark, str(folder))
        query = jobs.post_kpis_by_window(stream, "30 minutes")
        sinks.run(sinks.append_files(query, out, ckpt))

    deliver([("1", "2024-03-01T10:00:00Z", "#a")])
    deliver([("2", "2024-03-01T12:00:00Z", "#a")])
    deliver([("3", "2024-03-01T10:01:00Z", "#a")])  # two hours late
    rows = spark.read.parquet(out).collect()
    # Only the 10:00 window is final (the 12:00 one stays open), and the late
    # post did not change it.
    assert [(r.window_start.hour, r.posts) for r in rows] == [(10, 1)]


def test_kpi_batches_keep_partial_rows_and_mark_empty_batches(spark, tmp_path):
    import json

    folder = tmp_path / "in"
    folder.mkdir()
    out, marker, ckpt = (fresh_path(spark, n) for n in ("kpi", "marker", "kpi-ckpt"))

    def deliver(rows):
        # Made-up posts; an empty list delivers an empty file.
        env = [(None, json.dumps(r), "posts", 0, i, "2024-03-01 10:00:00") for i, r in enumerate(rows)]
        df = spark.createDataFrame(env, "key string, value string, topic string, partition int, offset long, timestamp string")
        df.withColumn("timestamp", F.to_timestamp("timestamp")).coalesce(1).write.mode("append").parquet(str(folder))
        streams.kpi_batches(spark, sources.message_files(spark, str(folder)), out, marker, ckpt)

    post = {"event_date": "2024-03-01T10:01:00Z", "id": "1", "lang": "fr", "retweetCount": 1}
    deliver([post])
    deliver([{**post, "id": "2", "retweetCount": 0}])
    deliver([{**post, "lang": "es"}])
    deliver([])
    rows = streams.read_kpi_batches(spark, out).orderBy("batch_id").collect()
    assert [(r.batch_id, r.posts, r.retweeted) for r in rows] == [(0, 1, 1), (1, 1, 0)]
    (mark,) = spark.read.csv(marker, header=True).collect()
    assert mark.status == "no events" and mark.batch_id == "3"


def _replay_last_batch(checkpoint: str) -> None:
    """Forget that the last batch was committed, as after a crash between
    writing its output and recording it, so the next run replays it."""
    import os

    commits = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_replayed_batch_adds_no_rows(spark, tmp_path):
    import json

    folder = tmp_path / "in"
    folder.mkdir()
    # Made-up posts: one resent with a later broker time, one without id.
    rows = [
        (None, json.dumps({"id": "1", "text": "a"}), "posts", 0, 0, "2024-03-01 10:00:00"),
        (None, json.dumps({"id": "1", "text": "a"}), "posts", 0, 5, "2024-03-01 10:03:00"),
        (None, json.dumps({"id": "2", "text": "b"}), "posts", 1, 0, "2024-03-01 10:01:00"),
        (None, json.dumps({"id": None, "text": "c"}), "posts", 1, 1, "2024-03-01 10:02:00"),
    ]
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, timestamp string")
    df.withColumn("timestamp", F.to_timestamp("timestamp")).coalesce(1).write.mode("append").parquet(str(folder))
    out, ckpt = fresh_path(spark, "once"), fresh_path(spark, "once-ckpt")

    def run():
        stream = jobs.deliver_once(sources.message_files(spark, str(folder)), "10 minutes")
        sinks.run(sinks.append_files(stream, out, ckpt))

    run()
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == ["1", "2"]
    _replay_last_batch(ckpt)
    run()
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == ["1", "2"]


def test_replayed_window_batch_rewrites_the_same_rows(spark, tmp_path):
    import json

    folder = tmp_path / "in"
    folder.mkdir()
    rows = [(None, json.dumps({"event_date": "2024-03-01T10:01:00Z", "id": "1", "lang": "en", "retweetCount": 2}),
             "posts", 0, 0, "2024-03-01 10:01:00")]
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, timestamp string")
    df.withColumn("timestamp", F.to_timestamp("timestamp")).coalesce(1).write.mode("append").parquet(str(folder))
    out, ckpt = fresh_path(spark, "win"), fresh_path(spark, "win-ckpt")

    def run():
        stream = jobs.post_kpis_by_window(sources.message_files(spark, str(folder)), "1 day")
        sinks.run(sinks.batch_folders(stream, out, ckpt))

    run()
    _replay_last_batch(ckpt)
    run()
    got = sinks.latest_versions(spark, out, ["window_start"]).collect()
    assert [(r.posts, r.retweeted, r.rate) for r in got] == [(1, 1, 100.0)]
    assert spark.read.parquet(out).count() == 1


def test_slot_over_two_batches_is_partial_per_batch_and_merged_by_event_time(spark, tmp_path):
    import json

    folder = tmp_path / "in"
    folder.mkdir()
    # Made-up posts of one quarter hour, delivered in two files.
    for i, rt in enumerate([1, 0]):
        event = f"2024-03-01T10:0{i + 1}:00Z"
        env = [(None, json.dumps({"event_date": event, "id": str(i), "lang": "en", "retweetCount": rt}),
                "posts", 0, i, "2024-03-01 10:05:00")]
        spark.createDataFrame(env, "key string, value string, topic string, partition int, offset long, timestamp string").withColumn(
            "timestamp", F.to_timestamp("timestamp")
        ).coalesce(1).write.mode("append").parquet(str(folder))

    def stream():
        return sources.message_files(spark, str(folder), max_files_per_trigger=1)

    out = fresh_path(spark, "partial")
    streams.kpi_batches(spark, stream(), out, fresh_path(spark, "m"), fresh_path(spark, "c1"))
    partial = streams.read_kpi_batches(spark, out).collect()
    assert sorted((r.batch_id, r.posts, r.retweeted) for r in partial) == [(0, 1, 1), (1, 1, 0)]
    merged_out, ckpt = fresh_path(spark, "merged"), fresh_path(spark, "c2")
    sinks.run(sinks.batch_folders(jobs.post_kpis_by_window(stream(), "1 day"), merged_out, ckpt))
    (merged,) = sinks.latest_versions(spark, merged_out, ["window_start"]).collect()
    assert (merged.posts, merged.retweeted, merged.rate) == (2, 1, 50.0)


def test_a_failing_batch_stops_the_query(spark, tmp_path):
    from pyspark.errors import StreamingQueryException

    folder = tmp_path / "in"
    folder.mkdir()
    spark.createDataFrame(
        [(None, "{}", "posts", 0, 0, None)], "key string, value string, topic string, partition int, offset long, timestamp timestamp"
    ).write.mode("append").parquet(str(folder))

    def fail(batch, batch_id):
        raise RuntimeError("sink unavailable")

    stream = jobs.envelope(sources.message_files(spark, str(folder)))
    query = sinks.batch_folders(stream, fresh_path(spark, "f"), fresh_path(spark, "fc"), output_mode="append", also=fail)
    with pytest.raises(StreamingQueryException):
        sinks.run(query)
    assert not query.isActive


def test_compacting_window_versions_keeps_one_row_per_window(spark, tmp_path):
    import json

    folder = tmp_path / "in"
    folder.mkdir()
    out, ckpt = fresh_path(spark, "versions"), fresh_path(spark, "versions-ckpt")
    # Made-up posts of one window, delivered in three runs.
    for i in range(3):
        env = [(None, json.dumps({"event_date": f"2024-03-01T10:0{i}:00Z", "id": str(i), "lang": "fr", "retweetCount": i}),
                "posts", 0, i, "2024-03-01 10:05:00")]
        spark.createDataFrame(env, "key string, value string, topic string, partition int, offset long, timestamp string").withColumn(
            "timestamp", F.to_timestamp("timestamp")
        ).coalesce(1).write.mode("append").parquet(str(folder))
        stream = jobs.post_kpis_by_window(sources.message_files(spark, str(folder)), "1 day")
        sinks.run(sinks.batch_folders(stream, out, ckpt))
    assert spark.read.parquet(out).count() == 3
    (row,) = sinks.compact_latest(spark, out, ["window_start"], fresh_path(spark, "compact")).collect()
    assert (row.posts, row.retweeted) == (3, 2)


def test_author_sessions_go_on_after_a_restart(spark, tmp_path):
    import json

    folder, out, ckpt = str(tmp_path / "in"), fresh_path(spark, "sessions"), fresh_path(spark, "sessions-ckpt")

    def deliver(*times):  # made-up posts of one author
        rows = [(None, json.dumps({"event_date": f"2024-03-{t}:00Z", "userid": "u"}), "posts", 0, 0) for t in times]
        table = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long")
        table.withColumn("timestamp", F.current_timestamp()).coalesce(1).write.mode("append").parquet(folder)
        found = streams.author_sessions_job(sources.message_files(spark, folder), out, ckpt)
        return sorted((f"{r.first_post:%d %H:%M}", f"{r.last_post:%d %H:%M}", r.posts) for r in found.collect())

    assert deliver("01T10:00", "01T11:00") == [("01 10:00", "01 10:00", 1), ("01 11:00", "01 11:00", 1)]
    assert deliver("01T10:30") == [("01 10:00", "01 11:00", 3)]  # late, and joins the two
    closed = deliver("05T09:00")
    assert closed == [("01 10:00", "01 11:00", 3), ("05 09:00", "05 09:00", 1)]
    assert deliver("05T09:31")[0] == closed[0]
