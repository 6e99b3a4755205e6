"""Posts joined to announced places, however their messages arrive."""

import datetime as dt
import json
import random

import pytest

from marketlens.schemas import ENVELOPE
from marketlens.session import fresh_path
from marketlens.streaming import enrichment, sinks, sources

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def made_up_messages(seed, n_posts, n_places, hours):
    """Made-up posts and places of three zip codes, some unreadable, some repeated."""
    rng = random.Random(seed)

    def times(n):
        return sorted(START + dt.timedelta(minutes=rng.randrange(hours * 60)) for _ in range(n))

    posts = [
        (None, json.dumps({"Zipcode": rng.choice(["1", "2", "3", "03", None])}) if rng.random() < 0.9 else "{", "posts", 0, i, t)
        for i, t in enumerate(times(n_posts))
    ]
    places = [
        (None, json.dumps({"Zipcode": rng.choice([1, 2, 3, -3, None]), "City": f"C{i}"}), "places", rng.randrange(2), i, t)
        for i, t in enumerate(times(n_places))
    ]
    return sorted(posts + posts[::7], key=lambda m: m[5]), places


def brute_force(posts, places):
    rows = []
    for _, value, topic, partition, offset, time in posts:
        code = json.loads(value).get("Zipcode") if value != "{" else None
        fits = [
            (t, p, o, json.loads(v)["City"]) for _, v, _, p, o, t in places
            if str(json.loads(v)["Zipcode"]) == code and time - dt.timedelta(hours=6) <= t <= time
        ]
        best = max(fits, default=(None, None, None, None))
        rows.append((topic, partition, offset, code, best[3], None, best[0] and best[0].replace(tzinfo=None)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("post_files,place_files", [(1, 1), (4, 2), (2, 5), (1, 0)])
def test_batches_and_restarts_do_not_matter(spark, post_files, place_files):
    posts, places = made_up_messages(post_files, 150, 60 if place_files else 0, 40)
    folders = fresh_path(spark, "posts"), fresh_path(spark, "places")
    for folder in folders:
        spark.createDataFrame([], ENVELOPE).write.parquet(folder)
    out, checkpoint = fresh_path(spark, "out"), fresh_path(spark, "checkpoint")
    for turn in range(max(post_files, place_files)):  # each turn is a new start from the checkpoint
        for rows, files, folder in ((posts, post_files, folders[0]), (places, place_files, folders[1])):
            if turn < files:
                part = rows[turn * len(rows) // files : (turn + 1) * len(rows) // files]
                spark.createDataFrame(part, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
        streams = [sources.message_files(spark, folder) for folder in folders]
        sinks.run(enrichment.enrich_with_places(*streams, out, checkpoint))
    got = sorted(map(tuple, enrichment.placed_posts(spark, out).collect()), key=repr)
    assert got == brute_force(posts, places)
    if place_files > 1:
        newest = spark.read.parquet(f"{out}/clock").orderBy("batch", ascending=False).first()
        kept = spark.read.parquet(f"{out}/places/turn={newest['batch'] % 2}")
        assert 0 < kept.count() < 30  # of some 36 readable places in 40 hours, those of the last hours
