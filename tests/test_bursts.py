"""Hashtag bursts against an hour-by-hour replay."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from marketlens.schemas import ENVELOPE
from marketlens.session import fresh_path
from marketlens.streaming import bursts, sinks, sources

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def made_up_posts(seed, days):
    """Made-up posts of three hashtags, some of them up to 20 hours late."""
    rng, rows = random.Random(seed), []
    for hour in range(24 * days):
        for tag in ("#a", "#B", "#a,"):
            for _ in range(rng.choice([0, 0, 1, 2, rng.randrange(12)])):
                written = START + dt.timedelta(hours=hour, minutes=rng.randrange(60))
                arrived = written + dt.timedelta(hours=rng.choice([0, 0, 0, 20]))
                rows.append((arrived, json.dumps({"event_date": f"{written:%Y-%m-%dT%H:%M:%SZ}", "text": f"go {tag} x"})))
    rows.append((START, json.dumps({"text": "#a #a"})))
    return [(None, value, "posts", 0, i, arrived) for i, (arrived, value) in enumerate(sorted(rows))]


def replay(messages):
    uses = defaultdict(Counter)
    for _, value, *_ in messages:
        post = json.loads(value)
        if "event_date" in post:
            hour = dt.datetime.fromisoformat(post["event_date"]).replace(minute=0, second=0, tzinfo=None)
            uses[post["text"].split()[1]][hour] += 1
    found = {}
    for tag, hours in uses.items():
        hour, usual = min(hours), 0.0
        while hour <= max(hours):
            if hours[hour] >= 5 and hours[hour] >= 3 * usual:
                found[tag, hour] = (hours[hour], pytest.approx(usual))
            usual = 0.9 * usual + 0.1 * hours[hour]
            hour += dt.timedelta(hours=1)
    return found


@pytest.mark.parametrize("starts", [1, 4])
def test_bursts_equal_a_replay(spark, starts):
    messages = made_up_posts(starts, 6)
    folder, out, checkpoint = (fresh_path(spark, name) for name in ("posts", "out", "checkpoint"))
    for turn in range(starts):  # each turn is a new start from the checkpoint
        part = messages[turn * len(messages) // starts : (turn + 1) * len(messages) // starts]
        spark.createDataFrame(part, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
        sinks.run(bursts.watch_hashtags(sources.message_files(spark, folder), out, checkpoint))
    rows = bursts.alerts(spark, out).collect()
    assert {(r["hashtag"], r["hour_start"]): (r["uses"], r["usual"]) for r in rows} == replay(messages)
    assert len(rows) == len(replay(messages)) > 5
    assert spark.read.parquet(f"{out}/final").count() > 0
