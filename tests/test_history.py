"""The run history against runs that are simulated one after another."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from stancewatch import jobs, schemas
from stancewatch.plans import history, ingest

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
QUERIES = [(0, "Ann", "ann"), (1, "Bo", "bo tie"), (2, "Ann", "ann tie")]


def made_up_feed(seed):
    """Landings of 60 posts; some are fetched again with other votes, texts or authors."""
    draw = random.Random(seed)
    rows = []
    for post in range(60):
        created = int(START.timestamp()) + draw.randrange(5 * 86_400)
        author = draw.choice("xyz")
        for _ in range(draw.choice([1, 1, 2, 3])):
            fetched = dt.datetime.fromtimestamp(created, dt.timezone.utc) + dt.timedelta(seconds=draw.randrange(1, 4 * 86_400))
            if draw.random() < 0.1:
                fetched = fetched.replace(hour=3, minute=0, second=0, microsecond=0)
            named = draw.choice([author, author, "[deleted]", None])
            title = " ".join(draw.sample(["ann", "bo", "tie", "day"], 2))
            rows.append((post, named, created, draw.randrange(9), title, draw.choice([None, "", "b", "body"]), fetched))
    unique = {(row[0], row[6]): row for row in rows}
    landed = list(unique.values())
    return [*landed, landed[0]]


def simulate(feed, stored, n):
    """Every run in turn: the newest n matching posts of each query, then the keys."""
    stored, found = set(stored), {}
    run = START
    while run < max(row[6] for row in feed) + dt.timedelta(hours=3):
        known = [row for row in feed if row[6] <= run]
        batch = {}
        for rank, candidate, query in QUERIES:
            matching = {
                row[0] for row in known if set(query.split()) <= set(f"{row[4]} {row[5] or ''}".split())
            }
            latest = {}
            for row in sorted((row for row in known if row[1] is not None and row[0] in matching), key=lambda row: row[6]):
                latest[row[0]] = row
            for row in sorted(latest.values(), key=lambda row: (-row[2], row[0]))[:n]:
                created = dt.datetime.fromtimestamp(row[2], dt.timezone.utc)
                key = f"{row[1]}_{created:%Y-%m-%d %H:%M:%S}_{candidate}"
                text = f"{row[4]}: {row[5]}" if len(row[5] or "") > 1 else row[4]
                batch.setdefault(key, []).append((rank, row[0], row[3], text))
        for key, rows in batch.items():
            if key not in stored:
                stored.add(key)
                found[key] = (run, *min(rows)[2:])
        run += dt.timedelta(hours=3)
    return found


@pytest.fixture(scope="module")
def lexicons(spark):
    return ingest.Lexicons(
        spark.createDataFrame([], schemas.LEXICON), spark.createDataFrame([], schemas.MODIFIERS)
    )


def test_history_fills_and_publishes_the_store(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.live_run_history(spark, folder, str(tmp_path))
    # The cap never binds here, so the last run alone finds the same posts.
    last = jobs.ingest_live(spark, folder)
    assert {row.pk for row in rows.collect()} >= {row.pk for row in last.collect()}
    assert rows.where(F.unix_seconds("run_at") % 10_800 != 0).count() == 0
    assert jobs.live_run_history(spark, folder, str(tmp_path)).count() == 0
