"""Recommendations: always new songs, full lists, and taste that shows."""

import datetime as dt
import random

import pytest

from starmart.plans import recommend
from starmart.session import new_run_dir
from starmart.sources.tables import listen_events

UNTIL = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
FIELDS = "page string, userId string, artist string, song string, ts long"


def heard_before(events):
    rows = recommend.listener_songs(events.where(f"ts < {int(UNTIL.timestamp() * 1000)}")).collect()
    return {(r["user_id"], r["artist"], r["song"]) for r in rows}


@pytest.mark.parametrize("data", ["sf_medium", "odd_dir"])
def test_everybody_gets_ten_new_songs_and_enough_hits(spark, request, data):
    events = listen_events(spark, request.getfixturevalue(data))
    root = new_run_dir(spark, "t-recommend")
    lists = recommend.recommend_songs(spark, events, root).collect()
    known = heard_before(events)
    songs = {(a, s) for _, a, s in known}
    by_user = {}
    for r in lists:
        by_user.setdefault(r["user_id"], {})[r["rank"]] = r["artist"], r["song"]
    assert set(by_user) == {u for u, _, _ in known}
    for user, ranked in by_user.items():
        assert sorted(ranked) == list(range(1, 11)) and len(set(ranked.values())) == 10
        assert set(ranked.values()) <= songs and not {(user, *s) for s in ranked.values()} & known
    hits = {r["list"]: r["hits"] for r in spark.read.parquet(f"{root}/hits").collect()}
    assert hits["recommended"] >= hits["most heard"] / 2 > 0


def test_lists_follow_taste_and_short_catalogs_give_short_lists(spark):
    draw, rows = random.Random(3), []
    for user in range(60):
        side = user % 2
        for song in draw.sample(range(40), 15):
            rows += [("NextSong", str(user), f"side {side}", f"song {song}", 1)] * draw.randint(1, 3)
    few = spark.createDataFrame([("NextSong", u, "a", s, 1) for u, s in (("1", "x"), ("1", "y"), ("2", "x"), (" ", "z"))], FIELDS)
    lists = recommend.recommend_songs(spark, spark.createDataFrame(rows, FIELDS), new_run_dir(spark, "t-recommend"), UNTIL)
    own = sum(r["artist"] == f"side {r['user_id'] % 2}" for r in lists.collect())
    assert own > 0.8 * lists.count()
    got = recommend.recommend_songs(spark, few, new_run_dir(spark, "t-recommend"), UNTIL).collect()
    assert [tuple(r) for r in got] == [(2, 1, "a", "y")]


def test_no_plays_give_no_lists(spark):
    nothing = spark.createDataFrame([], FIELDS)
    assert recommend.recommend_songs(spark, nothing, new_run_dir(spark, "t-recommend"), UNTIL).count() == 0
