"""Listeners of any period, peaks, skipped songs, levels as of a play, misspelled titles and table copies."""

import random
from math import ceil

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.as_of import join_as_of
from starmart.plans import audience, listeners, sync
from starmart.plans.upsert import split_by_file_date
from starmart.session import new_run_dir, use_utc
from starmart.sources.tables import listen_events
from tests.helpers import assert_same_rows, duck, spark_rows

BOTH = pytest.mark.parametrize("data", ["sf_medium", "odd_dir"])


@BOTH
def test_listeners_of_any_period_are_near_the_exact_numbers(spark, request, data):
    tables = request.getfixturevalue(data)
    got = {(r[0], r[1]): r[2] for r in audience.listeners_any_period_query(spark, tables).collect()}
    want = {(r[0], r[1]): r[2] for r in duck(tables).execute(audience.LISTENERS_ANY_PERIOD_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= ceil(n * 0.05) for k, n in want.items())


def test_large_periods_repeats_and_days_without_plays(spark):
    """Made-up plays: day 1 and day 4, with 40,000 and 30,000 listeners that overlap."""
    use_utc(spark)
    daily = audience.DailyListeners(spark, new_run_dir(spark, "t-daily"))

    def plays(day, first, end):
        return spark.range(first, end).select(F.concat(F.lit(" "), "id").alias("userId"), F.lit("NextSong").alias("page"),
                                              F.lit(day * 86_400_000 + 5).alias("ts"), F.lit("free").alias("level"))
    for part in (plays(4, 20_000, 50_000), plays(1, 0, 40_000), plays(1, 0, 40_000)):
        daily.add(part)
    got = {(r["last_day"].day - 1, r["days"]): r["listeners"] for r in daily.ending_each_day([1, 7]).collect()}
    want = {(1, 1): 40_000, (1, 7): 40_000, (2, 1): 0, (2, 7): 40_000, (3, 1): 0, (3, 7): 40_000, (4, 1): 30_000, (4, 7): 50_000}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
    days = [r[0] for r in daily.summaries().select("day").orderBy("day").collect()]
    assert len(days) == 2 and daily.between(*days) == got[4, 7]
    assert daily.summaries().agg(F.max(F.octet_length("listeners"))).first()[0] < 20_000


@BOTH
def test_peaks_and_skips_equal_their_sql(spark, request, data):
    tables = request.getfixturevalue(data)
    assert_same_rows(audience.peak_listening_query(spark, tables), duck(tables), audience.PEAK_LISTENING_SQL)
    assert_same_rows(audience.song_skips_query(spark, tables), duck(tables), audience.SONG_SKIPS_SQL)


def test_peaks_equal_a_count_of_every_millisecond(spark):
    use_utc(spark)
    draw = random.Random(3)
    midnight = 3 * 86_400_000
    plays = [(draw.randrange(40), midnight + draw.randrange(-60, 60)) for _ in range(90)] + [(99, midnight - 1), (99, midnight)]
    rows = spark.createDataFrame([("NextSong", *p) for p in plays], "page string, sessionId int, ts long")
    spans = {s: (min(t for x, t in plays if x == s), max(t for x, t in plays if x == s)) for s, _ in plays}
    best = {}
    for t in range(midnight - 60, midnight + 60):
        n = sum(a <= t <= b for a, b in spans.values())
        day = t // 86_400_000
        if n and n > best.get(day, (0, 0))[0]:
            best[day] = n, t
    got = {(r["day"].toordinal() - 719_163): (r["peak_sessions"], r["at"]) for r in
           audience.peak_listening(rows).withColumn("at", F.unix_millis("peak_at")).collect()}
    assert got == best


@BOTH
def test_level_at_play_equals_a_nested_loop(spark, request, data):
    tables = request.getfixturevalue(data)
    rows = listeners.level_at_play_query(spark, tables).collect()
    periods = {}
    for r in listeners.users_history_query(spark, tables).collect():
        periods.setdefault(r["user_id"], []).append(r)
    for r in rows:
        held = [p["level"] for p in periods.get(r["user_id"], ()) if p["valid_from"] <= r["played_at"]
                and (p["valid_to"] is None or r["played_at"] < p["valid_to"])]
        assert [r["known_level"]] == (held or [None])
    assert len({(r["source_file"], r["line_no"]) for r in rows}) == len(rows) > 100


def test_values_are_carried_over_spans(spark):
    changes = [("a", 5, "x"), ("a", 5, "w"), ("a", 31, None), ("a", 90, "z"), ("b", 50, "q"), (None, 1, "n"), ("c", None, "n")]
    rows = [(k, t, n) for n, (k, t) in enumerate([("a", 4), ("a", 5), ("a", 30), ("a", 31), ("a", 89), ("a", 90), ("a", 500),
                                                  ("b", 49), ("b", 70), (None, 7), ("c", 7), ("a", None), ("a", 30), ("d", 1)])]
    got = join_as_of(spark.createDataFrame(rows, "k string, t int, n int"),
                     spark.createDataFrame(changes, "k string, t int, v string"), "k", "t", "v", span=10)
    assert [r["v"] for r in got.orderBy("n").collect()] == [
        None, "x", "x", None, None, "z", "z", None, "q", None, None, None, "x", None]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@BOTH
def test_synced_copy_equals_its_original(spark, request, data):
    tables = request.getfixturevalue(data)
    assert_same_rows(sync.sync_changes_query(spark, tables), duck(tables), sync.SYNC_CHANGES_SQL)


def test_late_files_reach_the_history_in_any_order(spark, sf_small):
    early, late = split_by_file_date(listen_events(spark, sf_small), "2026-02-15")
    one, other = (listeners.users_history(listeners.levels_played(a.unionByName(b))) for a, b in ((early, late), (late, early)))
    assert spark_rows(one) == spark_rows(other)
