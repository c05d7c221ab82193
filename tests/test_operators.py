"""Operator properties on small rows built here, odd rows included.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.casts import (cast_on_insert, cast_whole_decimal, text_to_double,
                                      text_to_integer)
from starmart.functions.time import (calendar_parts, epoch_ms_to_second, epoch_ms_to_timestamp,
                                     weekday)
from starmart.operators.joins import join_left_three_keys, lookup_first_match, song_lookup
from starmart.operators.keys import key_serial, key_unique
from starmart.operators.merge import insert_ignore, upsert_columns, upsert_last_wins
from starmart.operators.relational import (filter_non_empty, filter_plays, project_positional,
                                           union_all)


def test_epoch_conversions(spark):
    df = spark.createDataFrame([(1767571283999,), (1767571283201,), (None,)], "ts bigint")
    rows = df.select(epoch_ms_to_second("ts").alias("s"),
                     epoch_ms_to_timestamp("ts").alias("ms")).collect()
    assert rows[0]["s"] == dt.datetime(2026, 1, 5, 0, 1, 23)
    assert rows[1]["ms"] == dt.datetime(2026, 1, 5, 0, 1, 23, 201000)
    assert rows[2]["s"] is None and rows[2]["ms"] is None


def test_calendar_parts_and_weekdays(spark):
    # 2026-01-05 is a Monday in ISO week 2; 2018-12-31 is in ISO week 1 of 2019.
    df = spark.createDataFrame([(1767571283201,), (1546214400000,)], "ts bigint")
    t = epoch_ms_to_timestamp("ts")
    p = calendar_parts(t)
    rows = df.select(p["hour"], p["day"], p["week"], p["month"], p["year"],
                     weekday(t, "mon0").alias("m0"), weekday(t, "sun0").alias("s0"),
                     weekday(t, "sun1").alias("s1")).collect()
    assert tuple(rows[0]) == (0, 5, 2, 1, 2026, 0, 1, 2)
    assert tuple(rows[1]) == (0, 31, 1, 12, 2018, 0, 1, 2)
    with pytest.raises(ValueError):
        weekday(t, "tue3")


def test_text_to_number(spark):
    # odd texts as the CSV log delivers them
    texts = [("1.76757E+12",), (" 12000008 ",), ("",), ("n/a",), ("NaN",), ("1767571283201",)]
    df = spark.createDataFrame(texts, "t string")
    rows = df.select(text_to_integer("t", "bigint").alias("i"),
                     text_to_double("t").alias("d")).collect()
    assert rows[0]["i"] == 1767570000000
    assert rows[1]["i"] == 12000008
    assert rows[2]["i"] is None and rows[2]["d"] is None
    assert rows[3]["i"] is None and rows[3]["d"] is None
    assert rows[4]["i"] is None and rows[4]["d"] != rows[4]["d"]
    assert rows[5]["i"] == 1767571283201


def test_cast_whole_decimal_truncates(spark):
    df = spark.createDataFrame([(393.9,), (-41.7,), (0.4,), (None,)], "x double")
    got = [r[0] for r in df.select(cast_whole_decimal("x")).collect()]
    assert [None if v is None else int(v) for v in got] == [393, -41, 0, None]


def test_cast_on_insert_by_position(spark):
    df = spark.createDataFrame([(1, 6)], "a int, b int")
    target = schemas.struct(("month", schemas.S), ("weekday", schemas.S))
    assert cast_on_insert(df, target).collect()[0].asDict() == {"month": "1", "weekday": "6"}
    with pytest.raises(ValueError):
        cast_on_insert(df.select("a"), target)


def test_filters_and_positions(spark):
    df = spark.createDataFrame([("NextSong", "a"), ("nextsong", ""), (None, " "),
                                ("NextSong ", None)], "page string, artist string")
    assert filter_plays(df).count() == 1
    assert [r[0] for r in filter_non_empty(df, "artist").collect()] == ["NextSong", None]
    picked = project_positional(df, [-1, 0], ["last", "first"])
    assert picked.columns == ["last", "first"]


def _events(spark, rows):
    return spark.createDataFrame(rows, "source_file string, ts bigint, sessionId int, "
                                       "itemInSession int, user_id int, first_name string, "
                                       "level string")


def test_merges_first_wins_and_updates(spark):
    # made-up plays of two listeners across two files
    rows = [("f1", 10, 1, 0, 7, "Ann", "free"), ("f1", 20, 1, 1, 7, "Ann", "paid"),
            ("f2", 5, 2, 0, 7, "Anne", "free"), ("f1", 15, 3, 0, 8, "Bo", "free"),
            ("f1", 15, 3, 0, 8, "Bo", "free")]
    events = _events(spark, rows)
    order = ["source_file", "ts", "sessionId", "itemInSession"]
    cols = ["user_id", "first_name", "level"]
    first = {r["user_id"]: tuple(r) for r in
             insert_ignore(None, events, ["user_id"], order, cols).collect()}
    assert first == {7: (7, "Ann", "free"), 8: (8, "Bo", "free")}
    merged = {r["user_id"]: tuple(r) for r in
              upsert_columns(None, events, ["user_id"], ["level"], order, cols).collect()}
    assert merged == {7: (7, "Ann", "free"), 8: (8, "Bo", "free")}
    # batches: the first file, then the second, equal one load
    early, late = events.where("source_file = 'f1'"), events.where("source_file = 'f2'")
    target = upsert_columns(None, early, ["user_id"], ["level"], order, cols)
    two = upsert_columns(target, late, ["user_id"], ["level"], order, cols)
    assert sorted(map(tuple, two.collect())) == sorted(merged.values())
    # merging the same rows again changes nothing
    again = upsert_columns(two, late, ["user_id"], ["level"], order, cols)
    assert sorted(map(tuple, again.collect())) == sorted(merged.values())
    kept = insert_ignore(target.select(*cols), late, ["user_id"], order, cols)
    assert sorted(map(tuple, kept.collect())) == [(7, "Ann", "paid"), (8, "Bo", "free")]


def test_last_wins_collapses_repeats(spark):
    rows = [("f1", 1, 9, 0, 1, "x", "free"), ("f2", 1, 9, 0, 1, "y", "free"),
            ("f2", 1, 9, 0, 1, "y", "free")]
    events = _events(spark, rows)
    out = upsert_last_wins(None, events, ["sessionId", "itemInSession"], ["source_file", "ts"],
                           ["sessionId", "itemInSession", "first_name"]).collect()
    assert [tuple(r) for r in out] == [(9, 0, "y")]


def test_key_serial_dense_and_ordered(spark):
    rows = [(f"f{i % 7}", 1000 - i, i % 3, i) for i in range(200)] + [("f1", 5, 0, 0)] * 3
    df = spark.createDataFrame(rows, "source_file string, ts bigint, s int, i int")
    order = ["source_file", "ts", "s", "i"]
    keyed = key_serial(df, order, "id", start=100, partitions=5).collect()
    ids = sorted(r["id"] for r in keyed)
    assert ids == list(range(101, 101 + len(rows)))
    by_id = sorted(keyed, key=lambda r: r["id"])
    keys = [tuple(r[c] for c in order) for r in by_id]
    assert keys == sorted(keys)


def test_key_serial_survives_repartitioning(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("v")).repartition(13)
    out = key_serial(df, ["v"], "k", partitions=4).select((F.col("k") - F.col("v")).alias("d"))
    assert {r[0] for r in out.distinct().collect()} == {1}


def test_key_unique(spark):
    df = spark.range(0, 500).repartition(7)
    out = key_unique(df, "u")
    assert out.select("u").distinct().count() == 500


def test_lookup_keeps_play_count_and_left_join_fans_out(spark):
    # made-up catalog with a repeated song and two songs sharing a title
    songs = spark.createDataFrame([("S1", "Tide", "A1", 200.5), ("S2", "Tide", "A1", 200.5),
                                   ("S3", "Tide", "A2", 200.9)],
                                  "song_id string, title string, artist_id string, "
                                  "duration double")
    artists = spark.createDataFrame([("A1", "Blue"), ("A2", "Blue")],
                                    "artist_id string, name string")
    plays = spark.createDataFrame([("Tide", "Blue", 200.5), ("Tide", "Blue", 1.0),
                                   (None, "Blue", 200.5)],
                                  "song string, artist string, length double")
    looked = lookup_first_match(plays, song_lookup(songs, artists)).collect()
    assert len(looked) == 3
    assert sorted((r["song_id"] or "") for r in looked) == ["", "", "S1"]
    records = songs.join(artists.withColumnRenamed("name", "artist_name"), "artist_id")
    fan = join_left_three_keys(plays, records).collect()
    # 200.5 and 200.9 both truncate to 200: three matches, plus two unmatched plays
    assert len(fan) == 5


def test_union_all_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    assert union_all([a, a]).count() == 4
