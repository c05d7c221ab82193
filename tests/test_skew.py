"""A hit song holding a third of all plays is split across tasks, not joined in one.

The rows are made up for the test: 3,000 plays, 1,000 of them of one song; the
hit has two catalog records (so its plays fan out), and some plays have a null
title or artist.  With broadcasting off, adaptive execution must split the hot
shuffle partition of the play side, and the rows must equal a nested-loop join.
"""

from collections import Counter
from contextlib import contextmanager

from pyspark.sql import functions as F

from starmart.operators import joins
from starmart.operators.joins import join_title, join_title_artist

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


@contextmanager
def settings(spark, values):
    saved = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def made_up_plays():
    rows = [(i, "Hit", "Band") for i in range(1000)]
    rows += [(1000 + i, f"Song {i % 200}", f"Artist {i % 200}") for i in range(1900)]
    rows += [(2900 + i, None if i % 2 else "Hit", "Band" if i % 2 else None) for i in range(100)]
    return rows


def made_up_records():
    rows = [("Hit", "Band", "S-hit-1", "A-band", 200.5), ("Hit", "Band", "S-hit-2", "A-band", 201.0)]
    rows += [(f"Song {i}", f"Artist {i}", f"S{i}", f"A{i}", float(i)) for i in range(200)]
    rows += [(None, "Band", "S-null", "A-band", 1.0)]
    return rows


def test_hot_song_partition_is_split_and_rows_are_whole(spark, capsys):
    plays_rows, record_rows = made_up_plays(), made_up_records()
    plays = spark.createDataFrame(plays_rows, "play_id int, song string, artist string") \
        .repartition(8, "play_id")
    records = spark.createDataFrame(
        record_rows, "title string, artist_name string, song_id string, artist_id string, "
                     "duration double")
    with settings(spark, SETTINGS):
        df = join_title_artist(plays, records).select("play_id", "song_id")
        got = Counter(tuple(r) for r in df.collect())
        capsys.readouterr()
        df.explain(mode="formatted")
        text = capsys.readouterr().out
    assert "SortMergeJoin(skew=true)" in text
    want = Counter((p, r[2]) for p, s, a in plays_rows for r in record_rows
                   if s is not None and a is not None and s == r[0] and a == r[1])
    assert sum(want.values()) == 2000 + 1900
    assert got == want


def test_pairs_of_a_hit_title_are_made_by_several_tasks(spark, monkeypatch):
    plays_rows, record_rows = made_up_plays(), made_up_records()
    plays = spark.createDataFrame(plays_rows + plays_rows[:5], "play_id int, song string, artist string")
    songs = spark.createDataFrame([(r[0], r[2]) for r in record_rows], "title string, song_id string")
    monkeypatch.setattr(joins, "PAIRS_PER_SHARE", 100, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        df = join_title(plays, songs, keep=["song_id"])
        tasks = df.where("song = 'Hit'").select(F.spark_partition_id()).distinct().count()
        got = Counter(tuple(r) for r in df.collect())
    assert tasks > 3
    assert got == Counter((p, s, a, r[2]) for p, s, a in plays_rows + plays_rows[:5] for r in record_rows
                          if s is not None and s == r[0])
