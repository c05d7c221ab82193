"""Datasets replaced in place, one month rebuilt, a listener erased, and a catalog that grows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.plans import erase, lake, serving, upsert
from starmart.plans.growing import FIRST_DAY, LOAD_GROWING_CATALOG_SQL, GrowingTables, load_growing_catalog_query
from starmart.plans.upsert import split_by_file_date
from starmart.session import new_run_dir, use_utc
from starmart.sinks import storage
from starmart.sources.tables import event_csv_rows, listen_events, song_records
from tests.helpers import assert_same_rows, duck, spark_rows


def test_only_folders_of_this_run_are_removed(spark, monkeypatch):
    root = new_run_dir(spark, "t-storage")
    spark.range(3).write.parquet(f"{root}/a")
    spark.range(3).write.parquet(f"{root}/ab")
    monkeypatch.setattr(storage, "_MADE", {f"{root}/a"})
    assert not storage.remove(spark, f"{root}/ab") and not storage.remove(spark, root)
    assert storage.remove(spark, f"{root}/a") and storage.remove(spark, f"{root}/a")
    assert [f.rsplit("/", 1)[1] for f in storage.subfolders(spark, root)] == ["ab"]


def month_files(root):
    """Size and time of every data file by its month folder."""
    found = {}
    for folder, _, names in os.walk(f"{root}/songplays".replace("file:", "")):
        for name in names:
            if name.endswith(".parquet"):
                at = os.stat(f"{folder}/{name}")
                found.setdefault(folder.rsplit("/", 1)[1], set()).add((name, at.st_size, at.st_mtime_ns))
    return found


@pytest.mark.parametrize("data", ["sf_medium", "odd_dir"])
def test_rebuilt_month_leaves_the_others_alone(spark, request, data):
    use_utc(spark)
    tables = request.getfixturevalue(data)
    root = new_run_dir(spark, "t-month")
    writer = lake.LakeWriter(spark, root)
    songs, events = lake.lake_songs(song_records(spark, tables)), listen_events(spark, tables)
    columns = [c for c in lake.schemas.LAKE_SONGPLAYS.fieldNames() if c != "songplay_id"]
    first = writer.songplays(split_by_file_date(events, "2026-02-28")[0], songs)
    others, before = spark_rows(first.where("month <> 2")), month_files(root)
    february = first.where("month = 2").count()

    with pytest.raises(Exception, match="damaged line"):  # a rebuild that fails midway
        broken = events.withColumn("location", F.raise_error(F.lit("damaged line")).cast("string"))
        writer.rebuild_month(broken, songs, 2026, 2)
    assert month_files(root) == before

    for _ in range(2):
        rebuilt = writer.rebuild_month(events, songs, 2026, 2)
        assert rebuilt.select("songplay_id").distinct().count() == rebuilt.count()
        assert spark_rows(rebuilt.where("month <> 2")) == others
        want = lake.lake_songplays(events, songs).where("month = 2")
        assert want.count() > february
        assert spark_rows(rebuilt.where("month = 2").select(columns)) == spark_rows(want.select(columns))
        after = month_files(root)
        assert {m: f for m, f in after.items() if m != "month=2"} == {m: f for m, f in before.items() if m != "month=2"}


def without(rows, number):
    return rows.where(~erase.is_listener("userId", number))


def contents(spark, store, extract):
    tables = {t: store.read(t) for t in erase.TABLES if t != "play_extract"}
    tables["play_extract"] = serving.read_extract(spark, erase._extracts(spark, extract)[-1])
    return {t: spark_rows(rows.drop("songplay_id")) for t, rows in tables.items()}


def stored(spark, tables, keep=lambda rows: rows):
    return erase.stored_tables(spark, song_records(spark, tables), keep(listen_events(spark, tables)),
                               keep(event_csv_rows(spark, tables)), new_run_dir(spark, "t-erase"))


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_erased_tables_equal_those_built_without_the_listener(spark, request, data, monkeypatch):
    use_utc(spark)
    tables = request.getfixturevalue(data)
    want = contents(spark, *stored(spark, tables, lambda rows: without(rows, 26)))
    store, extract = stored(spark, tables)
    keys = {r["songplay_id"]: r for r in store.read("songplays").collect()}

    assert {r["rows_before"] - r["rows_after"] for r in erase.erase_listener(spark, store, extract, -3).collect()} == {0}
    with monkeypatch.context() as stopped:  # a request that ends before the logs are erased
        stopped.setattr(erase, "_erase_extract", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            erase.erase_listener(spark, store, extract, 26)
    erase.erase_listener(spark, store, extract, 26)
    assert contents(spark, store, extract) == want
    assert all(keys[r["songplay_id"]] == r for r in store.read("songplays").collect())
    again = erase.erase_listener(spark, store, extract, 26).collect()
    assert all(r["rows_before"] == r["rows_after"] for r in again)

    # no file under the root, current or old, holds a row of the listener
    assert store.read(erase.LEFT).count() == 0
    for table in (*erase.LOGS, *erase.STAR, *(t.name for t in serving.SERVING_TABLES), "quarantine"):
        for folder in storage.subfolders(spark, f"{store.root}/{table}"):
            rows = spark.read.parquet(folder)
            for column in {"userId", "user_id"} & set(rows.columns):
                assert rows.where(erase.is_listener(column, 26)).isEmpty(), folder
            if "raw" in rows.columns:
                assert rows.where(F.trim(F.get_json_object("raw", "$.user_id")) == "26").isEmpty()


def test_versions_of_earlier_runs_are_listed_not_removed(spark, sf_small, monkeypatch):
    use_utc(spark)
    store, extract = stored(spark, sf_small)
    monkeypatch.setattr(storage, "_MADE", set())  # as if another program had stored the tables
    erase.erase_listener(spark, store, extract, 26)
    left = {r[0] for r in store.read(erase.LEFT).collect()}
    assert {f"{store.root}/listen_events", f"{store.root}/songplays"} <= {f.rsplit("/", 1)[0] for f in left}
    assert all(storage.exists(spark, f) for f in left)


def test_growing_catalog_equals_one_load(spark, sf_small, odd_dir):
    for tables in (sf_small, odd_dir):
        assert_same_rows(load_growing_catalog_query(spark, tables), duck(tables), LOAD_GROWING_CATALOG_SQL)


def test_growing_loads_can_be_stopped_and_keep_what_they_found(spark, sf_medium, monkeypatch):
    records, events = song_records(spark, sf_medium), listen_events(spark, sf_medium)
    tables = GrowingTables(spark, new_run_dir(spark, "t-growing"))
    cuts = ["song_data/", "song_data/G", "song_data/N", "song_data/T", "song_data/~"]
    early, late = split_by_file_date(events, FIRST_DAY)
    found = {}
    for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = records.where((F.col("source_file") >= low) & (F.col("source_file") < high))
        log = (early, late, events.limit(0), events.limit(0))[k]
        if k == 2:  # stopped before it was complete, then repeated
            with monkeypatch.context() as stopped:
                stopped.setattr(tables.loads, "write", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(RuntimeError):
                    tables.load(part, log)
        tables.load(part, log)
        rows = Counter((r[:4], r["song_id"], r["artist_id"]) for r in tables.plays().collect() if r["song_id"])
        assert not Counter(found) - rows  # ids once found stay
        found = rows
    plays = tables.plays()
    assert plays.count() == events.where("page = 'NextSong'").count()
    whole = upsert.upsert_songplays(events, upsert.upsert_songs(records), upsert.upsert_artists(records))
    assert plays.where("song_id is not null").count() == whole.where("song_id is not null").count()
    assert not plays.where("filled_later").isEmpty()
