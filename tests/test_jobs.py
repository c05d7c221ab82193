"""Whole jobs: first-run counts, rerun behaviour, layouts and failure handling."""

import glob

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F
from starmart.plans import jobs, serving, table_ops, upsert
from starmart.session import new_run_dir
from starmart.sinks.tables import TableStore
from starmart.sources.tables import event_csv_rows, listen_events, song_records
from tests.helpers import spark_rows


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_upsert_rerun_keeps_dimensions_and_doubles_facts(spark, sf_small):
    records, events = song_records(spark, sf_small), listen_events(spark, sf_small)
    store = TableStore(spark, new_run_dir(spark, "t-upsert"))
    first = _counts(jobs.run_upsert(spark, records, events, store))
    assert first["songs"] == upsert.upsert_songs(records).count()
    assert first["songplays"] == upsert.filter_plays(events).count()
    # the second run opens the store again, as a later application would
    store = TableStore(spark, store.root)
    second = _counts(jobs.run_upsert(spark, records, events, store))
    assert second["songplays"] == 2 * first["songplays"]
    for t in ("songs", "artists", "users", "time"):
        assert second[t] == first[t]
    ids = store.read("songplays").agg(F.min("songplay_id"), F.max("songplay_id"),
                                      F.count_distinct("songplay_id")).collect()[0]
    assert tuple(ids) == (1, second["songplays"], second["songplays"])
    bad = store.read("quarantine_songs").count()
    assert bad == 2 * records.where("song_id IS NULL OR artist_id IS NULL").count()


def test_upsert_in_file_batches_equals_one_load(spark, sf_small):
    records, events = song_records(spark, sf_small), listen_events(spark, sf_small)
    early, late = upsert.split_by_file_date(events, "2026-02-15")
    one = TableStore(spark, new_run_dir(spark, "t-one"))
    jobs.run_upsert(spark, records, events, one)
    two = TableStore(spark, new_run_dir(spark, "t-two"))
    jobs.run_upsert(spark, records, early, two)
    jobs.run_upsert(spark, records, late, two)
    for t in ("users", "time", "songs"):
        assert sorted(map(tuple, one.read(t).collect())) == sorted(map(tuple, two.read(t).collect()))
    cols = ["songplay_id", "start_time", "session_id"]
    assert sorted(map(tuple, one.read("songplays").select(*cols).collect())) == \
        sorted(map(tuple, two.read("songplays").select(*cols).collect()))


def test_hourly_rerun_doubles_targets_not_staging(spark, sf_small):
    records, events = song_records(spark, sf_small), listen_events(spark, sf_small)
    store = TableStore(spark, new_run_dir(spark, "t-hourly"))
    first = _counts(jobs.run_hourly(spark, records, events, store))
    staged = store.read("staging_events").count()
    store = TableStore(spark, store.root)
    second = _counts(jobs.run_hourly(spark, records, events, store))
    assert {t: 2 * n for t, n in first.items()} == second
    assert store.read("staging_events").count() == staged == events.count()


def test_warehouse_rerun_appends_and_continues_keys(spark, sf_small):
    records, events = song_records(spark, sf_small), listen_events(spark, sf_small)
    store = TableStore(spark, new_run_dir(spark, "t-wh"))
    first = _counts(jobs.run_warehouse(spark, records, events, store))
    store = TableStore(spark, store.root)
    second = _counts(jobs.run_warehouse(spark, records, events, store))
    for t in ("songs", "artists", "users", "time", "songplays"):
        assert second[t] == 2 * first[t]
    for t in ("staging_events", "staging_songs"):
        assert second[t] == first[t]
    ids = store.read("songplays").agg(F.min("songplay_id"), F.max("songplay_id")).collect()[0]
    assert tuple(ids) == (1, second["songplays"])


def test_lake_rerun_replaces(spark, sf_small):
    records, events = song_records(spark, sf_small), listen_events(spark, sf_small)
    root = new_run_dir(spark, "t-lake")
    first = _counts(jobs.run_lake(spark, records, events, root))
    second = _counts(jobs.run_lake(spark, records, events, root))
    assert first == second
    # any reader opens the datasets at their own path and finds one copy
    for name, rows in first.items():
        assert spark.read.parquet(f"{root}/{name}").count() == rows
        assert pyarrow.dataset.dataset(f"{root}/{name}".replace("file:", ""), partitioning="hive").count_rows() == rows
    folders = glob.glob(f"{root.replace('file:', '')}/songs/year=*/artist_id=*")
    assert folders and all(f.split("year=")[1].split("/")[0].isdigit() for f in folders)


def test_serving_rerun_leaves_tables_unchanged(spark, sf_small):
    rows = event_csv_rows(spark, sf_small)
    store = TableStore(spark, new_run_dir(spark, "t-serving"))
    first = _counts(jobs.run_serving(spark, rows, store, f"{store.root}/extract"))
    before = spark_rows(store.read("song_in_session"))
    second = _counts(jobs.run_serving(spark, rows, store, f"{store.root}/extract"))
    assert first == second
    assert spark_rows(store.read("song_in_session")) == before
    # the lookups are answered from the stored tables alone
    table = store.read("song_in_user_and_session")
    top = serving.busiest_key(table, ["user_id", "session_id"])
    items = [r[0] for r in serving.query_session_playlist(table, top[0], top[1]).collect()]
    assert items == sorted(items)


def test_store_load_modes(spark, sf_small):
    cleared = table_ops.load_clear_query(spark, sf_small)
    assert cleared.count() == 0 and cleared.columns[0] == "songplay_id"
    store = TableStore(spark, new_run_dir(spark, "t-modes"))
    store.create("t", cleared.schema)
    with pytest.raises(ValueError):
        store.load("t", cleared, "upsert")


def test_restage_replaces_rather_than_appends(spark, sf_small):
    staged = table_ops.restage_table_query(spark, sf_small)
    from starmart.plans.table_queries import stage_json_paths_query
    assert staged.count() == stage_json_paths_query(spark, sf_small).count()


def test_reset_tables_leaves_empty_typed_tables(spark, sf_small):
    counts = _counts(table_ops.reset_tables_query(spark, sf_small))
    assert counts == {"songplays": 0, "users": 0, "songs": 0, "artists": 0, "time": 0}


def test_last_id_is_exact_when_the_log_lags(spark):
    store = TableStore(spark, new_run_dir(spark, "t-seq"))
    rows = spark.range(1, 101).withColumnRenamed("id", "songplay_id")
    store.create("facts", rows.schema)
    assert store.last_id("facts", "songplay_id") == 0
    store.append("facts", rows)
    assert store.last_id("facts", "songplay_id") == 100
    store.log_last_id("facts", 100)
    store.append("facts", spark.range(101, 131).withColumnRenamed("id", "songplay_id"))
    # the log still says 100: the filtered scan finds the newer rows
    assert TableStore(spark, store.root).last_id("facts", "songplay_id") == 130


def test_command_line_runs_continue_on_the_same_root(spark, sf_small, capsys):
    from starmart.cli import main
    root = new_run_dir(spark, "t-cli")
    first = {r["table_name"]: r["row_count"]
             for r in main(["run_hourly", "--tables", sf_small, "--root", root])}
    second = {r["table_name"]: r["row_count"]
              for r in main(["run_hourly", "--tables", sf_small, "--root", root])}
    assert second == {t: 2 * n for t, n in first.items()}
    assert "songplays\t" in capsys.readouterr().out
