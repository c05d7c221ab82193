"""Near misses, the field profile and appends by column list, on small rows made for them."""

import pytest

from starmart import schemas
from starmart.plans import reconcile, table_ops, upsert
from starmart.session import new_run_dir
from starmart.sinks.tables import TableStore
from tests.test_sources_streaming import _event


def _records(spark, *songs):
    return spark.createDataFrame(
        [(f"song_data/{k}.json", 1, song_id, title, "A1", "Blue", "", None, None, duration, 0, 1)
         for k, (song_id, title, duration) in enumerate(songs)], schemas.INPUT_SCHEMAS["song_records"])


def test_near_misses_find_the_nearest_song(spark):
    records = _records(spark, ("S1", "Straße", 200.0), ("S2", "STRASSE", 200.9), ("S3", "Tide", 100.0))
    heard = [("Strasse ", 200.6), ("strasse", 200.6), ("Straße", 200.0), ("Tide", 101.0), ("Tide", None), (None, 1.0)]
    events = spark.createDataFrame([{"source_file": "f", **_event(1, 1, k, k, song=song, length=length)}
                                    for k, (song, length) in enumerate(heard)], schemas.INPUT_SCHEMAS["listen_events"])
    got = reconcile.match_near_misses(events, upsert.upsert_songs(records), upsert.upsert_artists(records)).collect()
    assert {(r["song"], r["length"]): (r["plays"], r["candidates"], r["song_id"]) for r in got} == {
        ("Strasse ", 200.6): (1, 2, "S2"), ("strasse", 200.6): (1, 2, "S2"), ("Tide", 101.0): (1, 0, None),
        ("Tide", None): (1, 0, None), (None, 1.0): (1, 0, None)}


def test_field_profile_tells_kinds_apart(spark):
    # lines made up for the test
    lines = ['{"a": 5}', '{"a": 5.0}', '{"a": 5e0}', '{"a": "5", "A": true}', '{"a": null, "x": [1]}', '{"b": {}}',
             '{"a": 1, "a": 2}', '{"a": 1} {"a": 2}', "cut"]
    rows = spark.createDataFrame([(f"f{k}", k, t) for k, t in enumerate(lines)],
                                 "source_file string, line_no int, line string")
    paths = spark.createDataFrame([(1, "$['a']", "a")], "position int, json_path string, staging_column string")
    got = {tuple(r) for r in reconcile.log_field_profile(rows, paths).collect()}
    assert got == {("a", "whole", True, 1, "f0"), ("a", "decimal", True, 2, "f1"), ("a", "text", True, 1, "f3"),
                   ("A", "boolean", False, 1, "f3"), ("a", "null", True, 1, "f4"), ("x", "array", False, 1, "f4"),
                   ("a", "absent", True, 1, "f5"), ("b", "object", False, 1, "f5")}


def test_appends_by_column_list(spark, sf_small):
    rows = table_ops.load_by_column_list_query(spark, sf_small)
    ids = [r[0] for r in rows.select("songplay_id").orderBy("songplay_id").collect()]
    assert ids and ids == list(range(1, len(ids) + 1))
    assert {r["count"] for r in rows.drop("songplay_id").groupBy(*rows.columns[1:]).count().collect()} == {2}


@pytest.mark.parametrize("columns", [["a", "z"], ["a", "a"], ["a"], ["key", "a"]])
def test_wrong_column_lists_store_nothing(spark, columns):
    store = TableStore(spark, new_run_dir(spark, "t-columns"))
    store.create("t", schemas.struct(("key", schemas.L), ("a", schemas.I), ("b", schemas.S)))
    rows = spark.createDataFrame([("x", 1)], "one string, two int")
    with pytest.raises(ValueError):
        store.append_keyed("t", rows, columns, "key")
    assert store.read("t").count() == 0
    store.append_keyed("t", rows, ["b", "a"], "key")
    store.append_keyed("t", rows.select("two"), ["a"], "key")
    assert [tuple(r) for r in store.read("t").orderBy("key").collect()] == [(1, 1, "x"), (2, 1, None)]
