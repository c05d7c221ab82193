"""Damaged and repeated input: nothing is lost, counted twice or stored wrongly."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.casts import text_to_double, text_to_integer
from starmart.plans import hourly, serving
from starmart.sources.json_files import scan_json_files, scan_json_schema, stage_json_paths
from starmart.streaming.serving import ServingState, incremental_serving
from tests.test_sources_streaming import _event, _write

# lines made up for the test: (text, songs it gives)
LINES = [
    ('{"song": "a", "ts": 1767600000001.0}', ["a"]),  # a decimal where a whole number is declared
    ('\t{"song": "b"}', ["b"]),
    ('{"song": "c"}{"song": "d"}', []),
    ('{"song": "e"}, {"song": "f"}', []),
    ('{"song": "g"} trailing', []),
    ('{"song": "h"', []),
    ("[1]", []),
    ("", []),
]
SONGS = [s for _, songs in LINES for s in songs]


def test_every_json_line_gives_its_row_or_goes_to_the_quarantine(spark):
    lines = spark.createDataFrame([("f", k, text) for k, (text, _) in enumerate(LINES)],
                                  "source_file string, line_no int, line string")
    assert [r["song"] for r in scan_json_schema(lines).collect()] == SONGS
    staged, refused = stage_json_paths(lines, [(1, "$['song']", "song")], schemas.struct(("song", schemas.S)))
    assert [r["song"] for r in staged.collect()] == SONGS
    assert refused.count() == len(LINES) - len(SONGS)


def test_json_files_keep_lines_with_one_mistyped_field(spark):
    root = tempfile.mkdtemp(prefix="starmart-json-")
    _write(f"{root}/log_data/2026/01/x.json", [text for text, _ in LINES])
    rows = scan_json_files(spark, f"{root}/log_data").collect()
    assert [r["song"] for r in rows] == SONGS
    assert {r["source_file"] for r in rows} == {"log_data/2026/01/x.json"}


@pytest.mark.parametrize("text, whole, real", [
    ("12d", None, None), ("12f", None, None), ("0x1p3", None, None), ("inf", None, None),
    ("Infinity", None, None), (" 12 ", 12, 12.0), ("1.76757E+12", 1767570000000, 1.76757e12),
    ("-3.5", None, -3.5), (".5", None, 0.5), ("", None, None)])
def test_only_numbers_parse(spark, text, whole, real):
    df = spark.createDataFrame([(text,)], "t string")
    assert tuple(df.select(text_to_integer("t", "bigint"), text_to_double("t")).first()) == (whole, real)


def test_nan_is_a_double(spark):
    value = spark.createDataFrame([("NaN",)], "t string").select(text_to_double("t"), text_to_integer("t")).first()
    assert value[0] != value[0] and value[1] is None


def test_a_bad_session_number_never_reaches_a_real_session(spark):
    base = dict.fromkeys(schemas.CSV_FIELDS, "")
    rows = [{**base, "source_file": "f", "line_no": k, "artist": "A", "sessionId": session,
             "itemInSession": "0", "song": song, "userId": "1"}
            for k, (session, song) in enumerate([("12", "real"), ("12d", "bad")])]
    csv = spark.createDataFrame(rows, schemas.INPUT_SCHEMAS["event_csv_rows"])
    table = next(t for t in serving.SERVING_TABLES if t.name == "song_in_session")
    kept, refused = serving.keyed_table(serving.play_extract(csv), table, None)
    assert [r["song"] for r in kept.collect()] == ["real"]
    assert refused.count() == 1


def _records(spark, *songs):
    return spark.createDataFrame(
        [(f"song_data/{k}.json", 1, s, t, f"A{s}", "Blue", "", None, None, 200.5, 0, 1)
         for k, (s, t) in enumerate(songs)], schemas.INPUT_SCHEMAS["song_records"])


def test_a_record_delivered_twice_does_not_multiply_plays(spark):
    records = _records(spark, ("S1", "Tide"))
    records = records.union(records)
    events = spark.createDataFrame(
        [{"source_file": "f", **_event(1, 10, 0, 1767600000000)}],
        schemas.INPUT_SCHEMAS["listen_events"])
    plays = hourly.matched_listens(events, records)
    assert hourly.hourly_songplays(events, records).count() == 2  # the fact table's own rule
    assert [r["plays"] for r in hourly.plays_by_month_and_level(plays).collect()] == [1]
    assert [r["plays"] for r in hourly.top_artists_by_month(plays, hourly.hourly_artists(records)).collect()] == [1]
    assert [r["plays"] for r in hourly.plays_by_hour_and_weekday(hourly.listens(events)).collect()] == [1]


def test_a_damaged_csv_line_is_set_aside_and_later_files_load(spark):
    base = tempfile.mkdtemp(prefix="starmart-cut-")
    values = dict.fromkeys(schemas.CSV_FIELDS, "x") | {"sessionId": "1", "userId": "7"}
    lines = [",".join(values[c] if c != "itemInSession" else str(k) for c in schemas.CSV_FIELDS) for k in range(3)]
    header = ",".join(schemas.CSV_FIELDS)
    _write(f"{base}/inbox/2026-01-05-events-00.csv", [header, lines[0], lines[1][:20]])
    run = (spark, f"{base}/inbox", f"{base}/tables", f"{base}/ck")
    incremental_serving(*run)
    _write(f"{base}/inbox/2026-01-06-events-00.csv", [header, lines[2]])
    counts = {r[0]: r[1] for r in incremental_serving(*run).collect()}
    assert counts["song_in_session"] == 2
    refused = ServingState(spark, f"{base}/tables").quarantine.read().where(F.col("table_name") == "csv_line")
    assert [(r["source_file"], r["raw"]) for r in refused.collect()] == [
        ("inbox/2026-01-05-events-00.csv", lines[1][:20])]


