"""File scans, CSV round trips and incremental loads over small files built here.

Every value below is made up for the tests; some rows are deliberately odd
(quotes, commas, blanks, cut-off JSON, a decimal timestamp).
"""

import json
import os
import tempfile

from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import serving
from starmart.schemas import CSV_FIELDS, EVENT_COLUMNS
from starmart.sinks.files import read_csv_quoted, write_csv_quoted
from starmart.sources.csv_files import scan_csv_dir
from starmart.sources.json_files import (scan_json_schema, scan_json_tree, stage_json_paths)
from starmart.streaming.serving import incremental_serving


def _event(user, session, item, ts, song="Tide", artist="Blue", length=200.5, level="free"):
    return {"artist": artist, "auth": "Logged In", "firstName": f"N{user}", "gender": "F",
            "itemInSession": item, "lastName": "L", "length": length, "level": level,
            "location": "Town, XX", "method": "PUT", "page": "NextSong",
            "registration": 1.7e12, "sessionId": session, "song": song, "status": 200,
            "ts": ts, "userAgent": '"agent"', "userId": str(user)}


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_json_lines_with_declared_schema(spark):
    lines = [json.dumps(_event(1, 10, 0, 1767571283201)),
             json.dumps({**_event(2, 11, 0, 1767571283202), "userId": 39}),
             json.dumps({**_event(3, 12, 0, 1767571283203), "extra": 1}),
             '{"ts": 1767571283204.5, "sessionId": 13}',
             '{"artist": "cut', "", "   ", "5", "[1, 2]"]
    df = spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)],
                               "line_no int, line string")
    out = scan_json_schema(df, keep=("line_no",)).orderBy("line_no").collect()
    assert [r["line_no"] for r in out] == [1, 2, 3, 4]
    assert out[1]["userId"] == "39"
    assert out[3]["ts"] is None and out[3]["sessionId"] == 13
    paths = [(i + 1, f"$['{c}']", c.lower()) for i, c in enumerate(EVENT_COLUMNS)]
    staged, bad = stage_json_paths(df.withColumn("source_file", F.lit("f")), paths,
                                   schemas.STAGING_EVENTS)
    rows = staged.collect()
    assert len(rows) == 4 and sorted(r["line_no"] for r in bad.collect()) == [5, 6, 7, 8, 9]
    assert {r["userid"] for r in rows} == {1, 39, 3, None}


def test_json_tree_and_csv_folder(spark):
    root = tempfile.mkdtemp(prefix="starmart-src-")
    _write(f"{root}/log_data/2026/01/2026-01-05-events-00.json",
           [json.dumps(_event(1, 10, 0, 1767571283201))])
    _write(f"{root}/log_data/2026/01/deeper/2026-01-06-events-00.json",
           [json.dumps(_event(2, 11, 0, 1767657683201))])
    tree = scan_json_tree(spark, f"{root}/log_data")
    assert tree.count() == 2 and "userId" in tree.columns
    header = ",".join(CSV_FIELDS)
    odd = ['"Sulhul ""Avenue"" Rosfen"', "Logged In", "A", "F", "3", "B", " 12.5 ", "free",
           '"Town, XX"', "PUT", "NextSong", "1.76E+12", " 7 ", '"a, b"', "200",
           "1767571283201", "12"]
    blank = [""] * len(CSV_FIELDS)
    _write(f"{root}/event_data/2026-01-05-events-00.csv", [header, ",".join(odd),
                                                           ",".join(blank)])
    rows = scan_csv_dir(spark, f"{root}/event_data").collect()
    assert len(rows) == 2
    first = [r for r in rows if r["artist"]][0]
    assert first["artist"] == 'Sulhul "Avenue" Rosfen' and first["location"] == "Town, XX"
    assert first["length"] == " 12.5 " and first["song"] == "a, b"
    assert first["source_file"] == "event_data/2026-01-05-events-00.csv"
    assert [r for r in rows if not r["artist"]][0]["userId"] == ""


def test_quoted_csv_round_trip(spark):
    rows = [('say "hi"', " lead", "trail ", "", "a,b", "Ωmega", "x", "y", "z", "w", "v")]
    df = spark.createDataFrame(rows, serving.EXTRACT_SCHEMA)
    path = tempfile.mkdtemp(prefix="starmart-csv-") + "/out"
    write_csv_quoted(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".csv"))
    assert text.startswith('"artist","first_name"') and '"say ""hi"""' in text
    back = read_csv_quoted(spark, path, serving.EXTRACT_SCHEMA).collect()
    assert [tuple(r) for r in back] == rows


def _log_files(root, files):
    for name, events in files.items():
        _write(f"{root}/{name}", [json.dumps(e) for e in events])


def _stamp(root, names, start):
    for i, name in enumerate(names):
        os.utime(f"{root}/{name}", (start + i, start + i))


def test_incremental_serving_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="starmart-isv-")
    header = ",".join(CSV_FIELDS)

    def line(artist, session, item, user, song):
        v = {"artist": artist, "auth": "Logged In", "firstName": "A", "gender": "F",
             "itemInSession": item, "lastName": "B", "length": "200.5", "level": "free",
             "location": '"Town, XX"', "method": "PUT", "page": "NextSong",
             "registration": "1.7E+12", "sessionId": session, "song": song, "status": "200",
             "ts": "1.76757E+12", "userId": user}
        return ",".join(v[c] for c in CSV_FIELDS)

    files = {"2026-01-05-events-00.csv": [header, line("X", "1", "0", "7", "s1"),
                                          line("Y", "1", "0", "7", "s2"),
                                          line("Z", "n/a", "1", "7", "s3")],
             "2026-01-06-events-00.csv": [header, line("W", "1", "0", "8", "s4"),
                                          line("", "2", "0", "8", "s5")]}
    for name, lines in files.items():
        _write(f"{base}/inbox/{name}", lines)
    # the older file is delivered last: (file, line) order still decides
    _stamp(f"{base}/inbox", sorted(files, reverse=True), 1.7e9)
    report = incremental_serving(spark, f"{base}/inbox", f"{base}/tables", f"{base}/ck", 1)
    counts = {r[0]: r[1] for r in report.collect()}
    # the "n/a" item only fails the keys that use it; user_by_song keeps that row
    assert counts == {"song_in_session": 1, "song_in_user_and_session": 2, "user_by_song": 4}
    from starmart.streaming.serving import ServingState
    sis = ServingState(spark, f"{base}/tables").current("song_in_session").collect()
    assert [(r["artist"], r["song"]) for r in sis] == [("W", "s4")]


def test_file_count_and_first_records(spark):
    from starmart.sources.files import count_files, scan_first_records
    root = tempfile.mkdtemp(prefix="starmart-songs-")
    one = {"song_id": "S1", "title": "Tide", "artist_id": "A1", "artist_name": "Blue",
           "artist_location": "", "artist_latitude": None, "artist_longitude": None,
           "duration": 200.5, "year": 0, "num_songs": 1}
    two = {**one, "song_id": "S2", "title": "Other"}
    _write(f"{root}/song_data/A/B/C/TRA.json", [json.dumps(one)])
    _write(f"{root}/song_data/A/B/D/TRB.json", [json.dumps(two), json.dumps(one)])
    assert count_files(spark, f"{root}/song_data").collect()[0][0] == 2
    rows = {r["source_file"]: r["song_id"] for r in
            scan_first_records(spark, f"{root}/song_data").collect()}
    assert rows == {"song_data/A/B/C/TRA.json": "S1", "song_data/A/B/D/TRB.json": "S2"}


def test_lake_job_from_file_trees(spark):
    from starmart.plans.jobs import run_lake_from_files
    root = tempfile.mkdtemp(prefix="starmart-lake-")
    song = {"song_id": "S1", "title": "Tide", "artist_id": "A1", "artist_name": "Blue",
            "artist_location": "", "artist_latitude": None, "artist_longitude": None,
            "duration": 200.5, "year": 0, "num_songs": 1}
    _write(f"{root}/song_data/A/B/C/TRA.json", [json.dumps(song)])
    _write(f"{root}/song_data/A/B/D/TRB.json", [json.dumps({**song, "artist_id": "A2"})])
    _write(f"{root}/log_data/2026/01/2026-01-05-events-00.json",
           [json.dumps(_event(1, 10, 0, 1767600000000)),
            json.dumps(_event(2, 11, 0, 1767600001000, song="Other")), '{"cut'])
    counts = {r[0]: r[1] for r in run_lake_from_files(
        spark, f"{root}/song_data", f"{root}/log_data", f"{root}/out").collect()}
    # one play matches two songs of the same title (two artists)
    assert counts == {"songs": 2, "artists": 2, "users": 2, "time": 2, "songplays": 2}
