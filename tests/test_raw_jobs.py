"""Every batch job from folders of raw files to row counts, as the command line starts it."""

import json
import tempfile

import pytest

from starmart import cli
from starmart.schemas import CSV_FIELDS
from starmart.session import new_run_dir
from starmart.sources.raw_files import numbered_lines, read_catalog, read_csv_log, read_log
from tests.test_plans import plan_text
from tests.test_sources_streaming import _event, _write

SONG = {"song_id": "S1", "title": "Tide", "artist_id": "A1", "artist_name": "Blue", "artist_location": "",
        "artist_latitude": None, "artist_longitude": None, "duration": 200.5, "year": 0, "num_songs": 1}
COUNTS = {
    "run_upsert": {"songs": 1, "artists": 1, "users": 2, "time": 3, "songplays": 3},
    "run_serving": {"play_extract": 2, "song_in_session": 2, "song_in_user_and_session": 2, "user_by_song": 1},
    "run_warehouse": {"staging_events": 3, "staging_songs": 2, "songs": 1, "artists": 1, "users": 2, "time": 3,
                      "songplays": 2},
    "run_lake": {"songs": 1, "artists": 1, "users": 2, "time": 3, "songplays": 2},
    "run_hourly": {"songplays": 5, "users": 2, "songs": 1, "artists": 1, "time": 5},
}


@pytest.fixture(scope="module")
def inbox():
    """A record delivered twice, three plays, and lines no job can use."""
    root = tempfile.mkdtemp(prefix="starmart-raw-")
    for name in ("A/A/A/TRA.json", "resend/A/A/TRA.json"):
        _write(f"{root}/song_data/{name}", [json.dumps(SONG)])
    no_time = {k: v for k, v in _event(1, 10, 5, 0).items() if k != "ts"}
    _write(f"{root}/log_data/2026/01/2026-01-05-events-00.json",
           [json.dumps(e) for e in (_event(1, 10, 0, 1767600000000), _event(2, 11, 0, 1767600001000, song="Other"),
                                    _event(1, 10, 1, 1767600002000), no_time)] + ['{"cut'])
    values = dict.fromkeys(CSV_FIELDS, "x") | {"sessionId": "1", "userId": "7"}
    rows = [",".join(str(k) if c == "itemInSession" else values[c] for c in CSV_FIELDS) for k in range(2)]
    _write(f"{root}/event_data/2026-01-05-events-00.csv", [",".join(CSV_FIELDS), *rows, "cut,off"])
    return root


@pytest.mark.parametrize("job", sorted(COUNTS))
def test_job_from_raw_folders(spark, inbox, job):
    root = new_run_dir(spark, "t-raw")
    report = cli.run(spark, job, None, root, f"{inbox}/log_data", songs_dir=f"{inbox}/song_data",
                     csv_dir=f"{inbox}/event_data").collect()
    assert {r["table_name"]: r["row_count"] for r in report} == COUNTS[job]
    refused = {(r["source_file"].split("/")[-1], r["line_no"]) for r in spark.read.parquet(f"{root}/refused").collect()}
    assert refused == ({("2026-01-05-events-00.csv", 4)} if job == "run_serving" else
                       {("2026-01-05-events-00.json", 4), ("2026-01-05-events-00.json", 5)})


def test_all_jobs_from_raw_folders(spark, inbox):
    report = cli.run(spark, "run_from_files", None, new_run_dir(spark, "t-raw"), f"{inbox}/log_data",
                     songs_dir=f"{inbox}/song_data", csv_dir=f"{inbox}/event_data").collect()
    assert {(f"run_{r['job']}", r["table_name"]): r["row_count"] for r in report} == {
        (job, table): n for job, counts in COUNTS.items() for table, n in counts.items()}


def test_lines_keep_their_numbers_when_a_file_is_split(spark):
    root = tempfile.mkdtemp(prefix="starmart-split-")
    lines = [f"line {k} " + "x" * (k % 50) for k in range(5000)]
    _write(f"{root}/d/long.txt", lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = numbered_lines(spark, root, 2, "*.txt")
        assert got.select("line").rdd.getNumPartitions() > 1
        assert {r["line_no"]: r["line"] for r in got.collect()} == dict(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_text_is_never_shuffled_and_parsed_in_one_scan(spark, inbox, capsys):
    for read, folder in ((read_catalog, "song_data"), (read_log, "log_data"), (read_csv_log, "event_data")):
        text = plan_text(read(spark, f"{inbox}/{folder}"), capsys)
        shuffled = [part.split("\n\n")[0] for part in text.split(") Exchange\n")[1:]]
        assert shuffled and not any("value#" in part or "line#" in part for part in shuffled)
        assert "SortMergeJoin" not in text
        assert text.count(") Scan text") == 2  # one counts the lines of each split, the other parses
