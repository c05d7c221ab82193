"""Whole jobs: from raw inputs to stored tables, as a scheduler would run them.

* run_upsert: catalog, then log, merged into five tables (first row wins,
  level updates, facts appended with serial keys continuing).
* run_serving: the play extract and three query-keyed tables.
* run_warehouse: typed staging tables, then five appended star tables laid
  out for joins (facts bucketed by artist, everything sorted by its key).
* run_lake: five Parquet datasets replaced on every run.
* run_hourly: restage, append fact then dimensions, then a quality gate.

Each job returns a small report DataFrame of table names and row counts.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.casts import text_to_integer
from starmart.operators.joins import song_lookup
from starmart.operators.quality import check_not_null, check_scalar, gate, gate_not_null
from starmart.operators.relational import count_rows
from starmart.plans import hourly, lake, serving, upsert, warehouse
from starmart.plans.lake import LakeWriter
from starmart.sinks.layout import sorted_ranges
from starmart.sinks.storage import made_here
from starmart.sinks.tables import TableStore
from starmart.session import new_run_dir, use_utc
from starmart.sources.json_files import scan_json_files, stage_json_auto
from starmart.sources.raw_files import read_catalog, read_csv_log, read_log, split_refused
from starmart.sources.tables import event_csv_rows, listen_events, song_records

STAR_TABLES = ["songs", "artists", "users", "time", "songplays"]
UPSERT_SCHEMAS = {
    "songs": schemas.LAKE_SONGS,
    "artists": schemas.LAKE_ARTISTS,
    "users": schemas.HOURLY_USERS,
    "time": schemas.struct(("start_time", schemas.L), ("hour", schemas.I), ("day", schemas.I),
                           ("week", schemas.I), ("month", schemas.I), ("year", schemas.I),
                           ("weekday", schemas.I)),
    "songplays": schemas.struct(("songplay_id", schemas.L), ("start_time", schemas.L),
                                ("user_id", schemas.I), ("level", schemas.S),
                                ("song_id", schemas.S), ("artist_id", schemas.S),
                                ("session_id", schemas.I), ("location", schemas.S),
                                ("user_agent", schemas.S)),
}


def _report(store: TableStore, tables: list[str]) -> DataFrame:
    return count_rows({t: store.read(t) for t in tables})


# Keyed-insert job.

def run_upsert(spark: SparkSession, records: DataFrame, events: DataFrame, store: TableStore,
               arrival: Sequence[str] = schemas.EVENT_ARRIVAL) -> DataFrame:
    """Load the catalog, then the log, into the five upsert tables.

    Catalog records with a null song or artist id go to a quarantine table.
    Songs, artists and time keep the first row per key, so only keys not yet
    stored are appended (stored rows are never rewritten, and a rerun adds
    nothing); users, whose level follows the latest play, are merged and
    written as a new version; facts are appended with serial keys continuing
    from the stored maximum.
    """
    for t in STAR_TABLES:
        store.create(t, UPSERT_SCHEMAS[t])
    store.create("quarantine_songs", schemas.INPUT_SCHEMAS["song_records"])
    bad = records.where(F.col("song_id").isNull() | F.col("artist_id").isNull())
    store.append("quarantine_songs", bad)

    store.append("songs", upsert.new_songs(records, store.read("songs")))
    store.append("artists", upsert.new_artists(records, store.read("artists")))
    store.replace("users", upsert.upsert_users(events, store.read("users"), arrival))
    store.append("time", upsert.new_time(events, store.read("time")))
    start = store.last_id("songplays", "songplay_id")
    lookup = song_lookup(store.read("songs"), store.read("artists"))
    facts, plays = upsert.songplays_counted(events, lookup, start, arrival)
    store.append("songplays", facts)
    store.log_last_id("songplays", start + plays)
    return _report(store, STAR_TABLES)


# Serving job.

SERVING_OUTPUTS = ["play_extract"] + [t.name for t in serving.SERVING_TABLES]


def new_extract_version(folder: str) -> str:
    """A folder for the next version of the play extract; they sort by age."""
    return made_here(f"{folder.rstrip('/')}/v-{time.time_ns() // 1_000_000:013d}")


def run_serving(spark: SparkSession, csv_rows: DataFrame, store: TableStore,
                extract_path: str) -> DataFrame:
    """Write the play extract as quoted CSV (a new version folder under
    ``extract_path`` per run) and merge it into the three keyed tables.

    Each keyed table keeps the last row per key, is stored range-partitioned
    and sorted by (partition key, clustering key), and is rewritten as a new
    version; a rerun on the same input leaves it unchanged.
    """
    # kept while the job runs: all tables and their quarantines come from one read of the log
    extract = serving.play_extract(csv_rows).persist()
    # each run writes its extract as a new version folder; earlier ones are kept
    version = new_extract_version(extract_path)
    serving.write_extract(extract, version)
    written = serving.read_extract(spark, version)
    for table in serving.SERVING_TABLES:
        target = store.read_if_exists(table.name)
        merged, quarantine = serving.keyed_table(extract, table, target)
        store.replace(table.name, sorted_ranges(merged, table.key))
        if not store.exists("quarantine"):
            store.replace("quarantine", quarantine)
        else:
            store.append("quarantine", quarantine)
    extract.unpersist()
    counts = {"play_extract": written}
    counts.update({t.name: store.read(t.name) for t in serving.SERVING_TABLES})
    return count_rows(counts)


# Warehouse job.

def staging_events(events: DataFrame) -> DataFrame:
    """The log as a typed staging table (lower-case columns, user id as integer)."""
    by_lower = {c.lower(): c for c in events.columns}
    cols = []
    for f in schemas.STAGING_EVENTS.fields:
        src = F.col(by_lower[f.name])
        cols.append((text_to_integer(src) if f.name == "userid" else src.cast(f.dataType))
                    .alias(f.name))
    return events.select(*cols)


def staged_as_log(staged: DataFrame) -> DataFrame:
    """Staging events under the log's own field names, for the star builders."""
    names = {n.lower(): n for n in schemas.EVENT_COLUMNS}
    return staged.select(*[(F.col(c).cast("string") if c == "userid" else F.col(c))
                           .alias(names[c]) for c in staged.columns])


def run_warehouse(spark: SparkSession, records: DataFrame, events: DataFrame,
                  store: TableStore, buckets: int | None = None) -> DataFrame:
    """Stage both inputs (replacing staging), then append the five star tables.

    songplays is bucketed by artist_id and sorted by start_time; time is
    sorted by start_time; the dimensions are sorted by their keys.  Serial
    fact keys continue above the stored maximum.
    """
    store.replace("staging_songs", stage_json_auto(records), schemas.STAGING_SONGS)
    store.replace("staging_events", staging_events(events), schemas.STAGING_EVENTS)
    songs_in = store.read("staging_songs")
    log_in = staged_as_log(store.read("staging_events"))

    store.save_sorted("songs", warehouse.warehouse_songs(songs_in), ["song_id"])
    store.save_sorted("artists", warehouse.warehouse_artists(songs_in), ["artist_id"])
    store.save_sorted("users", warehouse.warehouse_users(log_in), ["user_id"])
    store.save_sorted("time", warehouse.warehouse_time(log_in), ["start_time"])
    start = store.last_id("songplays", "songplay_id") if store.exists("songplays") else 0
    facts, n = warehouse.warehouse_songplays_counted(log_in, songs_in, start)
    store.save_bucketed("songplays", facts, "artist_id", ["start_time"], buckets)
    store.log_last_id("songplays", start + n)
    return _report(store, ["staging_events", "staging_songs", *STAR_TABLES])


# Lake job.

def run_lake(spark: SparkSession, records: DataFrame, events: DataFrame, root: str
             ) -> DataFrame:
    """Rebuild the five lake datasets under ``root``; songplays joins the songs as written.

    The songs dataset as read back is kept (memory, then disk) while the job runs: the
    fact join and the report both use it, and its many small folders are listed and
    read once.  The report is computed before the job returns.
    """
    w = LakeWriter(spark, root)
    songs = w.songs(records).persist()
    try:
        outputs = {"songs": songs, "artists": w.artists(records), "users": w.users(events),
                   "time": w.time(events), "songplays": w.songplays(events, songs)}
        report = count_rows(outputs).collect()
    finally:
        songs.unpersist()
    return spark.createDataFrame(report, "table_name string, row_count bigint")


def run_lake_from_files(spark: SparkSession, song_dir: str, log_dir: str, root: str
                        ) -> DataFrame:
    """``run_lake`` fed from raw file trees: the catalog's JSON record files and the
    log's JSON-lines files, each read once with its declared schema."""
    records = scan_json_files(spark, song_dir, schemas.SONG_SCHEMA, name_depth=5)
    events = scan_json_files(spark, log_dir, schemas.EVENT_SCHEMA, name_depth=4)
    return run_lake(spark, records, events, root)


# All jobs from raw files.

def run_from_files(spark: SparkSession, song_dir: str, log_dir: str, csv_dir: str, root: str,
                   paths: list[tuple[int, str, str]] | None = None) -> DataFrame:
    """All five jobs from folders of raw files alone; their reports in one table.

    The files are parsed once and the rows kept under ``root``, where each job then
    has tables of its own.  Lines and events that no job can use go to
    ``root/refused`` with their file and line number.
    """
    use_utc(spark)
    parsed = {"records": read_catalog(spark, song_dir), "events": read_log(spark, log_dir, paths),
              "csv_rows": read_csv_log(spark, csv_dir)}
    raw = {name: split_refused(lines, f"{root}/raw/{name}", f"{root}/refused") for name, lines in parsed.items()}
    records, events = raw["records"], raw["events"]
    stores = {job: TableStore(spark, f"{root}/{job}") for job in ("upsert", "serving", "warehouse", "hourly")}
    reports = {
        "upsert": run_upsert(spark, records, events, stores["upsert"], schemas.RECORD_ARRIVAL),
        "serving": run_serving(spark, raw["csv_rows"], stores["serving"], f"{root}/play_extract"),
        "warehouse": run_warehouse(spark, records, events, stores["warehouse"]),
        "lake": run_lake(spark, records, events, f"{root}/lake"),
        "hourly": run_hourly(spark, records, events, stores["hourly"])}
    named = [r.select(F.lit(job).alias("job"), "table_name", "row_count") for job, r in reports.items()]
    out = named[0]
    for n in named[1:]:
        out = out.unionByName(n)
    return out


# Scheduled (hourly) job.

HOURLY_SCHEMAS = {"songplays": schemas.HOURLY_SONGPLAYS, "users": schemas.HOURLY_USERS,
                  "songs": schemas.HOURLY_SONGS, "artists": schemas.HOURLY_ARTISTS,
                  "time": schemas.HOURLY_TIME}
HOURLY_ORDER = ["songplays", "users", "songs", "artists", "time"]
FACT_REQUIRED = ["songplay_id", "start_time", "user_id"]


def restage(store: TableStore, records: DataFrame, events: DataFrame) -> None:
    """Replace both staging tables; the old staging stays until a load succeeds."""
    store.replace("staging_songs", stage_json_auto(records), schemas.STAGING_SONGS)
    store.replace("staging_events", staging_events(events), schemas.STAGING_EVENTS)


def run_hourly(spark: SparkSession, records: DataFrame, events: DataFrame,
               store: TableStore) -> DataFrame:
    """Restage, append the fact table, then the dimensions and time, then gate.

    The fact rows are refused when a required column is null; the gate
    checks that every target is non-empty and fails the run naming the table
    otherwise.  Catalog records without a song or artist id are not
    loaded.  Time rows come from the fact rows this run appended.
    """
    for t in HOURLY_ORDER:
        store.create(t, HOURLY_SCHEMAS[t])
    restage(store, records, events)
    songs_in = store.read("staging_songs")
    log_in = staged_as_log(store.read("staging_events"))

    facts = hourly.hourly_songplays(log_in, songs_in).checkpoint(eager=True)
    # the fact table refuses nulls in its required columns
    gate_not_null(check_not_null({"songplays": (facts, FACT_REQUIRED)}))
    store.append("songplays", facts)
    store.append("users", hourly.hourly_users(log_in))
    store.append("songs", hourly.hourly_songs(songs_in))
    store.append("artists", hourly.hourly_artists(songs_in))
    store.append("time", hourly.hourly_time(facts))
    targets = {t: store.read(t) for t in HOURLY_ORDER}
    gate(check_scalar(spark, targets, [0] * len(targets), "not_equal"), HOURLY_ORDER)
    return count_rows(targets)


# Queries over the input tables folder; each job writes under a fresh root.

def _store(spark: SparkSession, purpose: str) -> TableStore:
    use_utc(spark)
    return TableStore(spark, new_run_dir(spark, purpose))


def run_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_upsert(spark, song_records(spark, tables_dir), listen_events(spark, tables_dir),
                      _store(spark, "upsert"))


def run_serving_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, "serving")
    return run_serving(spark, event_csv_rows(spark, tables_dir), store,
                       f"{store.root}/play_extract")


def run_warehouse_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_warehouse(spark, song_records(spark, tables_dir),
                         listen_events(spark, tables_dir), _store(spark, "warehouse"))


def run_lake_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return run_lake(spark, song_records(spark, tables_dir), listen_events(spark, tables_dir),
                    new_run_dir(spark, "lake"))


def run_hourly_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_hourly(spark, song_records(spark, tables_dir), listen_events(spark, tables_dir),
                      _store(spark, "hourly"))


# DuckDB statements of the job reports (row counts after one run on empty tables).

def _counts_sql(parts: dict[str, str]) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM ({sql})"
                              for t, sql in parts.items())


_PLAYS_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"
_SERVING_PARTS = {"song_in_session": serving.SONG_IN_SESSION_SQL,
                  "song_in_user_and_session": serving.SONG_IN_USER_AND_SESSION_SQL,
                  "user_by_song": serving.USER_BY_SONG_SQL}

RUN_UPSERT_SQL = _counts_sql({
    "songs": upsert.UPSERT_SONGS_SQL, "artists": upsert.UPSERT_ARTISTS_SQL,
    "users": upsert.UPSERT_USERS_SQL, "time": upsert.UPSERT_TIME_SQL, "songplays": _PLAYS_SQL})
RUN_HOURLY_SQL = _counts_sql({
    "songplays": hourly.HOURLY_SONGPLAYS_SQL, "users": hourly.HOURLY_USERS_SQL,
    "songs": hourly.HOURLY_SONGS_SQL, "artists": hourly.HOURLY_ARTISTS_SQL,
    "time": hourly.HOURLY_TIME_SQL})
RUN_WAREHOUSE_SQL = _counts_sql({
    "staging_events": "SELECT * FROM listen_events", "staging_songs": "SELECT * FROM song_records",
    "songs": warehouse.WAREHOUSE_SONGS_SQL, "artists": warehouse.WAREHOUSE_ARTISTS_SQL,
    "users": warehouse.WAREHOUSE_USERS_SQL, "time": warehouse.WAREHOUSE_TIME_SQL,
    "songplays": warehouse.WAREHOUSE_FACT_TUPLES_SQL})
RUN_LAKE_SQL = _counts_sql({
    "songs": lake.LAKE_SONGS_SQL, "artists": warehouse.WAREHOUSE_ARTISTS_SQL,
    "users": lake.LAKE_USERS_SQL, "time": lake.LAKE_TIME_SQL,
    "songplays": lake.LAKE_SONGPLAYS_NO_ID_SQL})
RUN_SERVING_SQL = _counts_sql({"play_extract": serving.PLAY_EXTRACT_SQL, **_SERVING_PARTS})
INCREMENTAL_LOAD_SQL = RUN_UPSERT_SQL
INCREMENTAL_SERVING_SQL = _counts_sql(_SERVING_PARTS)
