"""Queries that exercise table operations and quality checks on star rows.

Loads append by position, clears keep the schema, restaging replaces staging
only after a successful load, layouts co-locate and sort, and the checks
report on the five targets of one scheduled run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.quality import (check_not_null, check_primary_key, check_scalar,
                                        check_width, gate, gate_not_null)
from starmart.operators.relational import count_rows
from starmart.plans import hourly, upsert, warehouse
from starmart.plans.jobs import HOURLY_ORDER, HOURLY_SCHEMAS, run_hourly
from starmart.session import new_run_dir, use_utc
from starmart.sinks.tables import TableStore, jdbc_query, jdbc_write
from starmart.plans.table_queries import CSV_NUMBERS, cast_text_to_number, number_sql
from starmart.sources.json_files import read_paths, stage_json_auto, stage_json_paths, well_formed
from starmart.sources.tables import (event_csv_rows, event_json_paths, listen_events, log_lines,
                                     song_records)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    use_utc(spark)
    return TableStore(spark, new_run_dir(spark, purpose))


def load_append_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An empty songplays table with the scheduled run's result appended twice."""
    store = _store(spark, "append")
    store.create("songplays", schemas.HOURLY_SONGPLAYS)
    facts = hourly.hourly_songplays_query(spark, tables_dir)
    store.load("songplays", facts, "insert")
    store.load("songplays", facts, "insert")
    return store.read("songplays")


INSERT_COLUMNS = ["user_agent", "location", "session_id", "artist_id", "song_id", "level", "user_id",
                  "start_time"]


def load_by_column_list_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse facts appended twice by a column list in an order of its own; the table
    numbers its key."""
    store = _store(spark, "columns")
    others = [(f.name, f.dataType) for f in schemas.HOURLY_SONGPLAYS.fields[1:]]
    store.create("songplays", schemas.struct(("songplay_id", schemas.L), *others))
    facts = warehouse.warehouse_fact_tuples(listen_events(spark, tables_dir), song_records(spark, tables_dir))
    for _ in range(2):
        store.append_keyed("songplays", facts.select(*INSERT_COLUMNS), INSERT_COLUMNS, "songplay_id")
    return store.read("songplays")


def load_clear_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The songplays table after loading, then clearing in delete mode: no rows."""
    store = _store(spark, "clear")
    store.create("songplays", schemas.HOURLY_SONGPLAYS)
    store.load("songplays", hourly.hourly_songplays_query(spark, tables_dir), "insert")
    store.load("songplays", None, "delete")
    return store.read("songplays")


def restage_events(store: TableStore, lines: DataFrame, paths: list) -> DataFrame:
    """Stage JSON log lines into staging_events, replacing it; returns the quarantine."""
    staged, quarantine = stage_json_paths(lines, paths, schemas.STAGING_EVENTS)
    store.replace("staging_events", staged, schemas.STAGING_EVENTS)
    return quarantine


def restage_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staging_events after two consecutive restages: one load's rows, not two."""
    store = _store(spark, "restage")
    lines = log_lines(spark, tables_dir)
    paths = read_paths(event_json_paths(spark, tables_dir))
    restage_events(store, lines, paths)
    restage_events(store, lines, paths)
    return store.read("staging_events")


def layout_dist_sort_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse tables stored for joins: songplays bucketed by artist_id, all others
    sorted by their key; returns the stored time table."""
    store = _store(spark, "layout")
    events, records = listen_events(spark, tables_dir), song_records(spark, tables_dir)
    for table, rows, key in (("songs", warehouse.warehouse_songs(records), "song_id"),
                             ("artists", warehouse.warehouse_artists(records), "artist_id"),
                             ("users", warehouse.warehouse_users(events), "user_id")):
        store.save_sorted(table, rows, [key], "errorifexists")
    store.save_sorted("time", warehouse.warehouse_time(events), ["start_time"], "errorifexists")
    store.save_bucketed("songplays", warehouse.warehouse_songplays(events, records),
                        "artist_id", ["start_time"], mode="errorifexists")
    return store.read("time")


def reset_tables_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five scheduled-run targets after one load and a reset: present and empty."""
    store = _store(spark, "reset")
    run_hourly(spark, song_records(spark, tables_dir), listen_events(spark, tables_dir), store)
    store.reset({t: HOURLY_SCHEMAS[t] for t in HOURLY_ORDER})
    return count_rows({t: store.read(t) for t in HOURLY_ORDER})


def jdbc_table_io(spark: SparkSession, rows: DataFrame, url: str, table: str,
                  properties: dict | None = None, split_by: str | None = None) -> DataFrame:
    """Write rows to a database table (replacing its contents), read them back by query.

    With ``split_by``, an integer column, the read is split into ranges of it over as
    many connections as there are shuffle partitions; otherwise one connection reads all.
    """
    jdbc_write(rows, url, table, properties, "overwrite")
    cols = ", ".join(f'"{c}"' for c in rows.columns)
    query, parts = f"SELECT {cols} FROM {table}", None
    if split_by:
        span = f'SELECT min("{split_by}") AS "low", max("{split_by}") AS "high" FROM {table}'
        ends = jdbc_query(spark, url, span, properties).first()
        if ends[0] is not None and ends[0] < ends[1]:
            parts = (split_by, ends[0], ends[1], int(spark.conf.get("spark.sql.shuffle.partitions")))
    return jdbc_query(spark, url, query, properties, parts)


def jdbc_table_io_query(spark: SparkSession, tables_dir: str, url: str | None = None
                        ) -> DataFrame:
    """upsert users written twice over JDBC and read back.

    Without ``url`` an in-process Derby database is used; it is private to
    this Spark process (executors of a cluster could not reach it), so a
    cluster run passes the URL of a shared database.
    """
    url = url or f"jdbc:derby:memory:starmart_{uuid.uuid4().hex[:8]};create=true"
    users = upsert.upsert_users_query(spark, tables_dir)
    jdbc_write(users, url, "users", None, "overwrite")
    return jdbc_table_io(spark, users, url, "users", split_by="user_id")


def quarantine_report(records: DataFrame, csv_rows: DataFrame, lines: DataFrame
                      ) -> DataFrame:
    """Rows each load rejects, per input table, reason and source file.

    Catalog records without a song or artist id (not loaded by the keyed and
    scheduled builds), CSV log rows with non-number text in a numeric field,
    and JSON log lines that are not one JSON object (blank or cut off).  Each
    part is one filtered count per file, a partial aggregate.
    """
    parts = [
        records.where(F.col("song_id").isNull() | F.col("artist_id").isNull())
        .select(F.lit("song_records").alias("table_name"),
                F.lit("missing song or artist id").alias("reason"), "source_file"),
        cast_text_to_number(csv_rows)[1]
        .select(F.lit("event_csv_rows").alias("table_name"),
                F.lit("unparsable number").alias("reason"), "source_file"),
        lines.where(~well_formed("line"))
        .select(F.lit("log_lines").alias("table_name"),
                F.lit("not a JSON object").alias("reason"), "source_file"),
    ]
    rejected = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (rejected.groupBy("table_name", "reason", "source_file")
            .agg(F.count(F.lit(1)).alias("row_count")))


def quarantine_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_report(song_records(spark, tables_dir), event_csv_rows(spark, tables_dir),
                             log_lines(spark, tables_dir))


def hourly_targets(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five targets of one scheduled run on empty tables."""
    use_utc(spark)
    events, records = listen_events(spark, tables_dir), song_records(spark, tables_dir)
    facts = hourly.hourly_songplays(events, records)
    return {"songplays": facts, "users": hourly.hourly_users(events),
            "songs": hourly.hourly_songs(records), "artists": hourly.hourly_artists(records),
            "time": hourly.hourly_time(facts)}


REQUIRED_COLUMNS = {"songplays": ["songplay_id", "start_time", "user_id"],
                    "users": ["user_id"], "songs": ["song_id"], "artists": ["artist_id"],
                    "time": ["start_time"]}
DECLARED_KEYS = {"songplays": ["songplay_id"], "users": ["user_id"], "songs": ["song_id"],
                 "time": ["start_time"]}


def check_scalar_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every target, expected not 0; a failed check stops with an error."""
    targets = hourly_targets(spark, tables_dir)
    report = check_scalar(spark, targets, [0] * len(targets), "not_equal")
    return spark.createDataFrame(gate(report, list(targets)), report.schema)


def check_not_null_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the required columns; a null in one stops with an error."""
    targets = hourly_targets(spark, tables_dir)
    report = check_not_null({t: (targets[t], cols) for t, cols in REQUIRED_COLUMNS.items()})
    return spark.createDataFrame(gate_not_null(report), report.schema)


def check_primary_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = hourly_targets(spark, tables_dir)
    return check_primary_key({t: (targets[t], key) for t, key in DECLARED_KEYS.items()})


def check_width_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = read_paths(event_json_paths(spark, tables_dir))
    staged_events = stage_json_paths(log_lines(spark, tables_dir), paths,
                                     schemas.STAGING_EVENTS)[0]
    staged_songs = stage_json_auto(song_records(spark, tables_dir))
    return check_width({"staging_events": staged_events, "staging_songs": staged_songs}, 256)



# DuckDB statements of the same results.

def _hourly_targets_sql() -> dict[str, str]:
    return {"songplays": hourly.HOURLY_SONGPLAYS_SQL, "users": hourly.HOURLY_USERS_SQL,
            "songs": hourly.HOURLY_SONGS_SQL, "artists": hourly.HOURLY_ARTISTS_SQL,
            "time": hourly.HOURLY_TIME_SQL}


CHECK_SCALAR_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS observed, CAST(0 AS BIGINT) AS expected, "
    f"count(*) <> 0 AS passed FROM ({sql})" for t, sql in _hourly_targets_sql().items())

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count "
    f"FROM ({_hourly_targets_sql()[t]})"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols)

CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, "
    + (f"strftime({key[0]}, '%Y-%m-%d %H:%M:%S')" if key[0] == "start_time"
       else f"CAST({key[0]} AS VARCHAR)")
    + f" AS key_value, count(*) AS occurrences FROM ({_hourly_targets_sql()[t]}) "
    f"GROUP BY {key[0]} HAVING count(*) > 1"
    for t, key in DECLARED_KEYS.items())

RESET_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(0 AS BIGINT) AS row_count"
    for t in ("songplays", "users", "songs", "artists", "time"))


def _quarantine_sql() -> str:
    bad_number = " OR ".join(f"(trim({src}) <> '' AND ({number_sql(src, kind)}) IS NULL)"
                             for src, _, kind in CSV_NUMBERS)
    return f"""
SELECT table_name, reason, source_file, count(*) AS row_count FROM (
  SELECT 'song_records' AS table_name, 'missing song or artist id' AS reason, source_file
  FROM song_records WHERE song_id IS NULL OR artist_id IS NULL
  UNION ALL
  SELECT 'event_csv_rows', 'unparsable number', source_file FROM event_csv_rows
  WHERE {bad_number}
  UNION ALL
  SELECT 'log_lines', 'not a JSON object', source_file FROM log_lines
  WHERE NOT coalesce(json_valid(line) AND ltrim(line) LIKE '{{%', false))
GROUP BY 1, 2, 3
"""


QUARANTINE_REPORT_SQL = _quarantine_sql()
