"""Single-operator queries over the service's input tables.

Each function takes (spark, tables_dir), reads the input tables it needs and
applies one operator of this package, so every operator can be run, timed
and checked on its own over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.casts import (cast_on_insert, cast_whole_decimal, text_to_double,
                                      text_to_integer, unparsed)
from starmart.functions.keys import key_md5
from starmart.functions.time import (calendar_parts, epoch_ms_to_second, epoch_ms_to_timestamp,
                                     weekday)
from starmart.operators.joins import join_left_three_keys
from starmart.operators.merge import first_per_key
from starmart.operators.relational import (count_rows, distinct_rows, filter_non_empty,
                                           filter_not_null, filter_plays, preview_limit,
                                           project_positional, project_rename)
from starmart.plans.hourly import clean_catalog
from starmart.plans.warehouse import warehouse_time
from starmart.schemas import CSV_FIELDS
from starmart.session import new_run_dir, use_utc
from starmart.sinks.tables import TableStore
from starmart.sources.json_files import (read_paths, scan_json_schema, stage_json_auto,
                                         stage_json_paths)
from starmart.sources.tables import (event_csv_rows, event_json_paths, listen_events,
                                     log_lines, read_input, song_records)

INPUT_TABLES = ["song_records", "listen_events", "event_csv_rows", "log_lines",
                "event_json_paths"]
FILE_TABLES = ["song_records", "listen_events", "event_csv_rows", "log_lines"]


def filter_plays_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_plays(listen_events(spark, tables_dir))


def filter_not_null_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_not_null(song_records(spark, tables_dir), "song_id")


def filter_non_empty_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_non_empty(event_csv_rows(spark, tables_dir), "artist")


def distinct_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_rows(listen_events(spark, tables_dir))


def preview_limit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_limit(listen_events(spark, tables_dir), 5)


def count_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_rows({t: read_input(spark, tables_dir, t) for t in INPUT_TABLES})


def count_source_files(tables: dict[str, DataFrame], column: str = "source_file") -> DataFrame:
    """Number of distinct source files per input table (each value stands for one file)."""
    parts = [df.agg(F.count_distinct(column).alias("file_count"))
             .select(F.lit(name).alias("table_name"), "file_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_source_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_source_files({t: read_input(spark, tables_dir, t) for t in FILE_TABLES})


def first_record_per_file(records: DataFrame) -> DataFrame:
    """The record with the smallest line number of each song file."""
    cols = ["source_file", "song_id", "title", "artist_id", "artist_name", "artist_location",
            "artist_latitude", "artist_longitude", "duration", "year"]
    return first_per_key(records, ["source_file"], ["line_no"], cols)


def first_record_per_file_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_record_per_file(song_records(spark, tables_dir))


def union_all_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data row of every daily CSV file, replayed lines included."""
    return event_csv_rows(spark, tables_dir).select("source_file", *CSV_FIELDS)


def project_rename_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = {"artist": "artist", "auth": "auth", "first_name": "firstName",
             "gender": "gender", "item_in_session": "itemInSession",
             "last_name": "lastName", "length": "length", "level": "level",
             "location": "location", "method": "method", "page": "page",
             "registration": "registration", "session_id": "sessionId", "song": "song",
             "status": "status", "ts": "ts", "user_agent": "userAgent", "user_id": "userId",
             "start_time": epoch_ms_to_timestamp("ts")}
    return project_rename(listen_events(spark, tables_dir), names)


# Positions of the eleven extract columns among the 17 CSV log fields.
EXTRACT_POSITIONS = [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, -1]
EXTRACT_NAMES = ["artist", "first_name", "gender", "item_in_session", "last_name", "length",
                 "level", "location", "session_id", "song", "user_id"]


def project_positional_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_positional(event_csv_rows(spark, tables_dir), EXTRACT_POSITIONS,
                              EXTRACT_NAMES, CSV_FIELDS)


def epoch_ms_to_timestamp_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (listen_events(spark, tables_dir).select("ts").distinct()
            .select("ts", epoch_ms_to_timestamp("ts").alias("start_time")))


def epoch_ms_to_second_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (listen_events(spark, tables_dir).select("ts").distinct()
            .select("ts", epoch_ms_to_second("ts").alias("start_time")))


def calendar_parts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    parts = calendar_parts(epoch_ms_to_timestamp("ts"))
    return (listen_events(spark, tables_dir).select("ts").distinct()
            .select("ts", parts["hour"], parts["day"], parts["week"], parts["month"],
                    parts["year"]))


def weekday_conventions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = epoch_ms_to_timestamp("ts")
    return (listen_events(spark, tables_dir).select("ts").distinct()
            .select("ts", weekday(t, "mon0").alias("weekday_mon0"),
                    weekday(t, "sun0").alias("weekday_sun0"),
                    weekday(t, "sun1").alias("weekday_sun1")))


def cast_whole_decimal_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return song_records(spark, tables_dir).select(
        "source_file", "line_no", "song_id",
        cast_whole_decimal("duration").alias("duration"),
        cast_whole_decimal("artist_latitude").alias("latitude"),
        cast_whole_decimal("artist_longitude").alias("longitude"))


def cast_on_insert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return cast_on_insert(warehouse_time(listen_events(spark, tables_dir)),
                          schemas.HOURLY_TIME)


# Numeric fields of the CSV log: (source field, output column, parser).
CSV_NUMBERS = [("itemInSession", "item_in_session", "int"), ("length", "length", "double"),
               ("registration", "registration", "double"), ("sessionId", "session_id", "int"),
               ("status", "status", "int"), ("ts", "ts", "bigint"), ("userId", "user_id", "int")]


def cast_text_to_number(csv_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the CSV log's numeric text; returns (typed rows, quarantine).

    Text is trimmed; empty gives null; the exponent form is read as a number;
    'NaN' gives NaN.  A row with any other non-number text goes to the
    quarantine with its file and line.
    """
    parsed = {}
    for src, dst, kind in CSV_NUMBERS:
        parsed[dst] = text_to_double(src) if kind == "double" else text_to_integer(src, kind)
    bad = F.lit(False)
    for src, dst, _ in CSV_NUMBERS:
        bad = bad | unparsed(src, parsed[dst])
    flagged = csv_rows.select("source_file", "line_no",
                              *[p.alias(d) for d, p in parsed.items()], bad.alias("_bad"),
                              F.to_json(F.struct(*CSV_FIELDS)).alias("raw"))
    good = flagged.where(~F.col("_bad")).drop("_bad", "raw")
    quarantine = flagged.where(F.col("_bad")).select("source_file", "line_no", "raw")
    return good, quarantine


def cast_text_to_number_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed CSV log rows; rows with unparsable numbers are stored in a quarantine."""
    good, quarantine = cast_text_to_number(event_csv_rows(spark, tables_dir))
    quarantine.write.mode("errorifexists").parquet(new_run_dir(spark, "number-quarantine"))
    return good


def key_md5_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    plays = filter_plays(listen_events(spark, tables_dir)).select(
        F.col("sessionId").alias("session_id"), epoch_ms_to_second("ts").alias("start_time"))
    return plays.select("session_id", "start_time",
                        key_md5("session_id", "start_time").alias("songplay_id"))


def join_left_three_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays = filter_plays(listen_events(spark, tables_dir)).select(
        "source_file", "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "song", "artist", "length")
    return join_left_three_keys(plays, clean_catalog(song_records(spark, tables_dir)))


def scan_json_schema_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_json_schema(log_lines(spark, tables_dir))


def stage_json_paths_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staging_events staged from the JSON log lines by the path list, as stored;
    blank and malformed lines are stored in a quarantine with file and line."""
    store = TableStore(spark, new_run_dir(spark, "staging"))
    paths = read_paths(event_json_paths(spark, tables_dir))
    staged, quarantine = stage_json_paths(log_lines(spark, tables_dir), paths,
                                          schemas.STAGING_EVENTS)
    store.replace("staging_events", staged, schemas.STAGING_EVENTS)
    store.replace("quarantine", quarantine)
    return store.read("staging_events")


def stage_json_auto_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staging_songs staged from the catalog records, as stored (a rerun replaces it)."""
    store = TableStore(spark, new_run_dir(spark, "staging"))
    store.replace("staging_songs", stage_json_auto(song_records(spark, tables_dir)),
                  schemas.STAGING_SONGS)
    return store.read("staging_songs")


# DuckDB statements of the same results.

FILTER_PLAYS_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"
FILTER_NOT_NULL_SQL = "SELECT * FROM song_records WHERE song_id IS NOT NULL"
FILTER_NON_EMPTY_SQL = "SELECT * FROM event_csv_rows WHERE artist <> ''"
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM listen_events"
COUNT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in INPUT_TABLES)
COUNT_SOURCE_FILES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT source_file) AS file_count FROM {t}"
    for t in FILE_TABLES)
FIRST_RECORD_PER_FILE_SQL = """
SELECT DISTINCT source_file, song_id, title, artist_id, artist_name, artist_location,
       artist_latitude, artist_longitude, duration, year
FROM song_records r
WHERE line_no = (SELECT min(line_no) FROM song_records s WHERE s.source_file = r.source_file)
"""
UNION_ALL_FILES_SQL = "SELECT source_file, " + ", ".join(CSV_FIELDS) + " FROM event_csv_rows"
PROJECT_RENAME_SQL = """
SELECT artist, auth, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, length, level, location, method, page, registration,
       sessionId AS session_id, song, status, ts, userAgent AS user_agent, userId AS user_id,
       make_timestamp(ts * 1000) AS start_time
FROM listen_events
"""
PROJECT_POSITIONAL_SQL = """
SELECT artist, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, length, level, location, sessionId AS session_id, song,
       userId AS user_id
FROM event_csv_rows
"""
EPOCH_MS_TO_TIMESTAMP_SQL = """
SELECT DISTINCT ts, make_timestamp(ts * 1000) AS start_time FROM listen_events"""
EPOCH_MS_TO_SECOND_SQL = """
SELECT DISTINCT ts, make_timestamp((ts // 1000) * 1000000) AS start_time FROM listen_events"""
CALENDAR_PARTS_SQL = """
SELECT ts, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year
FROM (SELECT DISTINCT ts, make_timestamp(ts * 1000) AS t FROM listen_events)
"""
WEEKDAY_CONVENTIONS_SQL = """
SELECT ts, CAST(isodow(t) - 1 AS INTEGER) AS weekday_mon0,
       CAST(dayofweek(t) AS INTEGER) AS weekday_sun0,
       CAST(dayofweek(t) + 1 AS INTEGER) AS weekday_sun1
FROM (SELECT DISTINCT ts, make_timestamp(ts * 1000) AS t FROM listen_events)
"""
CAST_WHOLE_DECIMAL_SQL = """
SELECT source_file, line_no, song_id, CAST(trunc(duration) AS DECIMAL(18,0)) AS duration,
       CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_records
"""
CAST_ON_INSERT_SQL = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS VARCHAR) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM listen_events)
"""
KEY_MD5_SQL = """
SELECT sessionId AS session_id, t AS start_time,
       md5(CAST(sessionId AS VARCHAR) || strftime(t, '%Y-%m-%d %H:%M:%S')) AS songplay_id
FROM (SELECT sessionId, make_timestamp((ts // 1000) * 1000000) AS t
      FROM listen_events WHERE page = 'NextSong')
"""
JOIN_LEFT_THREE_KEYS_SQL = """
SELECT p.source_file, p.ts, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.song, p.artist, p.length, c.song_id, c.artist_id,
       CAST(trunc(c.duration) AS DECIMAL(18,0)) AS duration
FROM listen_events p LEFT JOIN (
    SELECT * FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) c
  ON c.title = p.song AND c.artist_name = p.artist
 AND CAST(trunc(c.duration) AS BIGINT) = CAST(trunc(p.length) AS BIGINT)
WHERE p.page = 'NextSong'
"""
STAGE_JSON_AUTO_SQL = """
SELECT num_songs, artist_id, artist_name, artist_latitude, artist_longitude, artist_location,
       song_id, title, duration, year
FROM song_records
"""


def number_sql(field: str, kind: str) -> str:
    t = f"trim({field})"
    if kind == "double":
        return f"CASE WHEN {t} = '' THEN NULL ELSE TRY_CAST({t} AS DOUBLE) END"
    d = f"TRY_CAST({t} AS DOUBLE)"
    sql_type = {"int": "INTEGER", "bigint": "BIGINT"}[kind]
    return (f"CASE WHEN {t} = '' THEN NULL ELSE COALESCE(TRY_CAST({t} AS {sql_type}), "
            f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS {sql_type}) END) END")


CAST_TEXT_TO_NUMBER_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(f"{number_sql(src, kind)} AS {dst}" for src, dst, kind in CSV_NUMBERS)
    + " FROM event_csv_rows WHERE "
    + " AND ".join(f"NOT (trim({src}) <> '' AND ({number_sql(src, kind)}) IS NULL)"
                   for src, _, kind in CSV_NUMBERS))
