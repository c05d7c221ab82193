"""Star schema of the keyed-insert (upsert) build.

Rules of this build: dimensions keep the first row per key (catalog records in
file and line order, plays in arrival order), except that a listener's level
follows the latest play; every play becomes exactly one fact row with at most
one song and artist id looked up by title, artist name and exact duration; fact
keys are dense serial numbers that continue from the stored maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.casts import blank, text_to_integer
from starmart.functions.time import calendar_parts, epoch_ms_to_timestamp, weekday
from starmart.operators.joins import find_song, lookup_first_match, song_lookup
from starmart.operators.keys import key_serial, key_serial_counted
from starmart.operators.merge import (insert_ignore, new_keys_only, upsert_columns,
                                      upsert_last_wins)
from starmart.operators.relational import filter_plays
from starmart.plans.hourly import clean_catalog
from starmart.schemas import EVENT_ARRIVAL, EVENT_COLUMNS, RECORD_ARRIVAL
from starmart.session import use_utc
from starmart.sources.tables import listen_events, song_records

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
# Plays that tie on arrival order are numbered by their remaining fields, so ids
# never depend on how rows happen to be laid out.
PLAY_TIEBREAK = ["song", "artist", "length", "userId", "level", "location", "userAgent"]
SONGPLAY_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                    "session_id", "location", "user_agent"]


def song_rows(records: DataFrame) -> DataFrame:
    """Clean catalog records as songs rows, with their arrival-order columns."""
    return clean_catalog(records).select(*SONG_COLUMNS, *RECORD_ARRIVAL)


def artist_rows(records: DataFrame) -> DataFrame:
    """Clean catalog records as artists rows, with their arrival-order columns."""
    return clean_catalog(records).select(
        "artist_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"), *RECORD_ARRIVAL)


def upsert_songs(records: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One songs row per song id from its first clean record; stored rows never change."""
    return insert_ignore(target, song_rows(records), ["song_id"], RECORD_ARRIVAL, SONG_COLUMNS)


def upsert_artists(records: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One artists row per artist id from its first clean record."""
    return insert_ignore(target, artist_rows(records), ["artist_id"], RECORD_ARRIVAL,
                         ARTIST_COLUMNS)


def new_songs(records: DataFrame, target: DataFrame) -> DataFrame:
    """Songs rows of ids not stored yet (to append)."""
    return new_keys_only(target, song_rows(records), ["song_id"], RECORD_ARRIVAL)


def new_artists(records: DataFrame, target: DataFrame) -> DataFrame:
    """Artists rows of ids not stored yet (to append)."""
    return new_keys_only(target, artist_rows(records), ["artist_id"], RECORD_ARRIVAL)


def user_rows(events: DataFrame, arrival: Sequence[str] = EVENT_ARRIVAL) -> DataFrame:
    """Plays by a logged-in listener as user rows, with the arrival-order columns."""
    plays = filter_plays(events).where(~blank("userId"))
    return plays.select(text_to_integer("userId").alias("user_id"),
                        F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "level",
                        *arrival).where(F.col("user_id").isNotNull())


def upsert_users(events: DataFrame, target: DataFrame | None = None,
                 arrival: Sequence[str] = EVENT_ARRIVAL) -> DataFrame:
    """One row per listener: profile from the first play, level from the latest."""
    return upsert_columns(target, user_rows(events, arrival), ["user_id"], ["level"], arrival,
                          USER_COLUMNS)


def time_rows(ts: DataFrame) -> DataFrame:
    """Calendar parts of distinct epoch-millisecond values (column ``ts``)."""
    t = epoch_ms_to_timestamp("ts")
    parts = calendar_parts(t)
    return ts.select(F.col("ts").alias("start_time"), parts["hour"], parts["day"],
                     parts["week"], parts["month"], parts["year"],
                     weekday(t, "mon0").alias("weekday"))


def upsert_time(events: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """One row per distinct play millisecond, keyed by the raw epoch value; Monday is 0."""
    if target is None:
        return time_rows(filter_plays(events).select("ts").distinct())
    return target.unionByName(new_time(events, target))


def new_time(events: DataFrame, target: DataFrame) -> DataFrame:
    """Time rows of play milliseconds not stored yet (to append).  Keys are
    compared before calendar parts are computed."""
    fresh = (filter_plays(events).select(F.col("ts").alias("start_time")).distinct()
             .join(target.select("start_time"), "start_time", "left_anti"))
    return time_rows(fresh.withColumnRenamed("start_time", "ts"))


def upsert_songplays(events: DataFrame, songs: DataFrame, artists: DataFrame,
                     start: int = 0) -> DataFrame:
    """One fact row per play, numbered ``start + 1 ..`` in arrival order.

    Song and artist ids come from one catalog row matching title, artist name
    and exact duration, or are null.
    """
    return songplays_counted(events, song_lookup(songs, artists), start)[0]


def songplays_counted(events: DataFrame, lookup: DataFrame, start: int = 0,
                      arrival: Sequence[str] = EVENT_ARRIVAL) -> tuple[DataFrame, int]:
    """Fact rows of the plays in ``events`` looked up in a prepared song lookup
    (see ``song_lookup``), numbered in ``arrival`` order, and the number of plays.

    Plays are numbered before the lookup, so sampling their ranges joins nothing.
    """
    plays = filter_plays(events).select(*dict.fromkeys(
        [*arrival, "ts", "sessionId", *PLAY_TIEBREAK]))
    keyed, n = key_serial_counted(plays, [*arrival, *PLAY_TIEBREAK], "songplay_id", start)
    return lookup_first_match(keyed, lookup).select("songplay_id", F.col("ts").alias("start_time"),
                        text_to_integer("userId").alias("user_id"), "level", "song_id",
                        "artist_id", F.col("sessionId").alias("session_id"), "location",
                        F.col("userAgent").alias("user_agent")), n


def file_date(source_file: str = "source_file"):
    """The delivery date in a log file name (``…/YYYY-MM-DD-….json``)."""
    return F.to_date(F.regexp_extract(F.col(source_file), r"(\d{4}-\d{2}-\d{2})", 1))


def split_by_file_date(events: DataFrame, last_day: str) -> tuple[DataFrame, DataFrame]:
    """Events of files dated up to ``last_day`` and of later files."""
    d = file_date()
    return events.where(d <= F.lit(last_day).cast("date")), \
        events.where(d > F.lit(last_day).cast("date"))


# Queries over the input tables folder.

SPLIT_DAY = "2026-02-15"


def upsert_songs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_songs(song_records(spark, tables_dir))


def upsert_artists_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_artists(song_records(spark, tables_dir))


def upsert_users_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_users(listen_events(spark, tables_dir))


def upsert_time_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return upsert_time(listen_events(spark, tables_dir))


def upsert_songplays_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = song_records(spark, tables_dir)
    return upsert_songplays(listen_events(spark, tables_dir), upsert_songs(records),
                            upsert_artists(records))


def lookup_first_match_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = song_records(spark, tables_dir)
    plays = filter_plays(listen_events(spark, tables_dir)).select(
        "source_file", "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "song", "artist", "length")
    return lookup_first_match(plays, song_lookup(upsert_songs(records), upsert_artists(records)))


def find_song_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """find_song for the triple of the catalog's first clean record."""
    records = song_records(spark, tables_dir)
    songs, artists = upsert_songs(records), upsert_artists(records)
    first = (clean_catalog(records).orderBy(*RECORD_ARRIVAL)
             .select("title", "artist_name", "duration").first())
    if first is None:
        return songs.join(artists, "artist_id").select("song_id", "artist_id").where("false")
    return find_song(songs, artists, first["title"], first["artist_name"], first["duration"])


def insert_ignore_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users loaded first-wins from the early files, then merged with the later files."""
    early, late = split_by_file_date(listen_events(spark, tables_dir), SPLIT_DAY)
    target = insert_ignore(None, user_rows(early), ["user_id"], EVENT_ARRIVAL, USER_COLUMNS)
    return insert_ignore(target, user_rows(late), ["user_id"], EVENT_ARRIVAL, USER_COLUMNS)


def upsert_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of the early files, merged with the later files; only level updates."""
    early, late = split_by_file_date(listen_events(spark, tables_dir), SPLIT_DAY)
    return upsert_users(late, upsert_users(early))


def upsert_last_wins_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = listen_events(spark, tables_dir)
    cols = ["source_file", *EVENT_COLUMNS]
    return upsert_last_wins(None, events, ["sessionId", "itemInSession"],
                            ["source_file", "ts"], cols)


def key_serial_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays numbered in two loads: early files first, later files continue the count."""
    early, late = split_by_file_date(listen_events(spark, tables_dir), SPLIT_DAY)
    cols = ["source_file", "ts", "sessionId", "itemInSession"]
    first, n = key_serial_counted(filter_plays(early).select(*cols), EVENT_ARRIVAL)
    second = key_serial(filter_plays(late).select(*cols), EVENT_ARRIVAL, start=n)
    return first.unionByName(second).select(
        "songplay_id", "source_file", "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"))


# DuckDB statements of the same results.

UPSERT_SONGS_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_no) AS rn
  FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) WHERE rn = 1
"""

UPSERT_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file, line_no) AS rn
  FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) WHERE rn = 1
"""

_USER_PLAYS_SQL = """
  SELECT CAST(trim(userId) AS INTEGER) AS user_id, firstName, lastName, gender, level,
         source_file, ts, sessionId, itemInSession
  FROM listen_events WHERE page = 'NextSong' AND trim(userId) <> ''"""

UPSERT_USERS_SQL = f"""
WITH p AS ({_USER_PLAYS_SQL}),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id
          ORDER BY source_file, ts, sessionId, itemInSession) AS rn FROM p),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id
          ORDER BY source_file DESC, ts DESC, sessionId DESC, itemInSession DESC) AS rn FROM p)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM f JOIN l ON f.user_id = l.user_id AND f.rn = 1 AND l.rn = 1
"""

INSERT_IGNORE_SQL = f"""
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY source_file, ts, sessionId, itemInSession) AS rn
  FROM ({_USER_PLAYS_SQL})) WHERE rn = 1
"""

UPSERT_TIME_SQL = """
SELECT ts AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, CAST(isodow(t) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT ts, make_timestamp(ts * 1000) AS t
      FROM listen_events WHERE page = 'NextSong')
"""

SONG_LOOKUP_SQL = """
WITH s AS (
  SELECT song_id, title, artist_id, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_no) AS rn
    FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) WHERE rn = 1),
a AS (
  SELECT artist_id, artist_name FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file, line_no) AS rn
    FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) WHERE rn = 1),
lk AS (
  SELECT title, artist_name, duration, song_id, artist_id FROM (
    SELECT s.*, a.artist_name, row_number() OVER (PARTITION BY s.title, a.artist_name,
        s.duration ORDER BY s.song_id, s.artist_id) AS rn
    FROM s JOIN a ON s.artist_id = a.artist_id) WHERE rn = 1)
SELECT * FROM lk
"""

UPSERT_SONGPLAYS_SQL = f"""
WITH lk AS ({SONG_LOOKUP_SQL})
SELECT row_number() OVER (ORDER BY p.source_file, p.ts, p.sessionId, p.itemInSession,
           p.song NULLS FIRST, p.artist NULLS FIRST, p.length NULLS FIRST,
           p.userId NULLS FIRST, p.level NULLS FIRST, p.location NULLS FIRST,
           p.userAgent NULLS FIRST) AS songplay_id,
       p.ts AS start_time, TRY_CAST(trim(p.userId) AS INTEGER) AS user_id, p.level,
       lk.song_id, lk.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM listen_events p LEFT JOIN lk
  ON lk.title = p.song AND lk.artist_name = p.artist AND lk.duration = p.length
WHERE p.page = 'NextSong'
"""

KEY_SERIAL_SQL = """
SELECT row_number() OVER (ORDER BY source_file, ts, sessionId, itemInSession) AS songplay_id,
       source_file, ts, sessionId AS session_id, itemInSession AS item_in_session
FROM listen_events WHERE page = 'NextSong'
"""

LOOKUP_FIRST_MATCH_SQL = f"""
WITH lk AS ({SONG_LOOKUP_SQL})
SELECT p.source_file, p.ts, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.song, p.artist, p.length, lk.song_id, lk.artist_id
FROM listen_events p LEFT JOIN lk
  ON lk.title = p.song AND lk.artist_name = p.artist AND lk.duration = p.length
WHERE p.page = 'NextSong'
"""

FIND_SONG_SQL = f"""
WITH s AS ({UPSERT_SONGS_SQL}), a AS ({UPSERT_ARTISTS_SQL}),
f AS (SELECT title, artist_name, duration FROM song_records
      WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
      ORDER BY source_file, line_no LIMIT 1)
SELECT s.song_id, s.artist_id FROM s JOIN a ON s.artist_id = a.artist_id
JOIN f ON s.title = f.title AND a.name = f.artist_name AND s.duration = f.duration
"""

_LAST_WINS_VALUES = ["source_file", "artist", "auth", "firstName", "gender", "lastName",
                     "length", "level", "location", "method", "page", "registration", "song",
                     "status", "ts", "userAgent", "userId"]
UPSERT_LAST_WINS_SQL = (
    "SELECT source_file, " + ", ".join(EVENT_COLUMNS) + " FROM ("
    "SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY "
    "source_file DESC, ts DESC, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _LAST_WINS_VALUES)
    + ") AS rn FROM listen_events) WHERE rn = 1")
