"""Star schema of the warehouse build (staging tables, then distinct tuples).

Rules of this build: dimensions are distinct tuples of their source columns
(an artist whose files disagree gets several rows); plays match catalog
records by title and artist name, unmatched plays are dropped, and the fact
tuples are made distinct at second precision before serial keys are given;
the time table covers every event second, all pages, with Sunday as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.casts import text_to_integer
from starmart.functions.time import calendar_parts, epoch_ms_to_second, weekday
from starmart.operators.joins import join_title_artist
from starmart.operators.keys import key_serial_counted
from starmart.operators.relational import filter_not_null, filter_plays
from starmart.session import use_utc
from starmart.sources.tables import listen_events, song_records

FACT_TUPLE = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
              "location", "user_agent"]


def warehouse_songs(records: DataFrame) -> DataFrame:
    """Distinct song tuples of records with a song id."""
    return (filter_not_null(records, "song_id")
            .select("song_id", "title", "artist_id", "year", "duration").distinct())


def warehouse_artists(records: DataFrame) -> DataFrame:
    """Distinct artist tuples of records with an artist id."""
    return (filter_not_null(records, "artist_id")
            .select("artist_id", F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude")).distinct())


def warehouse_users(events: DataFrame) -> DataFrame:
    """Distinct listener tuples of plays; a blank user id gives null and is dropped."""
    return (filter_plays(events)
            .select(text_to_integer("userId").alias("user_id"),
                    F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .where(F.col("user_id").isNotNull()).distinct())


def second_rows(start_times: DataFrame, convention: str = "sun0") -> DataFrame:
    """Calendar parts of distinct timestamps (column ``start_time``)."""
    parts = calendar_parts("start_time")
    return start_times.select("start_time", parts["hour"], parts["day"], parts["week"],
                              parts["month"], parts["year"],
                              weekday("start_time", convention).alias("weekday"))


def warehouse_time(events: DataFrame) -> DataFrame:
    """Every distinct event second, all pages; Sunday is 0."""
    seconds = events.select(epoch_ms_to_second("ts").alias("start_time")).distinct()
    return second_rows(seconds, "sun0")


def warehouse_fact_tuples(events: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct fact tuples of plays matched to records by title and artist name."""
    plays = filter_plays(events).select("song", "artist", "ts", "userId", "level",
                                        "sessionId", "location", "userAgent")
    matched = join_title_artist(plays, records, keep=("song_id", "artist_id"))
    return matched.select(
        epoch_ms_to_second("ts").alias("start_time"),
        text_to_integer("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent")).distinct()


def warehouse_songplays(events: DataFrame, records: DataFrame, start: int = 0) -> DataFrame:
    """Matched, distinct fact tuples numbered ``start + 1 .. start + N``."""
    return warehouse_songplays_counted(events, records, start)[0]


def warehouse_songplays_counted(events: DataFrame, records: DataFrame, start: int = 0
                                ) -> tuple[DataFrame, int]:
    """``warehouse_songplays`` and N, the number of fact rows numbered.

    Any numbering will do, so the distinct tuples are numbered as they lie.
    """
    tuples = warehouse_fact_tuples(events, records)
    keyed, n = key_serial_counted(tuples, [], "songplay_id", start)
    return keyed.select("songplay_id", *FACT_TUPLE), n


# Queries over the input tables folder.

def warehouse_songs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_songs(song_records(spark, tables_dir))


def warehouse_artists_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_artists(song_records(spark, tables_dir))


def warehouse_users_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_users(listen_events(spark, tables_dir))


def warehouse_time_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return warehouse_time(listen_events(spark, tables_dir))


def warehouse_songplays_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return warehouse_songplays(listen_events(spark, tables_dir), song_records(spark, tables_dir))


def join_title_artist_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays = filter_plays(listen_events(spark, tables_dir)).select(
        "source_file", "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), F.col("userId").alias("user_id"),
        "song", "artist", "length")
    return join_title_artist(plays, song_records(spark, tables_dir))


# DuckDB statements of the same results.

WAREHOUSE_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_records WHERE song_id IS NOT NULL
"""

WAREHOUSE_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL
"""

WAREHOUSE_USERS_SQL = """
SELECT DISTINCT TRY_CAST(trim(userId) AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong' AND TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL
"""

WAREHOUSE_TIME_SQL = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM listen_events)
"""

WAREHOUSE_FACT_TUPLES_SQL = """
SELECT DISTINCT make_timestamp((p.ts // 1000) * 1000000) AS start_time,
       TRY_CAST(trim(p.userId) AS INTEGER) AS user_id, p.level, r.song_id, r.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM listen_events p JOIN song_records r ON r.title = p.song AND r.artist_name = p.artist
WHERE p.page = 'NextSong'
"""

JOIN_TITLE_ARTIST_SQL = """
SELECT p.source_file, p.ts, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.userId AS user_id, p.song, p.artist, p.length, r.song_id, r.artist_id, r.duration
FROM listen_events p JOIN song_records r ON r.title = p.song AND r.artist_name = p.artist
WHERE p.page = 'NextSong'
"""
