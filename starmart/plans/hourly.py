"""Star schema of the scheduled (hourly) run.

Rules of this build: every play is kept (left join on title, artist name and
whole-second duration; repeated catalog records fan out), the fact key is an
MD5 of session id and start second, catalog numbers are stored truncated to
whole units, dimensions are distinct tuples without a null filter, and the
time table has one row per stored fact row with month and weekday as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.casts import cast_on_insert, cast_whole_decimal, text_to_integer
from starmart.functions.keys import key_md5
from starmart.functions.time import calendar_parts, epoch_ms_to_second, weekday
from starmart.operators.joins import join_left_three_keys
from starmart.operators.relational import filter_not_null, filter_plays
from starmart.session import use_utc
from starmart.sources.tables import listen_events, song_records


def clean_catalog(records: DataFrame) -> DataFrame:
    """Catalog records that carry both a song id and an artist id."""
    return filter_not_null(records, "song_id", "artist_id")


def required(value: Column, message: str) -> Column:
    """The value, or a run-time error when it is null (a NOT NULL target column)."""
    return F.when(value.isNull(), F.raise_error(F.lit(message))).otherwise(value)


def hourly_songplays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Every play left-joined to the clean catalog on title, artist and whole-second
    duration, keyed by the MD5 of session id and start second."""
    plays = filter_plays(events).select(
        "song", "artist", "length", "sessionId", "userId", "level", "location", "userAgent",
        epoch_ms_to_second("ts").alias("start_time"))
    joined = join_left_three_keys(plays, clean_catalog(records))
    return joined.select(
        key_md5("sessionId", "start_time").alias("songplay_id"),
        "start_time",
        text_to_integer("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"))


def hourly_users(events: DataFrame, enforce_not_null: bool = True) -> DataFrame:
    """Distinct listener tuples of plays; a null user id fails the load."""
    uid = text_to_integer("userId")
    if enforce_not_null:
        uid = required(uid, "users.user_id is NOT NULL: a play has a blank userId")
    return (filter_plays(events)
            .select(uid.alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


def hourly_songs(records: DataFrame) -> DataFrame:
    """Distinct clean-catalog song tuples, duration truncated to whole seconds."""
    return (clean_catalog(records)
            .select("song_id", "title", "artist_id", "year",
                    cast_whole_decimal("duration").alias("duration"))
            .distinct())


def hourly_artists(records: DataFrame) -> DataFrame:
    """Distinct clean-catalog artist tuples, coordinates truncated to whole degrees."""
    return (clean_catalog(records)
            .select("artist_id", F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    cast_whole_decimal("artist_latitude").alias("latitude"),
                    cast_whole_decimal("artist_longitude").alias("longitude"))
            .distinct())


def hourly_time(songplays: DataFrame) -> DataFrame:
    """One time row per stored fact row (repeats kept); month and weekday as text."""
    parts = calendar_parts("start_time")
    computed = songplays.select(
        "start_time", parts["hour"], parts["day"], parts["week"], parts["month"],
        parts["year"], weekday("start_time", "sun0"))
    return cast_on_insert(computed, schemas.HOURLY_TIME)


def listens(events: DataFrame) -> DataFrame:
    """Every play of the log once, in the fact table's columns that need no catalog."""
    return filter_plays(events).select(
        epoch_ms_to_second("ts").alias("start_time"), text_to_integer("userId").alias("user_id"),
        "level")


def matched_listens(events: DataFrame, records: DataFrame) -> DataFrame:
    """Every play once, with the song and artist of at most one catalog record.

    The fact table repeats a play for every matching record, and records are
    delivered more than once.  Of the records that would match the same plays,
    the one with the smallest song and artist id is taken.
    """
    key = ["title", "artist_name", cast_whole_decimal("duration").alias("duration")]
    single = (clean_catalog(records).groupBy(*key)
              .agg(F.min(F.struct("song_id", "artist_id")).alias("r"))
              .select("title", "artist_name", "duration", "r.*"))
    return hourly_songplays(events, single)


def plays_by_month_and_level(songplays: DataFrame) -> DataFrame:
    """Plays per calendar month and subscription level, with listeners and the share of
    plays matched to the catalog: how much is listened to, by free and paying users."""
    return (songplays
            .groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"),
                     "level")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("user_id").alias("listeners"),
                 F.count("song_id").alias("matched_plays")))


def plays_by_hour_and_weekday(songplays: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC hour of day and ISO weekday (1 = Monday):
    when the service is listened to.  At most 168 groups, each reduced in every task
    before the shuffle."""
    return (songplays
            .groupBy(F.hour("start_time").alias("hour"),
                     (F.weekday("start_time") + 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("user_id").alias("listeners")))


def level_changes_by_month(songplays: DataFrame) -> DataFrame:
    """Per calendar month: listeners, and how many changed subscription level within the
    month, upgrades (first play 'free', last play 'paid') and downgrades (the reverse).

    Plays without a user id or level are left out.  Plays in the same second are
    ordered by level text, so the first and last level are repeatable.  Each
    listener-month is reduced with ``min_by``/``max_by``, partial aggregates, so a
    listener with a large share of the log is reduced inside every task.
    """
    order = F.struct("start_time", "level")
    per_listener = (songplays
                    .where(F.col("user_id").isNotNull() & F.col("level").isNotNull())
                    .groupBy(F.year("start_time").alias("year"),
                             F.month("start_time").alias("month"), "user_id")
                    .agg(F.min_by("level", order).alias("first_level"),
                         F.max_by("level", order).alias("last_level")))
    first, last = F.col("first_level"), F.col("last_level")
    return (per_listener.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("listeners"),
                 F.count(F.when((first == "free") & (last == "paid"), 1)).alias("upgrades"),
                 F.count(F.when((first == "paid") & (last == "free"), 1)).alias("downgrades")))


def top_artists_by_month(songplays: DataFrame, artists: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most played artists of every calendar month, with distinct listeners.

    Only plays matched to the catalog count; ties in plays go to the smaller artist
    id.  The name is the smallest one the artists table holds for the id.  Because
    only ranks up to ``top`` are kept, Spark limits each month's candidates inside
    every task before the shuffle that ranks them, so the ranking task of a month
    sees at most ``top`` artists per upstream task however many were played.
    """
    counts = (songplays.where(F.col("artist_id").isNotNull())
              .groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"),
                       "artist_id")
              .agg(F.count(F.lit(1)).alias("plays"),
                   F.count_distinct("user_id").alias("listeners")))
    order = Window.partitionBy("year", "month").orderBy(F.desc("plays"), F.asc("artist_id"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = artists.groupBy("artist_id").agg(F.min("name").alias("name"))
    return (ranked.join(names, "artist_id", "left")
            .select("year", "month", "rank", "artist_id", "name", "plays", "listeners"))


# Queries over the input tables folder.

def hourly_songplays_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return hourly_songplays(listen_events(spark, tables_dir), song_records(spark, tables_dir))


def hourly_users_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return hourly_users(listen_events(spark, tables_dir))


def hourly_songs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_songs(song_records(spark, tables_dir))


def hourly_artists_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_artists(song_records(spark, tables_dir))


def hourly_time_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return hourly_time(hourly_songplays_query(spark, tables_dir))


def plays_by_month_and_level_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return plays_by_month_and_level(matched_listens(listen_events(spark, tables_dir),
                                                    song_records(spark, tables_dir)))


def plays_by_hour_and_weekday_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return plays_by_hour_and_weekday(listens(listen_events(spark, tables_dir)))


def level_changes_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return level_changes_by_month(listens(listen_events(spark, tables_dir)))


def top_artists_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    records = song_records(spark, tables_dir)
    return top_artists_by_month(matched_listens(listen_events(spark, tables_dir), records),
                                hourly_artists(records))


# DuckDB statements of the same results, over the input tables as views.

CLEAN_CATALOG_SQL = """
    SELECT * FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL"""

HOURLY_SONGPLAYS_SQL = f"""
WITH plays AS (
    SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time
    FROM listen_events WHERE page = 'NextSong'),
cat AS ({CLEAN_CATALOG_SQL})
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S'))
           AS songplay_id,
       p.start_time, TRY_CAST(trim(p.userId) AS INTEGER) AS user_id, p.level,
       c.song_id, c.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM plays p LEFT JOIN cat c
  ON c.title = p.song AND c.artist_name = p.artist
 AND CAST(trunc(c.duration) AS BIGINT) = CAST(trunc(p.length) AS BIGINT)
"""

HOURLY_USERS_SQL = """
SELECT DISTINCT TRY_CAST(trim(userId) AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
"""

HOURLY_SONGS_SQL = f"""
SELECT DISTINCT song_id, title, artist_id, year,
       CAST(trunc(duration) AS DECIMAL(18,0)) AS duration
FROM ({CLEAN_CATALOG_SQL})
"""

HOURLY_ARTISTS_SQL = f"""
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM ({CLEAN_CATALOG_SQL})
"""

HOURLY_TIME_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS VARCHAR) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM ({HOURLY_SONGPLAYS_SQL})
"""

LISTENS_SQL = f"""
WITH single AS (
    SELECT title, artist_name, CAST(trunc(duration) AS BIGINT) AS seconds,
           min({{'song_id': song_id, 'artist_id': artist_id}}) AS r
    FROM ({CLEAN_CATALOG_SQL}) GROUP BY ALL)
SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time,
       TRY_CAST(trim(p.userId) AS INTEGER) AS user_id, p.level, r.song_id, r.artist_id
FROM listen_events p LEFT JOIN single s
  ON s.title = p.song AND s.artist_name = p.artist AND s.seconds = CAST(trunc(p.length) AS BIGINT)
WHERE p.page = 'NextSong'
"""

PLAYS_BY_MONTH_AND_LEVEL_SQL = f"""
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(song_id) AS matched_plays
FROM ({LISTENS_SQL})
GROUP BY 1, 2, 3
"""

TOP_ARTISTS_BY_MONTH_SQL = f"""
WITH counts AS (
    SELECT CAST(year(start_time) AS INTEGER) AS year,
           CAST(month(start_time) AS INTEGER) AS month, artist_id,
           count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM ({LISTENS_SQL})
    WHERE artist_id IS NOT NULL
    GROUP BY 1, 2, 3),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                                      ORDER BY plays DESC, artist_id) AS INTEGER) AS rank
    FROM counts),
names AS (
    SELECT artist_id, min(artist_name) AS name FROM ({CLEAN_CATALOG_SQL}) GROUP BY artist_id)
SELECT year, month, rank, artist_id, name, plays, listeners
FROM ranked LEFT JOIN names USING (artist_id)
WHERE rank <= 10
"""

PLAYS_BY_HOUR_AND_WEEKDAY_SQL = f"""
SELECT CAST(hour(start_time) AS INTEGER) AS hour, CAST(isodow(start_time) AS INTEGER) AS weekday,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM ({LISTENS_SQL})
GROUP BY 1, 2
"""

LEVEL_CHANGES_BY_MONTH_SQL = f"""
WITH plays AS (
    SELECT CAST(year(start_time) AS INTEGER) AS year,
           CAST(month(start_time) AS INTEGER) AS month, user_id, level, start_time
    FROM ({LISTENS_SQL})
    WHERE user_id IS NOT NULL AND level IS NOT NULL),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY year, month, user_id
                                 ORDER BY start_time, level) AS from_first,
              row_number() OVER (PARTITION BY year, month, user_id
                                 ORDER BY start_time DESC, level DESC) AS from_last
    FROM plays),
per_listener AS (
    SELECT year, month, user_id,
           max(CASE WHEN from_first = 1 THEN level END) AS first_level,
           max(CASE WHEN from_last = 1 THEN level END) AS last_level
    FROM ordered GROUP BY 1, 2, 3)
SELECT year, month, count(*) AS listeners,
       count(*) FILTER (WHERE first_level = 'free' AND last_level = 'paid') AS upgrades,
       count(*) FILTER (WHERE first_level = 'paid' AND last_level = 'free') AS downgrades
FROM per_listener
GROUP BY 1, 2
"""
