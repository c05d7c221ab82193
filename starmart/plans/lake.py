"""Star schema of the lake build: five Parquet datasets, replaced on every run.

Rules of this build: dimensions are distinct tuples; plays match songs by
title alone (other artists' songs with that title also match, so common
titles fan out); fact keys are unique 64-bit ids with gaps; times keep their
milliseconds and Sunday is 1; songs are partitioned by year and artist, time
and songplays by the play's year and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.joins import join_title
from starmart.operators.keys import key_unique
from starmart.operators.relational import filter_not_null, filter_plays
from starmart.plans.upsert import split_by_file_date
from starmart.plans.warehouse import second_rows, warehouse_artists
from starmart.session import new_run_dir, use_utc
from starmart.sinks.datasets import DatasetRoot
from starmart.sinks.files import read_parquet, write_parquet_overwrite, write_parquet_partitioned
from starmart.sources.tables import listen_events, song_records

SONGS_PARTITIONS = ("year", "artist_id")
TIME_PARTITIONS = ("year", "month")


def lake_songs(records: DataFrame) -> DataFrame:
    """Distinct song tuples of records with a song id."""
    return (filter_not_null(records, "song_id")
            .select("song_id", "title", "artist_id", "year", "duration").distinct())


def lake_artists(records: DataFrame) -> DataFrame:
    """Distinct artist tuples of records with an artist id."""
    return warehouse_artists(records)


def lake_users(events: DataFrame) -> DataFrame:
    """Distinct listener tuples of plays; the user id stays text and is not filtered."""
    return (filter_plays(events)
            .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level").distinct())


def lake_time(events: DataFrame) -> DataFrame:
    """Distinct play instants at millisecond precision; Sunday is 1."""
    instants = filter_plays(events).select(
        epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    return second_rows(instants, "sun1")


def lake_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays paired with every song of the same title, unique ids, play year and month."""
    plays = filter_plays(events).select(
        "song", epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"))
    matched = join_title(plays, songs, keep=("song_id", "artist_id"))
    keyed = key_unique(matched, "songplay_id")
    return keyed.select("songplay_id", "start_time", "user_id", "level", "song_id",
                        "artist_id", "session_id", "location", "user_agent",
                        F.year("start_time").alias("year"), F.month("start_time").alias("month"))


class LakeWriter:
    """Writes and reads back the lake datasets under one output root.

    A rerun replaces each dataset in place (see ``DatasetRoot``).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.datasets = DatasetRoot(spark, self.root)

    def songs(self, records: DataFrame) -> DataFrame:
        self.datasets.write("songs", lake_songs(records), SONGS_PARTITIONS, ["song_id"])
        return self.datasets.read("songs", schemas.LAKE_SONGS, SONGS_PARTITIONS)

    def artists(self, records: DataFrame) -> DataFrame:
        self.datasets.write("artists", lake_artists(records))
        return self.datasets.read("artists", schemas.LAKE_ARTISTS)

    def users(self, events: DataFrame) -> DataFrame:
        self.datasets.write("users", lake_users(events))
        return self.datasets.read("users", schemas.LAKE_USERS)

    def time(self, events: DataFrame) -> DataFrame:
        self.datasets.write("time", lake_time(events), TIME_PARTITIONS)
        return self.datasets.read("time", schemas.LAKE_TIME)

    def songplays(self, events: DataFrame, songs_dataset: DataFrame) -> DataFrame:
        self.datasets.write("songplays", lake_songplays(events, songs_dataset), TIME_PARTITIONS, fanned_out=True)
        return self.datasets.read("songplays", schemas.LAKE_SONGPLAYS)

    def rebuild_month(self, events: DataFrame, songs: DataFrame, year: int, month: int) -> DataFrame:
        """Replace one month of songplays by what ``events`` and ``songs`` give for it now.

        Other months keep their files.  New ids start above every stored one, so
        ids stay distinct.  Only events of that month are read from the log, by
        their time, whatever file they came in.
        """
        first = F.unix_millis(F.make_timestamp(*map(F.lit, (year, month, 1, 0, 0, 0))))
        end = F.unix_millis(F.make_timestamp(*map(F.lit, (year + month // 12, month % 12 + 1, 1, 0, 0, 0))))
        stored = self.datasets.read("songplays", schemas.LAKE_SONGPLAYS).agg(F.max("songplay_id")).first()[0]
        rows = lake_songplays(events.where((F.col("ts") >= first) & (F.col("ts") < end)), songs)
        above = rows.withColumn("songplay_id", F.col("songplay_id") + F.lit((-1 if stored is None else stored) + 1))
        self.datasets.replace_partition("songplays", {"year": year, "month": month}, above)
        return self.datasets.read("songplays", schemas.LAKE_SONGPLAYS)


def _writer(spark: SparkSession) -> LakeWriter:
    use_utc(spark)
    return LakeWriter(spark, new_run_dir(spark, "lake"))


# Queries over the input tables folder; each writes under a fresh output root.

def lake_songs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _writer(spark).songs(song_records(spark, tables_dir)).select(
        *schemas.LAKE_SONGS.fieldNames())


def lake_artists_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _writer(spark).artists(song_records(spark, tables_dir))


def lake_users_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _writer(spark).users(listen_events(spark, tables_dir))


def lake_time_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _writer(spark).time(listen_events(spark, tables_dir))


def lake_songplays_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _writer(spark)
    songs = w.songs(song_records(spark, tables_dir)).persist()  # counted, then joined
    try:
        return w.songplays(listen_events(spark, tables_dir), songs)
    finally:
        songs.unpersist()


def rebuild_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songplays of the files up to the end of February, that month rebuilt once all files are there."""
    w = _writer(spark)
    songs, events = lake_songs(song_records(spark, tables_dir)), listen_events(spark, tables_dir)
    w.songplays(split_by_file_date(events, "2026-02-28")[0], songs)
    return w.rebuild_month(events, songs, 2026, 2)


def join_title_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays = filter_plays(listen_events(spark, tables_dir)).select(
        "source_file", "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "song", "artist", "length")
    return join_title(plays, lake_songs(song_records(spark, tables_dir)))


def key_unique_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays = filter_plays(listen_events(spark, tables_dir)).select(
        "source_file", "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"))
    return key_unique(plays, "songplay_id").select("songplay_id", "source_file", "ts",
                                                   "session_id", "item_in_session")


def write_parquet_overwrite_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The artists rows written twice to one folder; the folder holds one copy."""
    path = new_run_dir(spark, "artists")
    rows = lake_artists(song_records(spark, tables_dir))
    write_parquet_overwrite(rows, path)
    write_parquet_overwrite(rows, path)
    return read_parquet(spark, path, schemas.LAKE_ARTISTS)


def write_parquet_partitioned_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The songs rows written partitioned by year and artist id, twice; read back."""
    path = new_run_dir(spark, "songs")
    rows = lake_songs(song_records(spark, tables_dir))
    write_parquet_partitioned(rows, path, SONGS_PARTITIONS, ["song_id"])
    write_parquet_partitioned(rows, path, SONGS_PARTITIONS, ["song_id"])
    return read_parquet(spark, path, schemas.LAKE_SONGS, SONGS_PARTITIONS)


def scan_parquet_partitioned_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read back the partitioned songs dataset with its declared schema."""
    path = new_run_dir(spark, "songs")
    write_parquet_partitioned(lake_songs(song_records(spark, tables_dir)), path,
                              SONGS_PARTITIONS, ["song_id"])
    return read_parquet(spark, path, schemas.LAKE_SONGS, SONGS_PARTITIONS)


# DuckDB statements of the same results.

LAKE_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_records WHERE song_id IS NOT NULL
"""

LAKE_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name,
       gender, level
FROM listen_events WHERE page = 'NextSong'
"""

LAKE_TIME_SQL = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time
      FROM listen_events WHERE page = 'NextSong')
"""

JOIN_TITLE_SQL = f"""
SELECT p.source_file, p.ts, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       p.song, p.artist, p.length, s.song_id, s.artist_id, s.duration
FROM listen_events p JOIN ({LAKE_SONGS_SQL}) s ON s.title = p.song
WHERE p.page = 'NextSong'
"""

LAKE_SONGPLAYS_NO_ID_SQL = f"""
SELECT make_timestamp(p.ts * 1000) AS start_time, p.userId AS user_id, p.level,
       s.song_id, s.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent,
       CAST(year(make_timestamp(p.ts * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(p.ts * 1000)) AS INTEGER) AS month
FROM listen_events p JOIN ({LAKE_SONGS_SQL}) s ON s.title = p.song
WHERE p.page = 'NextSong'
"""
