"""Load a catalog and a log that both keep growing.

A play is looked up in the catalog as it stands when the play is loaded.  Plays
without a song wait in a table of their own; every later load looks them up
again among the songs that it adds, since songs stored earlier didn't match
them.  A play that is found moves to the matched plays, so no row is added or
lost, and ids once found never change.

Each load writes its own partition of every table and counts from the moment its
commit is written; one that was stopped earlier is done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.joins import lookup_first_match, song_lookup
from starmart.operators.relational import filter_plays
from starmart.plans import upsert
from starmart.session import new_run_dir
from starmart.sources.tables import listen_events, song_records
from starmart.streaming.state import BATCH, BatchLog

POSITION = [("source_file", schemas.S), ("ts", schemas.L), ("session_id", schemas.I), ("item_in_session", schemas.I)]
HEARD = [("song", schemas.S), ("artist", schemas.S), ("length", schemas.D)]
FOUND = [("song_id", schemas.S), ("artist_id", schemas.S)]
FIRST_FILES, FIRST_DAY = "song_data/N", "2026-02-15"  # where the query cuts catalog and log


class GrowingTables:
    """Songs, artists and plays under ``root``, as of the last complete load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.songs = BatchLog(spark, f"{root}/songs", schemas.LAKE_SONGS)
        self.artists = BatchLog(spark, f"{root}/artists", schemas.LAKE_ARTISTS)
        self.matched = BatchLog(spark, f"{root}/matched", schemas.struct(*POSITION, *FOUND, ("loaded", schemas.L)))
        self.waiting = BatchLog(spark, f"{root}/waiting", schemas.struct(*POSITION, *HEARD, ("loaded", schemas.L)))
        self.loads = BatchLog(spark, f"{root}/loads", schemas.struct(("state", schemas.S)))

    def next_load(self) -> int:
        last = self.loads.read().agg(F.max(BATCH)).first()[0]
        return 0 if last is None else last + 1

    def load(self, records: DataFrame, events: DataFrame) -> None:
        """Add catalog records, then plays, and complete waiting plays whose song came with the records."""
        n = self.next_load()
        self.songs.write(upsert.new_songs(records, self.songs.read(n).drop(BATCH)), n)
        self.artists.write(upsert.new_artists(records, self.artists.read(n).drop(BATCH)), n)
        songs, artists = self.songs.read(n + 1), self.artists.read(n + 1).drop(BATCH)

        plays = filter_plays(events).select(
            "source_file", "ts", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
            "song", "artist", "length", F.lit(n).cast("long").alias("loaded"))
        fresh = lookup_first_match(plays, song_lookup(songs.drop(BATCH), artists))
        added = songs.where(F.col(BATCH) == n).drop(BATCH)
        again = lookup_first_match(self.waiting.read(n).where(F.col(BATCH) == n - 1).drop(BATCH), song_lookup(added, artists))
        looked_up = fresh.unionByName(again).persist()  # both tables are written from it
        try:
            self.matched.write(looked_up.where("song_id is not null"), n)
            self.waiting.write(looked_up.where("song_id is null"), n)
        finally:
            looked_up.unpersist()
        self.loads.write(self.spark.createDataFrame([("loaded",)], "state string"), n)

    def plays(self) -> DataFrame:
        """Every play with its song, if the catalog has it, and whether that was found by a later load."""
        n = self.next_load()
        names = [name for name, _ in POSITION]
        matched = self.matched.read(n).select(*names, "song_id", "artist_id", (F.col(BATCH) > F.col("loaded")).alias("filled_later"))
        none = F.lit(None).cast("string")
        waiting = self.waiting.read(n).where(F.col(BATCH) == n - 1).select(
            *names, none.alias("song_id"), none.alias("artist_id"), F.lit(False).alias("filled_later"))
        return matched.unionByName(waiting)


def load_growing_catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two loads: the first catalog and log files, then the rest of both."""
    tables = GrowingTables(spark, new_run_dir(spark, "growing"))
    records = song_records(spark, tables_dir)
    early, late = upsert.split_by_file_date(listen_events(spark, tables_dir), FIRST_DAY)
    tables.load(records.where(F.col("source_file") < FIRST_FILES), early)
    tables.load(records.where(F.col("source_file") >= FIRST_FILES), late)
    return tables.plays()


# DuckDB statement of the same result.

LOAD_GROWING_CATALOG_SQL = f"""
WITH lk AS ({upsert.SONG_LOOKUP_SQL}),
known AS (
  SELECT s.title, a.artist_name, s.duration
  FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_no) AS rn
        FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND source_file < '{FIRST_FILES}') s
  JOIN (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file, line_no) AS rn
        FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND source_file < '{FIRST_FILES}') a
    ON s.artist_id = a.artist_id AND s.rn = 1 AND a.rn = 1)
SELECT p.source_file, p.ts, p.sessionId AS session_id, p.itemInSession AS item_in_session, lk.song_id, lk.artist_id,
       lk.song_id IS NOT NULL AND regexp_extract(p.source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) <= '{FIRST_DAY}'
         AND NOT EXISTS (SELECT 1 FROM known k WHERE k.title = p.song AND k.artist_name = p.artist
                         AND k.duration = p.length) AS filled_later
FROM listen_events p LEFT JOIN lk ON lk.title = p.song AND lk.artist_name = p.artist AND lk.duration = p.length
WHERE p.page = 'NextSong'
"""
