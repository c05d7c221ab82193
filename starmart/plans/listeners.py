"""Reports on listeners: whether they come back, what they pay for, and what they hear together.

* weekly_retention: of the listeners who first played in a week, how many play
  again in each later week.
* users_history: the subscription level of every listener over time.
* level_at_play: the level logged with each play of another log, and the one its listener had.
* songs_played_together: for each song, the songs most often heard in the same
  sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.casts import text_to_integer
from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.as_of import join_as_of
from starmart.operators.keys import key_serial
from starmart.operators.relational import filter_plays
from starmart.plans.upsert import SPLIT_DAY, split_by_file_date
from starmart.session import new_run_dir, use_utc
from starmart.sinks.tables import TableStore
from starmart.sources.json_files import read_paths, stage_json_paths
from starmart.sources.tables import event_json_paths, listen_events, log_lines

LEVELS = schemas.struct(("user_id", schemas.I), ("ts", schemas.L), ("level", schemas.S))


def listener_plays(events: DataFrame) -> DataFrame:
    """Plays by a listener with a number: ``user_id``, ``ts`` and ``level``."""
    return (filter_plays(events).select(text_to_integer("userId").alias("user_id"), "ts", "level")
            .where("user_id is not null"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Listeners by the Monday of their first play, and how many are active in each later week.

    Plays are reduced to one row per listener and week before anything else,
    so repeated rows and very active listeners cost nothing further.
    """
    week = F.date_trunc("week", epoch_ms_to_timestamp("ts")).cast("date")
    weeks = listener_plays(events).select("user_id", week.alias("week")).distinct()
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = (weeks.join(first, "user_id")
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active")))
    last = weeks.agg(F.max("week")).first()[0]
    cohorts = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("listeners"))
    grid = cohorts.select("cohort_week", "listeners", F.explode(F.sequence(
        F.lit(0), (F.datediff(F.lit(last), "cohort_week") / 7).cast("int"))).alias("weeks_later"))
    return grid.join(active, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "listeners", F.coalesce("active", F.lit(0)).alias("active"))


def levels_played(events: DataFrame) -> DataFrame:
    """One row per listener and instant with a play; of several levels the last by alphabet."""
    return listener_plays(events).groupBy("user_id", "ts").agg(F.max("level").alias("level"))


def users_history(levels: DataFrame) -> DataFrame:
    """Periods of unchanged level per listener, from ``levels_played`` rows of any deliveries.

    Only changes matter: they are first found within each day, so that the
    window over a whole listener, however active, sees a few rows per day.
    """
    once = levels.groupBy("user_id", "ts").agg(F.max("level").alias("level"))
    day = F.floor(F.col("ts") / 86_400_000)
    changes = once.withColumn("day", day)
    for keys in (["user_id", "day"], ["user_id"]):
        before = F.lag("level").over(Window.partitionBy(*keys).orderBy("ts"))
        changes = changes.withColumn("before", before).where("before is null or before <> level")
    start = epoch_ms_to_timestamp("ts")
    return changes.select("user_id", "level", start.alias("valid_from"), F.lead(start).over(
        Window.partitionBy("user_id").orderBy("ts")).alias("valid_to"))


def merge_levels(store: TableStore, events: DataFrame) -> DataFrame:
    """Add a delivery of the log to the stored levels and return the history they give.

    What is stored are the instants, not the periods: a late file can then split,
    lengthen or join periods, and files may come in any order.
    """
    store.create("levels_played", LEVELS)
    store.append("levels_played", levels_played(events))
    return users_history(store.read("levels_played"))


def level_at_play(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Plays of staged events with the level logged and the one that ``users_history`` knows for that time.

    A listener's plays are compared day by day, so that the busiest one is spread over tasks.
    """
    changes = history.select(F.col("user_id").alias("userid"), F.unix_millis("valid_from").alias("ts"),
                             F.col("level").alias("known_level"))
    named = filter_plays(plays).where("ts is not null and userid is not null")
    return join_as_of(named, changes, "userid", "ts", "known_level", span=86_400_000).select(
        "source_file", "line_no", F.col("userid").alias("user_id"), epoch_ms_to_timestamp("ts").alias("played_at"),
        F.col("level").alias("logged_level"), "known_level")


def songs_played_together(events: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` songs sharing most sessions with each song; ties by artist, then song.

    Pairs are formed within a session from its distinct songs, once per pair, and
    counted before they are ranked from both sides.  There are far more pairs than
    songs, so a song goes by its number in the order of artist and title until the end.
    """
    heard = (filter_plays(events).where("artist is not null and song is not null")
             .select("sessionId", "artist", "song").distinct())
    songs = key_serial(heard.select("artist", "song").distinct(), ["artist", "song"], "id")
    numbered = heard.join(songs, ["artist", "song"]).select("sessionId", "id")
    a, b = numbered.withColumnRenamed("id", "a"), numbered.withColumnRenamed("id", "b")
    pairs = a.join(b, "sessionId").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")),
                                          F.struct(F.col("b").alias("x"), F.col("a").alias("y")))).alias("p"),
                        "sessions").select("p.*", "sessions")
    order = Window.partitionBy("x").orderBy(F.desc("sessions"), "y")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    others = songs.select(F.col("id").alias("y"), F.col("artist").alias("other_artist"), F.col("song").alias("other_song"))
    return best.join(songs.withColumnRenamed("id", "x"), "x").join(others, "y").select(
        "artist", "song", "rank", "other_artist", "other_song", "sessions")


# Queries over the input tables folder.

def weekly_retention_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return weekly_retention(listen_events(spark, tables_dir))


def users_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after two deliveries of the log, the later files first."""
    use_utc(spark)
    store = TableStore(spark, new_run_dir(spark, "history"))
    early, late = split_by_file_date(listen_events(spark, tables_dir), SPLIT_DAY)
    merge_levels(store, late)
    return merge_levels(store, early)


def level_at_play_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of the raw JSON log against the history that the other log gives."""
    use_utc(spark)
    staged = stage_json_paths(log_lines(spark, tables_dir), read_paths(event_json_paths(spark, tables_dir)),
                              schemas.STAGING_EVENTS, keep=("source_file", "line_no"))[0]
    return level_at_play(staged, users_history(levels_played(listen_events(spark, tables_dir))))


def songs_played_together_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return songs_played_together(listen_events(spark, tables_dir))


# DuckDB statements of the same results.

_LISTENER_PLAYS_SQL = """
SELECT CAST(trim(userId) AS INTEGER) AS user_id, ts, level
FROM listen_events WHERE page = 'NextSong' AND trim(userId) <> ''"""

WEEKLY_RETENTION_SQL = f"""
WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
    FROM ({_LISTENER_PLAYS_SQL})),
first AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
cohorts AS (SELECT cohort_week, count(*) AS listeners FROM first GROUP BY 1),
grid AS (
    SELECT cohort_week, listeners, CAST(unnest(range(
        (SELECT date_diff('day', cohort_week, max(week)) // 7 + 1 FROM weeks))) AS INTEGER) AS weeks_later
    FROM cohorts)
SELECT g.cohort_week, g.weeks_later, g.listeners, count(w.user_id) AS active
FROM grid g LEFT JOIN (weeks w JOIN first f USING (user_id))
  ON f.cohort_week = g.cohort_week AND date_diff('day', f.cohort_week, w.week) = 7 * g.weeks_later
GROUP BY ALL
"""

USERS_HISTORY_SQL = f"""
WITH once AS (SELECT user_id, ts, max(level) AS level FROM ({_LISTENER_PLAYS_SQL}) GROUP BY 1, 2),
changes AS (
    SELECT * FROM once
    QUALIFY lag(level) OVER (PARTITION BY user_id ORDER BY ts) IS DISTINCT FROM level)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY ts) * 1000) AS valid_to
FROM changes
"""

SONGS_PLAYED_TOGETHER_SQL = """
WITH heard AS (
    SELECT DISTINCT sessionId, artist, song FROM listen_events
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL)
SELECT a.artist, a.song, CAST(row_number() OVER (
           PARTITION BY a.artist, a.song
           ORDER BY count(*) DESC, b.artist, b.song) AS INTEGER) AS rank,
       b.artist AS other_artist, b.song AS other_song, count(*) AS sessions
FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.artist, a.song) <> (b.artist, b.song)
GROUP BY a.artist, a.song, b.artist, b.song
QUALIFY rank <= 10
"""
