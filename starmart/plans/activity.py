"""Activity reports over the log: listening sessions and key skew.

* listen_sessions: one row per session of the activity log with its events,
  plays, distinct songs, first and last event time and seconds played.
* skew_report: the keys holding the largest shares of the log per dimension
  (listener, title, file), to size partitions and spot keys that need
  splitting before a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.relational import PLAY_PAGE
from starmart.sources.tables import listen_events

SKEW_DIMENSIONS = {"listener": "userId", "title": "song", "file": "source_file"}


def listen_sessions(events: DataFrame) -> DataFrame:
    """Per session: events, plays, distinct songs played, first and last event, seconds
    played (summed exactly as decimals of five places, the precision lengths are
    delivered in).  One partial aggregate per session; no row of a session is
    gathered."""
    play = F.col("page") == F.lit(PLAY_PAGE)
    return (events.groupBy(F.col("sessionId").alias("session_id"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(play).alias("plays"),
                 F.count_distinct(F.when(play, F.col("song"))).alias("songs"),
                 epoch_ms_to_timestamp(F.min("ts")).alias("first_event"),
                 epoch_ms_to_timestamp(F.max("ts")).alias("last_event"),
                 F.sum(F.when(play, F.col("length").cast("decimal(18,5)")))
                 .alias("seconds_played")))


def skew_report(events: DataFrame, top: int = 10,
                dimensions: dict[str, str] | None = None) -> DataFrame:
    """The ``top`` keys by row count for each dimension, with their share of all rows.

    Counts are partial aggregates; the top-k is a bounded sort of the counted
    keys (ties broken by key text), and the total is one more count (a single
    number brought to the driver).
    """
    dims = dimensions or SKEW_DIMENSIONS
    total = events.count()
    parts = []
    for name, column in dims.items():
        counted = (events.groupBy(F.col(column).cast("string").alias("key"))
                   .agg(F.count(F.lit(1)).alias("row_count"))
                   .orderBy(F.desc("row_count"), F.asc_nulls_first("key")).limit(top))
        parts.append(counted.select(F.lit(name).alias("dimension"), "key", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", "key", "row_count",
                      (F.col("row_count") / F.lit(max(total, 1))).alias("share"))


def listen_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listen_sessions(listen_events(spark, tables_dir))


def skew_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skew_report(listen_events(spark, tables_dir))


def _skew_sql(dims: dict[str, str], top: int) -> str:
    parts = [f"""(SELECT '{name}' AS dimension, CAST({col} AS VARCHAR) AS key,
           count(*) AS row_count FROM listen_events GROUP BY 2
           ORDER BY row_count DESC, key ASC NULLS FIRST LIMIT {top})"""
             for name, col in dims.items()]
    return (f"SELECT dimension, key, row_count, row_count / (SELECT count(*) FROM "
            f"listen_events) AS share FROM ({' UNION ALL '.join(parts)})")


LISTEN_SESSIONS_SQL = """
SELECT sessionId AS session_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS songs,
       make_timestamp(min(ts) * 1000) AS first_event,
       make_timestamp(max(ts) * 1000) AS last_event,
       sum(CASE WHEN page = 'NextSong' THEN CAST(length AS DECIMAL(18,5)) END)
           AS seconds_played
FROM listen_events GROUP BY sessionId
"""

SKEW_REPORT_SQL = _skew_sql(SKEW_DIMENSIONS, 10)
