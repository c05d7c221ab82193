"""How many people listen, when, and to the end or not.

* listeners_any_period: different listeners of any period, from stored daily summaries.
* peak_listening: the most sessions that were open at once on each day.
* song_skips: how often each song was broken off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from starmart import schemas
from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.relational import filter_plays
from starmart.plans.listeners import listener_plays
from starmart.plans.upsert import SPLIT_DAY, split_by_file_date
from starmart.schemas import EVENT_COLUMNS
from starmart.session import new_run_dir, use_utc
from starmart.sinks.datasets import DatasetRoot
from starmart.sources.tables import listen_events

SKETCH_BITS = 14  # 2^14 registers: an error of 0.8 % and at most 12 kB a day
SUMMARIES = schemas.struct(("day", DateType()), ("listeners", BinaryType()))
DAY_MS, MINUTE_MS = 86_400_000, 60_000


class DailyListeners:
    """One sketch of each UTC day's listeners, stored under ``root``.

    Sketches of different days, and of different deliveries of one day, merge into
    what a single sketch of all their plays would be.  Repeated plays and late files
    therefore change nothing but the days they belong to, and no log is read again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.datasets = DatasetRoot(spark, root)

    def summaries(self) -> DataFrame:
        return self.datasets.read("daily_listeners", SUMMARIES)

    def add(self, events: DataFrame) -> None:
        """Add the plays of a delivery to the summaries of their days."""
        day = epoch_ms_to_timestamp("ts").cast("date").alias("day")
        new = listener_plays(events).groupBy(day).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("listeners"))
        if self.datasets.exists("daily_listeners"):
            new = self.summaries().unionByName(new).groupBy("day").agg(F.hll_union_agg("listeners").alias("listeners"))
        self.datasets.write("daily_listeners", new)

    def between(self, first: dt.date, last: dt.date) -> int:
        """Different listeners from ``first`` to ``last``, both days included."""
        merged = self.summaries().where(F.col("day").between(first, last)).agg(
            F.hll_sketch_estimate(F.hll_union_agg("listeners")))
        return merged.first()[0] or 0

    def ending_each_day(self, lengths: Sequence[int]) -> DataFrame:
        """``last_day``, ``days`` and ``listeners`` of the periods of ``lengths`` days that end with each day."""
        stored = self.summaries()
        ends = stored.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("last_day"))
        periods = ends.select("last_day", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
        length = F.explode(F.array(*map(F.lit, lengths))).alias("days")
        merged = (stored.select("day", "listeners", length)
                  .select("days", "listeners", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("last_day"))
                  .groupBy("last_day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners")))
        return periods.join(merged, ["last_day", "days"], "left").select(
            "last_day", "days", F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"))


def peak_listening(events: DataFrame) -> DataFrame:
    """Per UTC day the most sessions open at one millisecond, and the first such moment.

    A session is open from its first to its last play.  Openings and closings are
    summed per millisecond, then added up within each minute and over the day's
    minutes.  Sessions that are open at midnight start each day anew, so days don't
    depend on one another, and no sum runs over more than the milliseconds of a
    minute or the minutes of a day, however many sessions there are.
    """
    sessions = filter_plays(events).where("ts is not null").groupBy("sessionId").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"))
    day = F.floor(F.col("first") / DAY_MS), F.floor(F.col("last") / DAY_MS)
    daily = sessions.select("first", "last", F.explode(F.sequence(*day)).alias("day"))
    start, end = F.greatest("first", F.col("day") * DAY_MS), F.col("last") + 1
    steps = F.array(F.struct(start.alias("at"), F.lit(1).alias("step")),
                    F.when(end < (F.col("day") + 1) * DAY_MS, F.struct(end.alias("at"), F.lit(-1).alias("step"))))
    moments = (daily.select("day", F.explode(steps).alias("s")).where("s is not null")
               .groupBy("day", F.floor(F.col("s.at") / MINUTE_MS).alias("minute"), F.col("s.at").alias("at"))
               .agg(F.sum("s.step").alias("step")))
    within = moments.withColumn("open", F.sum("step").over(Window.partitionBy("day", "minute").orderBy("at")))
    minutes = within.groupBy("day", "minute").agg(
        F.sum("step").alias("step"), F.max(F.struct("open", (-F.col("at")).alias("sooner"))).alias("best"))
    earlier = F.sum("step").over(Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    total = F.col("best.open") + F.coalesce(earlier, F.lit(0))
    peaks = minutes.select("day", F.struct(total.alias("open"), "best.sooner").alias("peak")).groupBy("day").agg(
        F.max("peak").alias("peak"))
    return peaks.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("peak.open").alias("peak_sessions"),
                        epoch_ms_to_timestamp(-F.col("peak.sooner")).alias("peak_at"))


def song_skips(events: DataFrame) -> DataFrame:
    """Per (artist, song): plays, those that can be judged, and those broken off before the end.

    A play is broken off when the session's next play starts before the song's whole
    seconds are over.  It can be judged when there is a next play and a length.
    Everything up to the counts happens within sessions, after one shuffle.
    """
    plays = filter_plays(events).repartition("sessionId").select(*EVENT_COLUMNS).distinct()
    place = Window.partitionBy("sessionId", "itemInSession")
    later = Window.partitionBy("sessionId").orderBy("itemInSession").rangeBetween(1, Window.unboundedFollowing)
    followed = plays.withColumn("earliest", F.min("ts").over(place)).withColumn("next", F.first("earliest").over(later))
    judged = F.col("next").isNotNull() & F.col("length").isNotNull() & ~F.isnan("length")
    skipped = judged & (F.col("next") < F.col("ts") + F.col("length").cast("long") * 1000)
    return followed.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(judged).alias("judged"), F.count_if(skipped).alias("skipped"))


# Queries over the input tables folder.

def listeners_any_period_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners of the day, week and four weeks up to each day, from two deliveries, the later files first."""
    use_utc(spark)
    daily = DailyListeners(spark, new_run_dir(spark, "daily-listeners"))
    for part in reversed(split_by_file_date(listen_events(spark, tables_dir), SPLIT_DAY)):
        daily.add(part)
    return daily.ending_each_day([1, 7, 28])


def peak_listening_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return peak_listening(listen_events(spark, tables_dir))


def song_skips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return song_skips(listen_events(spark, tables_dir))


# DuckDB statements of the same results; that of the listeners counts them exactly.

LISTENERS_ANY_PERIOD_SQL = """
WITH p AS (SELECT DISTINCT CAST(make_timestamp(ts * 1000) AS DATE) AS day, CAST(trim(userId) AS BIGINT) AS user_id
           FROM listen_events WHERE page = 'NextSong' AND trim(userId) <> ''),
ends AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS last_day FROM p)
SELECT e.last_day, d.days, count(DISTINCT p.user_id) AS listeners
FROM ends e CROSS JOIN (VALUES (1), (7), (28)) d(days)
LEFT JOIN p ON p.day <= e.last_day AND p.day > e.last_day - d.days
GROUP BY ALL
"""

PEAK_LISTENING_SQL = f"""
WITH s AS (SELECT min(ts) AS a, max(ts) AS b FROM listen_events WHERE page = 'NextSong' GROUP BY sessionId),
d AS (SELECT a, b, unnest(range(a // {DAY_MS}, b // {DAY_MS} + 1)) AS day FROM s),
steps AS (SELECT day, greatest(a, day * {DAY_MS}) AS t, 1 AS step FROM d
          UNION ALL SELECT day, b + 1, -1 FROM d WHERE b + 1 < (day + 1) * {DAY_MS}),
open AS (SELECT day, t, sum(step) OVER (PARTITION BY day ORDER BY t) AS n FROM steps)
SELECT CAST(DATE '1970-01-01' + CAST(day AS INTEGER) AS DATE) AS day, CAST(n AS BIGINT) AS peak_sessions,
       make_timestamp(t * 1000) AS peak_at
FROM (SELECT DISTINCT * FROM open) QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, t) = 1
"""

SONG_SKIPS_SQL = f"""
WITH p AS (SELECT DISTINCT {', '.join(EVENT_COLUMNS)} FROM listen_events WHERE page = 'NextSong'),
items AS (SELECT sessionId, itemInSession, lead(min(ts)) OVER (PARTITION BY sessionId ORDER BY itemInSession) AS next
          FROM p GROUP BY 1, 2),
j AS (SELECT artist, song, next IS NOT NULL AND length IS NOT NULL AND NOT isnan(length) AS judged,
             next < ts + CAST(trunc(CASE WHEN isnan(length) THEN 0 ELSE length END) AS BIGINT) * 1000 AS early
      FROM p JOIN items USING (sessionId, itemInSession))
SELECT artist, song, count(*) AS plays, count(*) FILTER (WHERE judged) AS judged,
       count(*) FILTER (WHERE judged AND early) AS skipped
FROM j GROUP BY 1, 2
"""
