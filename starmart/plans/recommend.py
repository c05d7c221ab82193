"""Recommend songs that a listener has not played yet, learned from what all listeners played.

Plays of listeners and songs are factored into a few numbers for each listener
and each song (alternating least squares); their product says how well the two
go together.  Candidates are the most-heard songs, as many more as the listener
already knows, so every list is full wherever enough songs exist, and the work
grows with the plays, not with listeners times songs.  A candidate's rank weighs
the fit against how many listeners know the song.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.casts import text_to_integer
from starmart.operators.keys import key_serial
from starmart.operators.relational import filter_plays
from starmart.session import new_run_dir, use_utc
from starmart.sources.tables import listen_events

FACTORS, ROUNDS, WEIGHT = 12, 8, 2.0  # of the factor model
MORE = 100  # candidates beyond a full list
FIT_SHARE = 0.5  # how much a perfect fit adds to a song's popularity
LEARNED_UNTIL = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def listener_songs(events: DataFrame) -> DataFrame:
    """How often each listener with a number played each (artist, song): ``user_id``, ``artist``, ``song``, ``times``."""
    plays = filter_plays(events).where("artist is not null and song is not null")
    user = text_to_integer("userId").alias("user_id")
    return plays.select(user, "artist", "song").where("user_id is not null").groupBy("user_id", "artist", "song").agg(
        F.count(F.lit(1)).alias("times"))


class Recommender:
    """A learned model stored under ``root``: songs by popularity, what listeners know, and the factors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def learn(self, heard: DataFrame) -> None:
        """Learn from ``listener_songs`` rows and store the model in the new folder ``root``."""
        heard.write.parquet(f"{self.root}/plays")
        known = self._table("plays")
        songs = known.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("listeners")).withColumn("less", -F.col("listeners"))
        key_serial(songs, ["less", "artist", "song"], "place").select(  # 1 is the most heard song
            F.col("place").cast("int").alias("place"), "artist", "song", "listeners").write.parquet(f"{self.root}/songs")
        known.join(self._table("songs"), ["artist", "song"]).select(
            "user_id", "place", F.log1p("times").cast("float").alias("weight")).write.parquet(f"{self.root}/heard")
        rows = self._table("heard")
        if not rows.isEmpty():
            ALS(rank=FACTORS, maxIter=ROUNDS, implicitPrefs=True, alpha=WEIGHT, regParam=0.1, seed=1, userCol="user_id",
                itemCol="place", ratingCol="weight").fit(rows).write().save(f"{self.root}/factors")

    def _new_songs(self, top: int) -> DataFrame:
        """Each listener's ``top`` most-heard new songs: ``user_id``, ``place``, ``rank``.

        Among as many more of the most-heard songs as a listener knows there
        are enough new ones, so no other song needs a look.
        """
        heard = self._table("heard").select("user_id", "place")
        reach = heard.groupBy("user_id").agg((F.count(F.lit(1)) + top).cast("int").alias("reach"))
        songs = self._table("songs").count()
        places = reach.select("user_id", F.explode(F.sequence(F.lit(1), F.least("reach", F.lit(songs)).cast("int"))).alias("place"))
        rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
        return places.join(heard, ["user_id", "place"], "left_anti").withColumn("rank", rank).where(F.col("rank") <= top)

    def most_heard(self, top: int = 10) -> DataFrame:
        """Each listener's ``top`` most-heard new songs, whoever the listener is."""
        return self._new_songs(top).join(self._table("songs"), "place").select("user_id", "rank", "artist", "song")

    def recommend(self, top: int = 10) -> DataFrame:
        """``user_id``, ``rank``, ``artist`` and ``song`` of ``top`` new songs for every listener, best first."""
        if self._table("songs").isEmpty():
            return self.spark.createDataFrame([], "user_id int, rank int, artist string, song string")
        model = ALSModel.load(f"{self.root}/factors")
        users = model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("u"))
        songs = model.itemFactors.select(F.col("id").alias("place"), F.col("features").alias("s"))
        fit = F.aggregate(F.zip_with("u", "s", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
        scored = (self._new_songs(top + MORE).join(songs, "place").join(users, "user_id")
                  .select("user_id", "place", fit.alias("fit")).join(self._table("songs"), "place"))
        size = Window.partitionBy("user_id")
        value = F.log1p("listeners") * (1 + FIT_SHARE * F.coalesce(F.col("fit") / F.max(F.abs("fit")).over(size), F.lit(0.0)))
        order = size.orderBy(F.desc("value"), "place")
        return (scored.withColumn("value", value).withColumn("rank", F.row_number().over(order))
                .where(F.col("rank") <= top).select("user_id", "rank", "artist", "song"))

    def report_hits(self, lists: DataFrame, later: DataFrame) -> DataFrame:
        """Songs that listeners went on to play (``listener_songs`` of later plays), among those in
        ``lists`` and among the most-heard ones; stored with the model."""
        played = later.select("user_id", "artist", "song").distinct()
        hits = {name: rows.join(played, ["user_id", "artist", "song"], "left_semi").count()
                for name, rows in (("recommended", lists), ("most heard", self.most_heard()))}
        self.spark.createDataFrame([*hits.items()], "list string, hits bigint").coalesce(1).write.parquet(f"{self.root}/hits")
        return self._table("hits")


def recommend_songs(spark: SparkSession, events: DataFrame, root: str, until: dt.datetime = LEARNED_UNTIL) -> DataFrame:
    """Learn from plays before ``until``, recommend ten songs to every listener, and report on the later plays."""
    before = F.col("ts") < int(until.timestamp() * 1000)
    model = Recommender(spark, root)
    model.learn(listener_songs(events.where(before)))
    model.recommend().write.parquet(f"{root}/lists")
    lists = spark.read.parquet(f"{root}/lists")
    model.report_hits(lists, listener_songs(events.where(~before)))
    return lists


def recommend_songs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return recommend_songs(spark, listen_events(spark, tables_dir), new_run_dir(spark, "recommend"))
