"""How likely each listener is to stop listening, learned from how all listeners behaved before.

Listeners are looked at as they were on a few earlier days, when it is already
known who came back within the next two weeks.  A logistic model of what they
had done until then is applied to what they have done until now.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.listeners import listener_plays
from starmart.session import new_run_dir, use_utc
from starmart.sources.tables import listen_events

AWAY = 14  # days without a play that count as a lapse
LOOKS = 4  # earlier days to learn from, each AWAY days before the next
SPANS = (7, 14, 28, 56)  # days whose plays and active days are counted
PREDICTED_ON = dt.date(2026, 3, 16)
FEATURES = ["idle", "known", *[f"{what}_{n}" for what in ("plays", "active") for n in SPANS]]


def daily_plays(events: DataFrame) -> DataFrame:
    """Plays per listener and UTC day (counted from 1970): few rows even for the busiest listener."""
    return listener_plays(events).groupBy("user_id", F.floor(F.col("ts") / 86_400_000).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"))


def behaviour(daily: DataFrame, days: Sequence[int]) -> DataFrame:
    """What each listener had done when each of ``days`` began, on a log scale, and whether they then ``lapsed``.

    Listeners without an earlier play aren't listed.
    """
    ago = F.col("at") - F.col("day")
    past = F.when(ago > 0, ago)
    counts = [(F.sum(F.when(past <= n, F.col("plays")).otherwise(0)).alias(f"plays_{n}"), F.count_if(past <= n).alias(f"active_{n}"))
              for n in SPANS]
    seen = daily.withColumn("at", F.explode(F.array(*map(F.lit, days)))).groupBy("user_id", "at").agg(
        F.min(past).alias("idle"), F.max(past).alias("known"), *[c for pair in counts for c in pair],
        F.count_if(ago.between(1 - AWAY, 0)).alias("after")).where("idle is not null")
    return seen.select("user_id", "at", *[F.log1p(c).alias(c) for c in FEATURES],
                       (F.col("after") == 0).cast("double").alias("lapsed"))


def predict_lapse(spark: SparkSession, events: DataFrame, root: str, on: dt.date = PREDICTED_ON) -> DataFrame:
    """``user_id`` and ``lapse_probability`` of every listener with a play before ``on``.

    Only earlier plays are learned from.  The model is stored as ``root/model``, and
    ``root/errors`` holds its mean squared error on the plays that followed, next to
    that of giving everybody the true share.  Without any earlier day to learn from
    everybody gets a half.
    """
    today = on.toordinal() - dt.date(1970, 1, 1).toordinal()
    daily_plays(events).write.parquet(f"{root}/daily")
    daily = spark.read.parquet(f"{root}/daily")
    known = behaviour(daily.where(F.col("day") < today), [today - AWAY * k for k in range(1, LOOKS + 1)])
    now = behaviour(daily, [today])
    if known.isEmpty():
        scored = now.select("user_id", F.lit(0.5).alias("lapse_probability"), "lapsed")
    else:
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(
            labelCol="lapsed", regParam=0.01)]).fit(known)
        model.write().save(f"{root}/model")
        scored = model.transform(now).select(
            "user_id", vector_to_array("probability")[1].alias("lapse_probability"), "lapsed")
    scored.write.parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")
    off = F.col("lapse_probability") - F.col("lapsed")
    scores.agg(F.avg(off * off).alias("predicted"), F.var_pop("lapsed").alias("constant")).write.parquet(f"{root}/errors")
    return scores.select("user_id", "lapse_probability")


def predict_lapse_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return predict_lapse(spark, listen_events(spark, tables_dir), new_run_dir(spark, "lapse"))
