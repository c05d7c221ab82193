"""Taking scheduled runs back, and predicting who stops listening."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import lapse
from starmart.plans.upsert import split_by_file_date
from starmart.session import new_run_dir, use_utc
from starmart.sources.tables import listen_events


def test_lapses_are_predicted_from_earlier_plays_alone(spark, sf_medium):
    use_utc(spark)
    events, root = listen_events(spark, sf_medium), new_run_dir(spark, "t-lapse")
    got = {r[0]: r[1] for r in lapse.predict_lapse(spark, events, root).collect()}
    until = F.lit("2026-03-16").cast("timestamp")
    before = events.where(F.col("ts") < F.unix_millis(until))
    assert set(got) == {r[0] for r in lapse.listener_plays(before).select("user_id").distinct().collect()}
    assert all(0 <= p <= 1 for p in got.values())
    again = {r[0]: r[1] for r in lapse.predict_lapse(spark, before, new_run_dir(spark, "t-lapse")).collect()}
    assert again.keys() == got.keys() and all(abs(again[k] - p) < 1e-6 for k, p in got.items())


def test_predictions_beat_the_true_share(spark, sf_large):
    use_utc(spark)
    root = new_run_dir(spark, "t-lapse")
    assert lapse.predict_lapse(spark, listen_events(spark, sf_large), root).count() > 1000
    errors = spark.read.parquet(f"{root}/errors").first()
    assert errors["predicted"] < 0.97 * errors["constant"]


def test_lapses_without_anything_to_learn_from(spark):
    """Made-up plays: two listeners, each with a single day shortly before the prediction."""
    rows = spark.createDataFrame([("NextSong", u, lapse.PREDICTED_ON.toordinal() * 86_400_000 - 719_163 * 86_400_000 - 5, "free")
                                  for u in ("1", "2", " ", "1")], "page string, userId string, ts long, level string")
    got = lapse.predict_lapse(spark, rows, new_run_dir(spark, "t-lapse")).collect()
    assert sorted(map(tuple, got)) == [(1, 0.5), (2, 0.5)]
