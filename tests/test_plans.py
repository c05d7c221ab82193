"""Physical plans: no Python evaluation, no Cartesian product, no single-partition
window over data rows, and scans that read only the columns a query needs."""

import re

import pytest

from starmart import session
from starmart.plans import hourly, lake, listeners, serving, table_queries, upsert, warehouse
from starmart.session import FIRST_PARTITIONS

QUERIES = {
    "hourly_songplays": hourly.hourly_songplays_query,
    "hourly_time": hourly.hourly_time_query,
    "upsert_users": upsert.upsert_users_query,
    "upsert_songs": upsert.upsert_songs_query,
    "lookup_first_match": upsert.lookup_first_match_query,
    "warehouse_time": warehouse.warehouse_time_query,
    "join_title_artist": warehouse.join_title_artist_query,
    "join_title": lake.join_title_query,
    "song_in_session": serving.song_in_session_query,
    "user_by_song": serving.user_by_song_query,
    "stage_json_paths": table_queries.stage_json_paths_query,
    "cast_text_to_number": table_queries.cast_text_to_number_query,
}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "SinglePartition", "Window "]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_stays_in_the_jvm_and_distributed(spark, sf_small, name, capsys):
    text = plan_text(QUERIES[name](spark, sf_small), capsys)
    for bad in FORBIDDEN:
        assert bad not in text, f"{name} plans {bad}"


def test_scan_prunes_columns_and_pushes_filters(spark, sf_small, capsys):
    text = plan_text(hourly.hourly_users_query(spark, sf_small), capsys)
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in text
    assert "userAgent" not in text.split("ReadSchema:")[1].split("\n")[0]


GROUPINGS = {
    "hourly_users": hourly.hourly_users_query,
    "hourly_songs": hourly.hourly_songs_query,
    "hourly_artists": hourly.hourly_artists_query,
    "upsert_users": upsert.upsert_users_query,
    "upsert_songs": upsert.upsert_songs_query,
    "upsert_artists": upsert.upsert_artists_query,
    "upsert_time": upsert.upsert_time_query,
    "warehouse_users": warehouse.warehouse_users_query,
    "warehouse_songs": warehouse.warehouse_songs_query,
    "warehouse_artists": warehouse.warehouse_artists_query,
    "warehouse_time": warehouse.warehouse_time_query,
    "distinct_rows": table_queries.distinct_rows_query,
    "plays_by_hour_and_weekday": hourly.plays_by_hour_and_weekday_query,
    "level_changes_by_month": hourly.level_changes_by_month_query,
}
AGGREGATES = ("HashAggregate", "SortAggregate", "ObjectHashAggregate")


@pytest.mark.parametrize("name", sorted(GROUPINGS))
def test_groupings_reduce_rows_before_every_shuffle(spark, sf_small, name, capsys):
    """A hot key (a listener or song with a third of the rows) is reduced inside each
    map task: every shuffle of a grouping is fed by a partial aggregate (a broadcast
    of the catalog for the fact join is not a shuffle)."""
    text = plan_text(GROUPINGS[name](spark, sf_small), capsys)
    tree = text.split("\n\n")[0].splitlines()
    exchanges = [i for i, line in enumerate(tree)
                 if "Exchange (" in line and "BroadcastExchange" not in line]
    assert exchanges, f"{name} plans no shuffle"
    for i in exchanges:
        child = tree[i + 1].strip().lstrip("+-: ").strip()
        assert child.startswith(AGGREGATES), f"{name}: {tree[i].strip()} is fed by {child}"


def test_monthly_ranking_limits_candidates_before_its_shuffle(spark, sf_small, capsys):
    """Each task passes on at most ten artists per month to the ranking shuffle."""
    text = plan_text(hourly.top_artists_by_month_query(spark, sf_small), capsys)
    tree = text.split("\n\n")[0].splitlines()
    exchanges = [i for i, line in enumerate(tree) if "Exchange (" in line]
    fed_by = [tree[i + 1].strip().lstrip("+-: ").strip() for i in exchanges]
    assert any(child.startswith("WindowGroupLimit") for child in fed_by), fed_by
    assert "BatchEvalPython" not in text and "CartesianProduct" not in text


def test_pairs_of_songs_are_shuffled_by_number(spark, sf_small, capsys):
    """There are far more pairs than songs: artist and title of both sides stay out of their shuffles."""
    text = plan_text(listeners.songs_played_together_query(spark, sf_small), capsys)
    assert re.search(r"hashpartitioning\(a#\d+L, b#\d+L, ", text)  # L marks whole numbers


def test_larger_inputs_have_more_tasks(spark, sf_small, monkeypatch, capsys):
    """What one task holds must not grow with the input: here the small tables count as large ones."""
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 1000, raising=False)
    before = spark.conf.get(FIRST_PARTITIONS, None)
    try:
        table_queries.distinct_rows_query(spark, sf_small).explain()
        shuffled = re.findall(r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)
    finally:
        spark.conf.unset(FIRST_PARTITIONS)
        if before is not None:
            spark.conf.set(FIRST_PARTITIONS, before)
    assert shuffled and int(shuffled[0]) > 8
