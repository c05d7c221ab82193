"""Each star, serving and operator query equals its reference SQL run in DuckDB."""

import pytest

from starmart.plans import (activity, hourly, lake, listeners, reconcile, serving, table_ops,
                            table_queries as q, upsert, warehouse)
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck

CASES = [
    ("hourly_songplays", hourly.hourly_songplays_query, hourly.HOURLY_SONGPLAYS_SQL),
    ("hourly_users", hourly.hourly_users_query, hourly.HOURLY_USERS_SQL),
    ("hourly_songs", hourly.hourly_songs_query, hourly.HOURLY_SONGS_SQL),
    ("hourly_artists", hourly.hourly_artists_query, hourly.HOURLY_ARTISTS_SQL),
    ("hourly_time", hourly.hourly_time_query, hourly.HOURLY_TIME_SQL),
    ("plays_by_month_and_level", hourly.plays_by_month_and_level_query,
     hourly.PLAYS_BY_MONTH_AND_LEVEL_SQL),
    ("top_artists_by_month", hourly.top_artists_by_month_query,
     hourly.TOP_ARTISTS_BY_MONTH_SQL),
    ("plays_by_hour_and_weekday", hourly.plays_by_hour_and_weekday_query,
     hourly.PLAYS_BY_HOUR_AND_WEEKDAY_SQL),
    ("level_changes_by_month", hourly.level_changes_by_month_query,
     hourly.LEVEL_CHANGES_BY_MONTH_SQL),
    ("quarantine_report", table_ops.quarantine_report_query, table_ops.QUARANTINE_REPORT_SQL),
    ("listen_sessions", activity.listen_sessions_query, activity.LISTEN_SESSIONS_SQL),
    ("skew_report", activity.skew_report_query, activity.SKEW_REPORT_SQL),
    ("weekly_retention", listeners.weekly_retention_query, listeners.WEEKLY_RETENTION_SQL),
    ("users_history", listeners.users_history_query, listeners.USERS_HISTORY_SQL),
    ("songs_played_together", listeners.songs_played_together_query,
     listeners.SONGS_PLAYED_TOGETHER_SQL),
    ("reconcile_loads", reconcile.reconcile_loads_query, reconcile.RECONCILE_LOADS_SQL),
    ("upsert_songs", upsert.upsert_songs_query, upsert.UPSERT_SONGS_SQL),
    ("upsert_artists", upsert.upsert_artists_query, upsert.UPSERT_ARTISTS_SQL),
    ("upsert_users", upsert.upsert_users_query, upsert.UPSERT_USERS_SQL),
    ("upsert_columns", upsert.upsert_columns_query, upsert.UPSERT_USERS_SQL),
    ("insert_ignore", upsert.insert_ignore_query, upsert.INSERT_IGNORE_SQL),
    ("upsert_time", upsert.upsert_time_query, upsert.UPSERT_TIME_SQL),
    ("warehouse_songs", warehouse.warehouse_songs_query, warehouse.WAREHOUSE_SONGS_SQL),
    ("warehouse_artists", warehouse.warehouse_artists_query, warehouse.WAREHOUSE_ARTISTS_SQL),
    ("warehouse_users", warehouse.warehouse_users_query, warehouse.WAREHOUSE_USERS_SQL),
    ("warehouse_time", warehouse.warehouse_time_query, warehouse.WAREHOUSE_TIME_SQL),
    ("join_title_artist", warehouse.join_title_artist_query, warehouse.JOIN_TITLE_ARTIST_SQL),
    ("lake_songs", lake.lake_songs_query, lake.LAKE_SONGS_SQL),
    ("lake_artists", lake.lake_artists_query, warehouse.WAREHOUSE_ARTISTS_SQL),
    ("lake_users", lake.lake_users_query, lake.LAKE_USERS_SQL),
    ("lake_time", lake.lake_time_query, lake.LAKE_TIME_SQL),
    ("join_title", lake.join_title_query, lake.JOIN_TITLE_SQL),
    ("write_parquet_overwrite", lake.write_parquet_overwrite_query,
     warehouse.WAREHOUSE_ARTISTS_SQL),
    ("write_parquet_partitioned", lake.write_parquet_partitioned_query, lake.LAKE_SONGS_SQL),
    ("scan_parquet_partitioned", lake.scan_parquet_partitioned_query, lake.LAKE_SONGS_SQL),
    ("play_extract", serving.play_extract_query, serving.PLAY_EXTRACT_SQL),
    ("write_csv_quoted", serving.write_csv_quoted_query, serving.WRITTEN_EXTRACT_SQL),
    ("song_in_session", serving.song_in_session_query, serving.SONG_IN_SESSION_SQL),
    ("layout_partition_cluster", serving.layout_partition_cluster_query,
     serving.SONG_IN_SESSION_SQL),
    ("song_in_user_and_session", serving.song_in_user_and_session_query,
     serving.SONG_IN_USER_AND_SESSION_SQL),
    ("user_by_song", serving.user_by_song_query, serving.USER_BY_SONG_SQL),
] + [(name, getattr(q, f"{name}_query"), getattr(q, f"{name.upper()}_SQL")) for name in [
    "filter_plays", "filter_not_null", "filter_non_empty", "distinct_rows", "count_rows",
    "count_source_files", "first_record_per_file", "union_all_files", "project_rename",
    "project_positional", "epoch_ms_to_timestamp", "epoch_ms_to_second", "calendar_parts",
    "weekday_conventions", "cast_whole_decimal", "cast_on_insert", "key_md5",
    "join_left_three_keys", "stage_json_auto", "cast_text_to_number"]]

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def cons():
    return {d: duck(f"{data_root()}/{d}") for d in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, cons, dataset, name, query, sql):
    tables = f"{data_root()}/{dataset}"
    assert_same_rows(query(spark, tables), cons[dataset], sql)


@pytest.mark.parametrize("dataset", DATASETS)
def test_upsert_songplays_numbers_in_total_arrival_order(spark, cons, dataset):
    tables = f"{data_root()}/{dataset}"
    assert_same_rows(upsert.upsert_songplays_query(spark, tables), cons[dataset],
                     upsert.UPSERT_SONGPLAYS_SQL)


def test_key_serial_matches_arrival_order(spark, cons, sf_small):
    assert_same_rows(upsert.key_serial_query(spark, sf_small), cons["sf0.001"],
                     upsert.KEY_SERIAL_SQL)
