"""Joins of plays with the catalog broadcast only under the size thresholds.

With both thresholds off (a catalog larger than any broadcast bound), every
join must fall back to a shuffled sort-merge join and return the same rows it
returns when the catalog is small enough to broadcast.
"""

from contextlib import contextmanager

import pytest

from starmart.plans import lake, table_queries, warehouse
from tests.helpers import spark_rows

JOINS = {
    "join_title_artist": warehouse.join_title_artist_query,
    "join_title": lake.join_title_query,
    "join_left_three_keys": table_queries.join_left_three_keys_query,
}
THRESHOLDS = ("spark.sql.autoBroadcastJoinThreshold",
              "spark.sql.adaptive.autoBroadcastJoinThreshold")


@contextmanager
def no_broadcast(spark):
    saved = {k: spark.conf.get(k, None) for k in THRESHOLDS}
    for k in THRESHOLDS:
        spark.conf.set(k, "-1")
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def final_plan(df, capsys) -> str:
    df.collect()
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(JOINS))
def test_large_catalog_joins_by_sort_merge_with_same_rows(spark, sf_small, name, capsys):
    default = JOINS[name](spark, sf_small)
    assert "BroadcastHashJoin" in final_plan(default, capsys)
    small = spark_rows(default)
    with no_broadcast(spark):
        df = JOINS[name](spark, sf_small)
        text = final_plan(df, capsys)
        large = spark_rows(df)
    assert "SortMergeJoin" in text
    assert "BroadcastHashJoin" not in text and "BroadcastExchange" not in text
    assert large == small
