"""Queries without reference SQL, checked against brute-force Python or by their laws."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.plans import lake, table_ops, table_queries, warehouse
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck, normalize, spark_rows

INT_FIELDS = {"itemInSession", "sessionId", "status"}
LONG_FIELDS = {"ts"}
DOUBLE_FIELDS = {"length", "registration"}
FIELDS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
          "level", "location", "method", "page", "registration", "sessionId", "song",
          "status", "ts", "userAgent", "userId"]


def _lines(con):
    return [r[0] for r in con.execute("SELECT line FROM log_lines").fetchall()]


def _object(line):
    try:
        v = json.loads(line)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _declared(obj):
    out = []
    for f in FIELDS:
        v = obj.get(f)
        if f in INT_FIELDS or f in LONG_FIELDS:
            v = v if isinstance(v, int) and not isinstance(v, bool) else None
        elif f in DOUBLE_FIELDS:
            v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            v = _text(v)
        out.append(v)
    return out


def _staged(obj):
    out = []
    for f in FIELDS:
        v = obj.get(f)
        if f == "userId":
            t = _text(v)
            t = t.strip() if t is not None else None
            v = int(t) if t and t.lstrip("-").isdigit() else None
        elif f in LONG_FIELDS:
            v = int(v) if isinstance(v, (int, float)) and float(v).is_integer() else None
        elif f in INT_FIELDS:
            v = v if isinstance(v, int) and not isinstance(v, bool) else None
        elif f in DOUBLE_FIELDS:
            v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            v = _text(v)
        out.append(v)
    return out


def _counter(rows):
    return Counter(tuple(normalize(v) for v in r) for r in rows)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_json_readers_match_python_parsing(spark, dataset):
    tables = f"{data_root()}/{dataset}"
    objects = [o for o in map(_object, _lines(duck(tables))) if o is not None]
    assert spark_rows(table_queries.scan_json_schema_query(spark, tables)) == \
        _counter(_declared(o) for o in objects)
    assert spark_rows(table_queries.stage_json_paths_query(spark, tables)) == \
        _counter(_staged(o) for o in objects)


def test_check_width_counts_bytes(spark, sf_small):
    report = {(r[0], r[1]): r[2] for r in table_ops.check_width_query(spark, sf_small).collect()}
    staged = table_queries.stage_json_paths_query(spark, sf_small).collect()
    for col in ("artist", "song", "useragent", "location"):
        want = sum(1 for r in staged if r[col] is not None and len(r[col].encode()) > 256)
        assert report[("staging_events", col)] == want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_open_ids_are_unique_and_rows_match(spark, dataset):
    tables = f"{data_root()}/{dataset}"
    con = duck(tables)
    facts = warehouse.warehouse_songplays_query(spark, tables)
    stats = facts.agg(F.min("songplay_id"), F.max("songplay_id"),
                      F.count_distinct("songplay_id"), F.count(F.lit(1))).collect()[0]
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    assert_same_rows(facts.drop("songplay_id"), con, warehouse.WAREHOUSE_FACT_TUPLES_SQL)
    plays = lake.lake_songplays_query(spark, tables)
    n = plays.count()
    assert plays.select("songplay_id").distinct().count() == n
    assert_same_rows(plays.drop("songplay_id"), con, lake.LAKE_SONGPLAYS_NO_ID_SQL)
    keyed = lake.key_unique_query(spark, tables)
    assert keyed.select("songplay_id").distinct().count() == keyed.count() == \
        con.execute(table_queries.FILTER_PLAYS_SQL.replace("*", "count(*)")).fetchone()[0]


def test_preview_rows_come_from_the_table(spark, sf_small):
    rows = table_queries.preview_limit_query(spark, sf_small)
    assert rows.count() == 5
    assert rows.subtract(table_queries.listen_events(spark, sf_small)).count() == 0
