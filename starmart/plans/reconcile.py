"""Comparing the star tables and the catalog with the log they were built from.

* reconcile_loads: day by day, the plays in the log against those each build stored.
* match_near_misses: the catalog song that a play without an exact match most likely means.
* log_field_profile: which fields the raw JSON log has, and with what kinds of value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import epoch_ms_to_second
from starmart.operators.quality import DataQualityError
from starmart.operators.relational import filter_plays
from starmart.plans import hourly, lake, upsert, warehouse
from starmart.session import use_utc
from starmart.sources.json_files import is_object, parsed_list
from starmart.sources.tables import event_json_paths, listen_events, log_lines, song_records

KEEP_ALL = ("upsert", "hourly")  # builds that store every play, matched or not


def reconcile_loads(events: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct moments of the log, and of each fact table, per build and UTC day.

    A moment is a session and a second: repeated plays and repeated catalog
    matches add rows but no moments, so a missing moment is a lost play.
    """
    moments = (filter_plays(events).groupBy(F.col("sessionId").alias("session_id"),
                                            epoch_ms_to_second("ts").alias("second"))
               .agg(F.count(F.lit(1)).alias("log_rows")))
    reports = []
    for job, rows in facts.items():
        stored = rows.groupBy("session_id", "second").agg(F.count(F.lit(1)).alias("fact_rows"))
        reports.append(
            moments.join(stored, ["session_id", "second"], "left")
            .groupBy(F.lit(job).alias("job"), F.col("second").cast("date").alias("day"))
            .agg(F.sum("log_rows").alias("log_rows"), F.coalesce(F.sum("fact_rows"), F.lit(0)).alias("fact_rows"),
                 F.count(F.lit(1)).alias("log_moments"),
                 F.count_if(F.col("fact_rows").isNull()).alias("missing_moments")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def gate_lost_plays(report: DataFrame) -> list:
    """Fail, naming build and day, when a build that keeps every play lost one."""
    rows = report.collect()  # one row per build and day
    for r in rows:
        if r["missing_moments"] and r["job"] in KEEP_ALL:
            raise DataQualityError(f"{r['job']} lost plays of {r['missing_moments']} moment(s) on {r['day']}")
    return rows


def match_near_misses(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """For each (artist, song, length) no catalog song equals: the likeliest song it means.

    Case and outer blanks don't count, and the duration may differ by less than a
    second; the nearest duration wins, then the smallest id.  Plays are counted
    per distinct triple before the catalog is joined.
    """
    def plain(column: str):
        return F.upper(F.trim(column))

    catalog = songs.join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id").select(
        "song_id", "artist_id", "title", "artist_name", "duration")
    heard = filter_plays(events).groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("plays"))
    exact = ((F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))
             & (F.col("length") == F.col("duration")))
    missed = heard.join(catalog, exact, "left_anti")
    apart = F.abs(F.col("duration") - F.col("length"))
    near = (missed.join(catalog, (plain("song") == plain("title")) & (plain("artist") == plain("artist_name")))
            .where(apart < 1).groupBy("artist", "song", "length")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.min(F.struct(apart.alias("apart"), "song_id", "artist_id")).alias("best"))
            .select(*[F.col(c).alias(f"of_{c}") for c in ("artist", "song", "length")], "candidates", "best"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ("artist", "song", "length")]
    return missed.join(near, same, "left").select(
        "artist", "song", "length", "plays", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "best.song_id", "best.artist_id")


def log_field_profile(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Fields of the log's JSON objects by kind of value: how many lines, and the first file.

    Fields that the path list names and a line lacks count as ``absent``, so the
    counts of such a field add up to all lines.
    """
    known = [r[0] for r in paths.select(F.regexp_extract("json_path", r"\['(.*)'\]", 1)).distinct().collect()]
    parsed = parsed_list(F.col("line"))
    found = lines.select("source_file", "line", parsed.alias("v")).where(is_object(F.col("line"), F.col("v")))
    kind, text = F.schema_of_variant("value"), F.from_json("line", "map<string, string>").alias("text")
    fields = (found.select("source_file", text, F.expr("cast(variant_get(v, '$[0]') as map<string, variant>)").alias("m"))
              .select("source_file", "text", F.explode(F.concat(
                  F.map_entries("m"),
                  F.transform(F.array_except(F.array(*map(F.lit, known)).cast("array<string>"), F.map_keys("m")),
                              lambda k: F.struct(k.alias("key"), F.lit(None).cast("variant").alias("value"))))).alias("e"))
              .select("source_file", F.col("e.key").alias("field"), "e.value",
                      F.col("text")[F.col("e.key")].alias("written")))
    named = (F.when(F.col("value").isNull(), "absent").when(kind == "VOID", "null").when(kind == "STRING", "text")
             .when(kind == "BOOLEAN", "boolean").when(kind.startswith("OBJECT"), "object")
             .when(kind.startswith("ARRAY"), "array")
             .when(F.col("written").rlike("^-?[0-9]+$"), "whole").otherwise("decimal"))  # 5.0 is decimal
    return fields.groupBy("field", named.alias("kind")).agg(
        F.count(F.lit(1)).alias("line_count"), F.min("source_file").alias("first_file")).select(
        "field", "kind", F.col("field").isin(known).alias("in_schema"), "line_count", "first_file")


# Queries over the input tables folder.

def reconcile_loads_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    events, records = listen_events(spark, tables_dir), song_records(spark, tables_dir)
    second = F.col("start_time").alias("second")
    report = reconcile_loads(events, {
        "upsert": upsert.upsert_songplays_query(spark, tables_dir).select(
            "session_id", epoch_ms_to_second("start_time").alias("second")),
        "warehouse": warehouse.warehouse_fact_tuples(events, records).select("session_id", second),
        "lake": lake.lake_songplays(events, lake.lake_songs(records)).select(
            "session_id", F.date_trunc("second", "start_time").alias("second")),
        "hourly": hourly.hourly_songplays(events, records).select("session_id", second)})
    return spark.createDataFrame(gate_lost_plays(report), report.schema)


def match_near_misses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = song_records(spark, tables_dir)
    return match_near_misses(listen_events(spark, tables_dir), upsert.upsert_songs(records),
                             upsert.upsert_artists(records))


def log_field_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_field_profile(log_lines(spark, tables_dir), event_json_paths(spark, tables_dir))


# DuckDB statements of the same results.

def _reconciled_sql(job: str, sql: str, second: str) -> str:
    return f"""
SELECT '{job}' AS job, CAST(l.second AS DATE) AS day, CAST(sum(l.n) AS BIGINT) AS log_rows,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS fact_rows, count(*) AS log_moments,
       count(*) FILTER (WHERE f.n IS NULL) AS missing_moments
FROM (SELECT sessionId AS session_id, make_timestamp(ts // 1000 * 1000000) AS second, count(*) AS n
      FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2) l
LEFT JOIN (SELECT session_id, {second} AS second, count(*) AS n FROM ({sql}) GROUP BY 1, 2) f
  USING (session_id, second)
GROUP BY 2"""


RECONCILE_LOADS_SQL = " UNION ALL ".join([
    _reconciled_sql("upsert", upsert.UPSERT_SONGPLAYS_SQL, "make_timestamp(start_time // 1000 * 1000000)"),
    _reconciled_sql("warehouse", warehouse.WAREHOUSE_FACT_TUPLES_SQL, "start_time"),
    _reconciled_sql("lake", lake.LAKE_SONGPLAYS_NO_ID_SQL, "date_trunc('second', start_time)"),
    _reconciled_sql("hourly", hourly.HOURLY_SONGPLAYS_SQL, "start_time")])
