"""Stored layouts, checked file by file."""

import glob
import os

from pyspark.sql import functions as F

from starmart.plans import lake, serving, warehouse
from starmart.session import new_run_dir
from starmart.sinks.files import read_parquet, write_parquet_partitioned
from starmart.sinks.layout import layout_partition_cluster
from starmart.sinks.tables import TableStore
from starmart.sources.tables import listen_events, song_records


def _files(path):
    local = path.replace("file:", "")
    return sorted(glob.glob(f"{local}/**/*.parquet", recursive=True))


def _ascending(values):
    return all(a <= b for a, b in zip(values, values[1:]))


def test_bucketed_songplays_and_sorted_time(spark, sf_small):
    events, records = listen_events(spark, sf_small), song_records(spark, sf_small)
    store = TableStore(spark, new_run_dir(spark, "t-layout"))
    facts = warehouse.warehouse_songplays(events, records)
    store.save_bucketed("songplays", facts, "artist_id", ["start_time"], 4, "overwrite")
    store.save_sorted("time", warehouse.warehouse_time(events), ["start_time"], "overwrite")
    for f in _files(f"{store.root}/songplays"):
        part = spark.read.parquet(f)
        buckets = part.select(F.pmod(F.hash("artist_id"), F.lit(4)).alias("b")).distinct()
        assert buckets.count() == 1
        times = [r[0] for r in part.select("start_time").collect()]
        assert _ascending(times)
    bounds = []
    for f in _files(f"{store.root}/time"):
        times = [r[0] for r in spark.read.parquet(f).select("start_time").collect()]
        assert _ascending(times)
        if times:
            bounds.append((times[0], times[-1]))
    bounds.sort()
    assert all(a[1] < b[0] for a, b in zip(bounds, bounds[1:]))
    assert store.read("songplays").count() == facts.count()


def test_keyed_table_groups_partition_keys(spark, sf_small):
    from starmart.sources.tables import event_csv_rows
    table = serving.song_in_user_and_session(serving.play_extract(event_csv_rows(spark,
                                                                                  sf_small)))
    path = new_run_dir(spark, "t-keyed")
    stored = layout_partition_cluster(table, path, ["user_id", "session_id"],
                                      ["item_in_session"], partitions=4)
    assert stored.count() == table.count()
    ranges = []
    for f in _files(path):
        keys = [tuple(r) for r in spark.read.parquet(f)
                .select("user_id", "session_id", "item_in_session").collect()]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_small_folders_hold_odd_values_and_are_written_directly(spark):
    """Values made up for the test: ids that a folder name can't hold as they are, or that look like numbers."""
    ids = ["007", "a/b=c", "50% {x}", "Ωmega", "it's \"so\"", None, "back\\slash", "7"]
    rows = spark.createDataFrame([(f"S{k}", a, year) for k, a in enumerate(ids) for year in (0, 1999, None)],
                                 "song_id string, artist_id string, year int")
    path = new_run_dir(spark, "t-folders")
    for _ in range(2):
        write_parquet_partitioned(rows, path, ["year", "artist_id"], ["song_id"])
    by_spark = f"{path}-plain"
    rows.write.partitionBy("year", "artist_id").parquet(by_spark)
    assert {f.rsplit("/", 1)[0].removeprefix(path) for f in _files(path)} == {
        f.rsplit("/", 1)[0].removeprefix(by_spark) for f in _files(by_spark)}
    assert sorted(read_parquet(spark, path, rows.schema).collect(), key=str) == sorted(rows.collect(), key=str)
    # Spark's writer leaves a checksum file beside each file, and sets both files' permissions in processes of their own
    assert not glob.glob(f"{path}/**/.*.crc", recursive=True, include_hidden=True)


def test_plays_of_many_songs_take_little_space(spark):
    """300 made-up plays of a title that 300 songs have."""
    songs = spark.range(300).select(F.format_string("SO%015d", "id").alias("song_id"), F.lit("Love").alias("title"),
                                    F.format_string("AR%015d", "id").alias("artist_id"))
    plays = spark.range(300).select(
        F.lit("NextSong").alias("page"), F.lit("Love").alias("song"), (F.lit(1767225600000) + F.col("id") * 9999991).alias("ts"),
        F.col("id").cast("string").alias("userId"), F.lit("free").alias("level"), F.col("id").cast("int").alias("sessionId"),
        F.sha2(F.col("id").cast("string"), 256).alias("location"), F.sha2(F.col("id").cast("string"), 512).alias("userAgent"))
    writer = lake.LakeWriter(spark, new_run_dir(spark, "t-fan"))
    stored = writer.songplays(plays, songs)
    assert stored.count() == 90_000 == stored.select("songplay_id").distinct().count()
    size = sum(os.path.getsize(f) for f in _files(f"{writer.root}/songplays"))
    assert size < 3 * 90_000


def test_many_small_folders_are_read_by_few_tasks(spark):
    path = new_run_dir(spark, "small-folders")
    rows = spark.range(1200).selectExpr(
        "id", "if(id % 7 = 0, null, id / 4) AS part", "cast(id % 3 AS int) AS year",
        "if(id % 11 = 0, null, concat('0', id % 150, ' %/=é')) AS place", "timestamp_millis(id) AS at")
    write_parquet_partitioned(rows, path, ["year", "place"], ["id"])
    back = read_parquet(spark, path, rows.schema, ["year", "place"])
    assert back.schema.simpleString() == rows.schema.simpleString()
    assert back.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(back.collect(), key=lambda r: r.id) == rows.collect()
    assert back.exceptAll(read_parquet(spark, path, rows.schema)).isEmpty()
    assert read_parquet(spark, path, rows.schema, ["year", "place"]).where("year = 1").count() == 400
