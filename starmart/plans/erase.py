"""Erase one listener from the stored logs and from every table built from them.

The logs go last: until then they say which rows of the other tables depend on
the listener.  Every step leaves its table right and changes nothing when it is
done again, so a request that was stopped is completed by repeating it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.casts import text_to_integer
from starmart.operators.merge import last_per_key
from starmart.operators.relational import count_rows
from starmart.plans import jobs, serving, upsert
from starmart.schemas import INPUT_SCHEMAS, RECORD_ARRIVAL, S, struct
from starmart.session import new_run_dir, use_utc
from starmart.sinks import storage
from starmart.sinks.layout import sorted_ranges
from starmart.sinks.tables import TableStore
from starmart.sources.tables import event_csv_rows, listen_events, song_records

LOGS = ["listen_events", "event_csv_rows"]
STAR = ["users", "time", "songplays"]
TABLES = [*LOGS, *STAR, *jobs.SERVING_OUTPUTS]
LEFT = "left_to_remove"  # folders of earlier runs that still hold erased rows


def is_listener(column: str, number: int) -> Column:
    """Whether a text or number column names the listener; false where it is null or no number."""
    return F.coalesce(text_to_integer(F.col(column).cast("string"), "bigint") == number, F.lit(False))


def _drop_rows(store: TableStore, table: str, theirs: Column) -> None:
    """Rewrite a table without the rows that ``theirs`` holds for, if it has any."""
    rows = store.read(table)
    if rows.where(theirs).limit(1).count():
        store.replace(table, rows.where(~theirs))


def _erase_star(store: TableStore, number: int) -> None:
    """Instants that only this listener's plays need, their profile, then their plays."""
    plays, theirs = store.read("songplays"), is_listener("user_id", number)
    own = plays.where(theirs).select("start_time").distinct()
    unneeded = own.join(plays.where(~theirs).select("start_time"), "start_time", "left_anti")
    kept = store.read("time").join(unneeded, "start_time", "left_anti")
    if not own.isEmpty():
        store.replace("time", kept)
    _drop_rows(store, "users", theirs)
    _drop_rows(store, "songplays", theirs)


def _erase_serving(store: TableStore, number: int) -> None:
    """Build the keys that the listener's lines wrote again from the lines of all others.

    A key can have had an earlier row of somebody else, which then comes back.
    """
    log, theirs = store.read("event_csv_rows"), is_listener("userId", number)
    extract = serving.play_extract(log.where(theirs))
    if extract.isEmpty():
        return
    for table in serving.SERVING_TABLES:
        keys = serving.typed_rows(extract, table)[0].select(*table.key).distinct()
        rest = serving.typed_rows(serving.play_extract(log.where(~theirs)), table)[0].join(keys, table.key, "left_semi")
        again = last_per_key(rest, table.key, RECORD_ARRIVAL, table.columns)
        kept = store.read(table.name).join(keys, table.key, "left_anti").select(*table.columns)
        store.replace(table.name, sorted_ranges(kept.unionByName(again), table.key))
    refused = F.get_json_object("raw", "$.user_id")
    _drop_rows(store, "quarantine", F.coalesce(text_to_integer(refused, "bigint") == number, F.lit(False)))


def _extracts(spark: SparkSession, folder: str) -> list[str]:
    """The complete versions of the play extract, oldest first."""
    return [f for f in storage.subfolders(spark, folder) if storage.exists(spark, f"{f}/_SUCCESS")]


def _erase_extract(spark: SparkSession, folder: str, number: int) -> None:
    rows, theirs = serving.read_extract(spark, _extracts(spark, folder)[-1]), is_listener("user_id", number)
    if not rows.where(theirs).isEmpty():
        serving.write_extract(rows.where(~theirs), jobs.new_extract_version(folder))


def _counts(spark: SparkSession, store: TableStore, extract_folder: str) -> DataFrame:
    tables = {t: store.read(t) for t in TABLES if t != "play_extract"}
    tables["play_extract"] = serving.read_extract(spark, _extracts(spark, extract_folder)[-1])
    return spark.createDataFrame(count_rows(tables).collect(), "table_name string, n bigint")


def erase_listener(spark: SparkSession, store: TableStore, extract_folder: str, number: int) -> DataFrame:
    """Erase the listener with this number; returns the rows of each table before and after.

    ``store`` holds the two logs and the tables of ``run_upsert`` and
    ``run_serving``, whose extract lies in ``extract_folder``.  Afterwards every
    table equals what its job builds from the logs without the listener, but
    remaining plays keep their keys.  An unknown listener changes nothing.

    Earlier versions of the tables still hold the listener's rows.  Those made
    by this run are removed.  Those of earlier runs are not this library's to
    remove: their folders are listed in the store's table ``left_to_remove``,
    and the erasure is complete once the storage's owner has deleted them.
    """
    before = _counts(spark, store, extract_folder).withColumnRenamed("n", "rows_before")
    _erase_star(store, number)
    _erase_serving(store, number)
    _erase_extract(spark, extract_folder, number)
    for log in LOGS:
        _drop_rows(store, log, is_listener("userId", number))
    left = [f for t in [*LOGS, *STAR, "quarantine", *(t.name for t in serving.SERVING_TABLES)]
            for f in store.remove_earlier_versions(t)]
    newest = _extracts(spark, extract_folder)[-1]
    left += [f for f in storage.subfolders(spark, extract_folder) if f != newest and not storage.remove(spark, f)]
    store.replace(LEFT, spark.createDataFrame([(f,) for f in left], struct(("folder", S))))
    after = _counts(spark, store, extract_folder).withColumnRenamed("n", "rows_after")
    return before.join(after, "table_name")


def stored_tables(spark: SparkSession, records: DataFrame, events: DataFrame, csv_rows: DataFrame,
                  root: str) -> tuple[TableStore, str]:
    """Store both logs and build the star and serving tables from the stored copies."""
    store = TableStore(spark, root)
    for name, rows in zip(LOGS, (events, csv_rows)):
        store.replace(name, rows, INPUT_SCHEMAS[name])
    jobs.run_upsert(spark, records, store.read("listen_events"), store)
    jobs.run_serving(spark, store.read("event_csv_rows"), store, f"{root}/play_extract")
    return store, f"{root}/play_extract"


def erase_listener_query(spark: SparkSession, tables_dir: str, number: int = 26) -> DataFrame:
    """Store the logs, run both jobs on them, and erase the busiest listener."""
    use_utc(spark)
    store, extract = stored_tables(spark, song_records(spark, tables_dir), listen_events(spark, tables_dir),
                                   event_csv_rows(spark, tables_dir), new_run_dir(spark, "erase"))
    return erase_listener(spark, store, extract, number)


# DuckDB statement of the same report: each table's rows from the logs with and without the listener.

_PARTS = {"listen_events": "SELECT * FROM listen_events", "event_csv_rows": "SELECT * FROM event_csv_rows",
          "users": upsert.UPSERT_USERS_SQL, "time": upsert.UPSERT_TIME_SQL,
          "songplays": "SELECT * FROM listen_events WHERE page = 'NextSong'",
          "play_extract": serving.PLAY_EXTRACT_SQL, "song_in_session": serving.SONG_IN_SESSION_SQL,
          "song_in_user_and_session": serving.SONG_IN_USER_AND_SESSION_SQL, "user_by_song": serving.USER_BY_SONG_SQL}
_OTHERS = ", ".join(f"{log} AS (SELECT * FROM main.{log} WHERE TRY_CAST(trim(userId) AS DOUBLE) IS DISTINCT FROM 26)"
                    for log in LOGS)
ERASE_LISTENER_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows_before, "
    f"(WITH {_OTHERS} SELECT count(*) FROM ({sql})) AS rows_after" for table, sql in _PARTS.items())
