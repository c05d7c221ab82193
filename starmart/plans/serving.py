"""Query-keyed serving tables built from the CSV activity log.

The CSV log is merged into a play extract (rows with an artist, eleven text
columns).  Three tables are keyed for three lookups; each keeps the last row
per key in (file, line) order, like a key-value store where a later write to
the same key replaces the earlier one:

* song_in_session: (session_id; item_in_session) -> artist, song, length
* song_in_user_and_session: (user_id, session_id; item_in_session) -> artist,
  song, first_name, last_name
* user_by_song: (song; user_id) -> first_name, last_name

Rows whose key text is not an integer go to a quarantine with file and line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.casts import text_to_double, text_to_integer
from starmart.operators.merge import upsert_last_wins
from starmart.operators.relational import clustering_order, filter_non_empty
from starmart.schemas import RECORD_ARRIVAL, S, struct
from starmart.session import new_run_dir
from starmart.sinks.files import read_csv_quoted, write_csv_quoted
from starmart.sinks.layout import layout_partition_cluster
from starmart.sources.tables import event_csv_rows

EXTRACT_COLUMNS = ["artist", "first_name", "gender", "item_in_session", "last_name", "length",
                   "level", "location", "session_id", "song", "user_id"]
EXTRACT_SOURCES = {"artist": "artist", "first_name": "firstName", "gender": "gender",
                   "item_in_session": "itemInSession", "last_name": "lastName",
                   "length": "length", "level": "level", "location": "location",
                   "session_id": "sessionId", "song": "song", "user_id": "userId"}
EXTRACT_SCHEMA = struct(*[(c, S) for c in EXTRACT_COLUMNS])


class Keyed:
    """Definition of one serving table: partition key, clustering key, values."""

    def __init__(self, name: str, partition_key: Sequence[str], clustering_key: Sequence[str],
                 values: Sequence[str]):
        self.name = name
        self.partition_key = list(partition_key)
        self.clustering_key = list(clustering_key)
        self.values = list(values)

    @property
    def key(self) -> list[str]:
        return self.partition_key + self.clustering_key

    @property
    def columns(self) -> list[str]:
        return self.key + self.values


SONG_IN_SESSION = Keyed("song_in_session", ["session_id"], ["item_in_session"],
                        ["artist", "song", "length"])
SONG_IN_USER_AND_SESSION = Keyed("song_in_user_and_session", ["user_id", "session_id"],
                                 ["item_in_session"],
                                 ["artist", "song", "first_name", "last_name"])
USER_BY_SONG = Keyed("user_by_song", ["song"], ["user_id"], ["first_name", "last_name"])
SERVING_TABLES = [SONG_IN_SESSION, SONG_IN_USER_AND_SESSION, USER_BY_SONG]
INTEGER_KEYS = {"session_id", "item_in_session", "user_id"}


def play_extract(csv_rows: DataFrame, order: Sequence[str] = RECORD_ARRIVAL) -> DataFrame:
    """Rows with a non-empty artist (whatever the page): the ``order`` columns (file
    and line) and eleven text columns, unchanged."""
    return filter_non_empty(csv_rows, "artist").select(
        *order, *[F.col(src).alias(dst) for dst, src in EXTRACT_SOURCES.items()])


def typed_rows(extract: DataFrame, table: Keyed, order: Sequence[str] = RECORD_ARRIVAL
               ) -> tuple[DataFrame, DataFrame]:
    """Parse a table's integer keys (and length) from the extract's text.

    Returns (rows whose keys all parse, with the ``order`` columns; quarantine
    of the order columns, table_name and the offending row as JSON text).
    """
    parsed = {c: text_to_integer(c) for c in table.key if c in INTEGER_KEYS}
    cols = []
    for c in table.columns:
        if c in parsed:
            cols.append(parsed[c].alias(c))
        elif c == "length":
            cols.append(text_to_double("length").alias("length"))
        else:
            cols.append(F.col(c))
    bad = F.lit(False)
    for c, p in parsed.items():
        bad = bad | p.isNull()
    flagged = extract.select(*order, *cols,
                             bad.alias("_bad"),
                             F.to_json(F.struct(*[F.col(c) for c in EXTRACT_COLUMNS]))
                             .alias("raw"))
    good = flagged.where(~F.col("_bad")).drop("_bad", "raw")
    quarantine = flagged.where(F.col("_bad")).select(
        *order, F.lit(table.name).alias("table_name"), "raw")
    return good, quarantine


def keyed_table(extract: DataFrame, table: Keyed, target: DataFrame | None = None,
                order: Sequence[str] = RECORD_ARRIVAL) -> tuple[DataFrame, DataFrame]:
    """Merge the extract into a serving table, last row per key in ``order`` winning.

    Returns (table, quarantine).
    """
    good, quarantine = typed_rows(extract, table, order)
    merged = upsert_last_wins(target, good, table.key, order, table.columns)
    return merged, quarantine


def song_in_session(extract: DataFrame) -> DataFrame:
    return keyed_table(extract, SONG_IN_SESSION)[0]


def song_in_user_and_session(extract: DataFrame) -> DataFrame:
    return keyed_table(extract, SONG_IN_USER_AND_SESSION)[0]


def user_by_song(extract: DataFrame) -> DataFrame:
    return keyed_table(extract, USER_BY_SONG)[0]


def query_session_item(table: DataFrame, session_id: int, item: int) -> DataFrame:
    """What was heard at one position of one session (at most one row)."""
    return table.where((F.col("session_id") == session_id)
                       & (F.col("item_in_session") == item)).select("artist", "song", "length")


def query_session_playlist(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """What one listener heard in one session, in item order."""
    return clustering_order(table, {"user_id": user_id, "session_id": session_id},
                            ["item_in_session"],
                            ["item_in_session", "artist", "song", "first_name", "last_name"])


def query_song_listeners(table: DataFrame, song: str) -> DataFrame:
    """Who listened to one title, each listener once, in user id order."""
    return clustering_order(table, {"song": song}, ["user_id"],
                            ["user_id", "first_name", "last_name"])


def busiest_key(table: DataFrame, key: Sequence[str]):
    """The key value with the most rows (ties: smallest key); one row to the driver."""
    return (table.groupBy(*key).count()
            .orderBy(F.desc("count"), *[F.asc(k) for k in key]).first())


def write_extract(extract: DataFrame, path: str) -> None:
    """Write the extract's eleven text columns as CSV with header, every field quoted."""
    write_csv_quoted(extract.select(*EXTRACT_COLUMNS), path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_quoted(spark, path, EXTRACT_SCHEMA)


# Queries over the input tables folder.

def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_extract(event_csv_rows(spark, tables_dir))


def play_extract_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract rows; the extract is also written as quoted CSV."""
    extract = _extract(spark, tables_dir)
    write_extract(extract, new_run_dir(spark, "extract"))
    return extract


def write_csv_quoted_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract written as quoted CSV and read back."""
    path = new_run_dir(spark, "extract")
    write_extract(_extract(spark, tables_dir), path)
    return read_extract(spark, path)


def store_keyed(spark: SparkSession, extract: DataFrame, table: Keyed, root: str
                ) -> DataFrame:
    """Build one serving table, store it grouped by partition key and ordered by
    clustering key, store its quarantine beside it, and return the stored table."""
    rows, quarantine = keyed_table(extract, table)
    quarantine.write.mode("errorifexists").parquet(f"{root}/{table.name}_quarantine")
    return layout_partition_cluster(rows, f"{root}/{table.name}", table.partition_key,
                                     table.clustering_key)


def song_in_session_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_keyed(spark, _extract(spark, tables_dir), SONG_IN_SESSION,
                       new_run_dir(spark, "serving"))


def song_in_user_and_session_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_keyed(spark, _extract(spark, tables_dir), SONG_IN_USER_AND_SESSION,
                       new_run_dir(spark, "serving"))


def user_by_song_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_keyed(spark, _extract(spark, tables_dir), USER_BY_SONG,
                       new_run_dir(spark, "serving"))


def layout_partition_cluster_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """song_in_session stored grouped by session and ordered by item, read back."""
    path = new_run_dir(spark, "song_in_session")
    t = SONG_IN_SESSION
    return layout_partition_cluster(song_in_session(_extract(spark, tables_dir)), path,
                                    t.partition_key, t.clustering_key)


def clustering_order_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest session of song_in_session in ascending item order."""
    table = song_in_session_query(spark, tables_dir)
    top = busiest_key(table, ["session_id"])
    if top is None:
        return table.select("item_in_session", "artist", "song", "length").where("false")
    return clustering_order(table, {"session_id": top["session_id"]}, ["item_in_session"],
                            ["item_in_session", "artist", "song", "length"])


def query_session_item_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first item of the busiest session."""
    table = song_in_session_query(spark, tables_dir)
    top = busiest_key(table, ["session_id"])
    if top is None:
        return table.select("artist", "song", "length").where("false")
    first_item = (table.where(F.col("session_id") == top["session_id"])
                  .agg(F.min("item_in_session")).first()[0])
    return query_session_item(table, top["session_id"], first_item)


def query_session_playlist_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The playlist of the busiest (user, session) pair."""
    table = song_in_user_and_session_query(spark, tables_dir)
    top = busiest_key(table, ["user_id", "session_id"])
    if top is None:
        return table.select("item_in_session", "artist", "song", "first_name",
                            "last_name").where("false")
    return query_session_playlist(table, top["user_id"], top["session_id"])


def query_song_listeners_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listeners of the title with the most listeners."""
    table = user_by_song_query(spark, tables_dir)
    top = busiest_key(table, ["song"])
    if top is None:
        return table.select("user_id", "first_name", "last_name").where("false")
    return query_song_listeners(table, top["song"])


# DuckDB statements of the same results.

PLAY_EXTRACT_SQL = """
SELECT source_file, line_no, artist, firstName AS first_name, gender,
       itemInSession AS item_in_session, lastName AS last_name, length, level, location,
       sessionId AS session_id, song, userId AS user_id
FROM event_csv_rows WHERE artist <> ''
"""

WRITTEN_EXTRACT_SQL = f"SELECT {', '.join(EXTRACT_COLUMNS)} FROM ({PLAY_EXTRACT_SQL})"


def _last_wins_sql(key: Sequence[str], values: Sequence[str], typed: dict[str, str]) -> str:
    sel = ", ".join(f"{typed.get(c, c)} AS {c}" for c in [*key, *values])
    keys = ", ".join(key)
    return f"""
SELECT {", ".join([*key, *values])} FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys}
      ORDER BY source_file DESC, line_no DESC) AS rn
  FROM (SELECT source_file, line_no, {sel} FROM ({PLAY_EXTRACT_SQL}))
  WHERE {" AND ".join(f"{k} IS NOT NULL" for k in key)}) WHERE rn = 1
"""


_INT = "TRY_CAST(trim({}) AS INTEGER)"
_TYPED = {c: _INT.format(c) for c in INTEGER_KEYS}
_TYPED["length"] = "CASE WHEN trim(length) = '' THEN NULL ELSE TRY_CAST(trim(length) AS DOUBLE) END"

SONG_IN_SESSION_SQL = _last_wins_sql(SONG_IN_SESSION.key, SONG_IN_SESSION.values, _TYPED)
SONG_IN_USER_AND_SESSION_SQL = _last_wins_sql(SONG_IN_USER_AND_SESSION.key,
                                              SONG_IN_USER_AND_SESSION.values, _TYPED)
USER_BY_SONG_SQL = _last_wins_sql(USER_BY_SONG.key, USER_BY_SONG.values, _TYPED)


def _busiest_sql(table_sql: str, key: Sequence[str]) -> str:
    keys = ", ".join(key)
    return (f"SELECT {keys} FROM ({table_sql}) GROUP BY {keys} "
            f"ORDER BY count(*) DESC, {keys} LIMIT 1")


CLUSTERING_ORDER_SQL = f"""
SELECT item_in_session, artist, song, length FROM ({SONG_IN_SESSION_SQL})
WHERE session_id = ({_busiest_sql(SONG_IN_SESSION_SQL, ["session_id"])})
ORDER BY item_in_session
"""

QUERY_SESSION_ITEM_SQL = f"""
WITH t AS ({SONG_IN_SESSION_SQL}),
top AS ({_busiest_sql(SONG_IN_SESSION_SQL, ["session_id"])})
SELECT artist, song, length FROM t
WHERE session_id = (SELECT session_id FROM top)
  AND item_in_session = (SELECT min(item_in_session) FROM t
                         WHERE session_id = (SELECT session_id FROM top))
"""

QUERY_SESSION_PLAYLIST_SQL = f"""
WITH t AS ({SONG_IN_USER_AND_SESSION_SQL}),
top AS ({_busiest_sql(SONG_IN_USER_AND_SESSION_SQL, ["user_id", "session_id"])})
SELECT t.item_in_session, t.artist, t.song, t.first_name, t.last_name
FROM t JOIN top ON t.user_id = top.user_id AND t.session_id = top.session_id
ORDER BY t.item_in_session
"""

QUERY_SONG_LISTENERS_SQL = f"""
WITH t AS ({USER_BY_SONG_SQL}),
top AS ({_busiest_sql(USER_BY_SONG_SQL, ["song"])})
SELECT t.user_id, t.first_name, t.last_name FROM t JOIN top ON t.song = top.song
ORDER BY t.user_id
"""
