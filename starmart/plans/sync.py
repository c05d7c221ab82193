"""Bring an outdated copy of a keyed table in step with its original.

Both tables are stored in ranges of their hashed key, with a digest of the rows in
each range.  Comparing the digests, a few numbers per range, tells which ranges
differ; only those are read and moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starmart import schemas
from starmart.plans import upsert
from starmart.session import new_run_dir
from starmart.sinks.datasets import DatasetRoot
from starmart.sources.tables import song_records

RANGES = 256
DIGESTS = schemas.struct(("range", schemas.I), ("n_rows", schemas.L), ("digest_a", schemas.L), ("digest_b", schemas.L))


class RangedTable:
    """A table with one row per ``key``, stored as dataset ``name`` of ``datasets``.

    A table of many terabytes wants more ranges than the default, so that each fits
    a few tasks; both sides of a comparison need the same number.
    """

    def __init__(self, datasets: DatasetRoot, name: str, schema: StructType, key: str, ranges: int = RANGES):
        self.datasets, self.name, self.key, self.ranges = datasets, name, key, ranges
        self.columns, self.schema = schema.fieldNames(), StructType([*schema.fields, StructField("range", schemas.I)])

    def store(self, rows: DataFrame) -> None:
        """Store ``rows``, replacing what the table held."""
        self.datasets.write(self.name, self._dealt(rows), ["range"], [self.key])
        self.datasets.write(f"{self.name}_digests", self._digested(self.rows()))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64(self.key), F.lit(self.ranges)).cast("int")
        return rows.select(*self.columns, place.alias("range"))

    def rows(self, ranges: Sequence[int] | None = None) -> DataFrame:
        """The stored rows with their ``range``; only the folders of ``ranges`` are read when given."""
        rows = self.datasets.read(self.name, self.schema)
        return rows if ranges is None else rows.where(F.col("range").isin(list(ranges)))

    def digests(self) -> DataFrame:
        return self.datasets.read(f"{self.name}_digests", DIGESTS)

    def _digested(self, rows: DataFrame) -> DataFrame:
        """Number and digest of each range's rows, whatever their order.

        Hashes skip nulls, so which columns are null is hashed too.
        """
        whole = [*self.columns, *[F.col(c).isNull() for c in self.columns]]
        return rows.groupBy("range").agg(
            F.count(F.lit(1)).alias("n_rows"), F.bit_xor(F.xxhash64(*whole)).alias("digest_a"),
            F.bit_xor(F.xxhash64(F.lit("b"), *whole)).alias("digest_b"))

    def ranges_unlike(self, other: RangedTable) -> list[int]:
        """The ranges whose rows differ; at most as many numbers as there are ranges."""
        if self.ranges != other.ranges:
            raise ValueError(f"{self.name} has {self.ranges} ranges and {other.name} {other.ranges}")
        mine, theirs = (t.digests().select("range", F.struct("n_rows", "digest_a", "digest_b").alias(side))
                        for t, side in ((self, "mine"), (other, "theirs")))
        unlike = mine.join(theirs, "range", "full").where(~F.col("mine").eqNullSafe(F.col("theirs")))
        return sorted(r["range"] for r in unlike.select("range").collect())

    def take_over(self, original: RangedTable, ranges: Sequence[int]) -> None:
        """Replace the rows of ``ranges`` by those of ``original``.

        The digests follow last: after a stop midway they still tell that these ranges differ.
        """
        self.datasets.replace_partitions(self.name, "range", ranges, original.rows(ranges))
        kept = self.digests().where(~F.col("range").isin(list(ranges)))
        self.datasets.write(f"{self.name}_digests", kept.unionByName(self._digested(self.rows(ranges))))


def changes_between(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What turns ``old`` into ``new``: ``key``, ``change`` (insert, update or delete) and the new values."""
    values = [c for c in new.columns if c != key]
    before, after = (rows.select(key, F.struct(*values).alias(side)) for rows, side in ((old, "before"), (new, "after")))
    change = (F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete")
              .when(~F.col("before").eqNullSafe(F.col("after")), "update"))
    return (before.join(after, key, "full").withColumn("change", change).where("change is not null")
            .select(key, "change", "after.*"))


def sync_changes(original: RangedTable, copy: RangedTable) -> DataFrame:
    """Make ``copy`` equal to ``original`` and return the changes, which are also stored beside the copy.

    A request that was stopped is completed by repeating it, which lists the changes still missing.
    """
    ranges = copy.ranges_unlike(original)
    old, new = (t.rows(ranges).select(*t.columns) for t in (copy, original))
    copy.datasets.write(f"{copy.name}_changes", changes_between(old, new, copy.key))
    if ranges:
        copy.take_over(original, ranges)
    return copy.datasets.read(f"{copy.name}_changes")


ORIGINAL_FROM, COPY_UNTIL = "song_data/2", "song_data/X"  # catalog files behind the two tables of the query


def sync_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists of the newer catalog files, and a copy that still holds those of the older ones."""
    records, datasets = song_records(spark, tables_dir), DatasetRoot(spark, new_run_dir(spark, "sync"))
    original, copy = (RangedTable(datasets, name, schemas.LAKE_ARTISTS, "artist_id") for name in ("artists", "artists_copy"))
    original.store(upsert.upsert_artists(records.where(F.col("source_file") >= ORIGINAL_FROM)))
    copy.store(upsert.upsert_artists(records.where(F.col("source_file") < COPY_UNTIL)))
    return sync_changes(original, copy)


# DuckDB statement of the same result, by comparing both tables whole.

_VALUES = ["name", "location", "latitude", "longitude"]
SYNC_CHANGES_SQL = f"""
WITH o AS (WITH song_records AS (SELECT * FROM main.song_records WHERE source_file >= '{ORIGINAL_FROM}')
           {upsert.UPSERT_ARTISTS_SQL}),
c AS (WITH song_records AS (SELECT * FROM main.song_records WHERE source_file < '{COPY_UNTIL}')
      {upsert.UPSERT_ARTISTS_SQL})
SELECT coalesce(o.artist_id, c.artist_id) AS artist_id,
       CASE WHEN c.artist_id IS NULL THEN 'insert' WHEN o.artist_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       {', '.join(f'o.{v}' for v in _VALUES)}
FROM o FULL JOIN c ON o.artist_id = c.artist_id
WHERE o.artist_id IS NULL OR c.artist_id IS NULL OR {' OR '.join(f'o.{v} IS DISTINCT FROM c.{v}' for v in _VALUES)}
"""
