"""Surrogate keys: dense serial numbers and sparse unique ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def key_unique(rows: DataFrame, id_col: str = "songplay_id") -> DataFrame:
    """Unique 64-bit ids with gaps; values depend on the layout.  No shuffle."""
    return rows.withColumn(id_col, F.monotonically_increasing_id())


def key_serial(rows: DataFrame, order: Sequence[str | Column], id_col: str = "songplay_id",
               start: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Dense ids ``start + 1 .. start + N`` following ``order``, without a global window.

    1. Range-partition on ``order`` and sort each partition: partition i holds
       only keys below those of partition i + 1, spread over many tasks.  With an
       empty ``order`` any numbering will do, and rows stay where they are.
    2. Checkpoint to the shared folder, so the sampled range bounds and row
       positions are fixed even if a task is retried on another executor.
    3. Count rows per partition (one small row per partition reaches the
       driver), turn the counts into offsets, broadcast that table (its size
       is bounded by the partition count) and number each row as its
       partition's offset plus its position in the partition.

    ``start`` may be a one-value column expression (for example a scalar
    subquery of a stored maximum) or an integer.
    """
    return key_serial_counted(rows, order, id_col, start, partitions)[0]


def key_serial_counted(rows: DataFrame, order: Sequence[str | Column],
                       id_col: str = "songplay_id", start: int | Column = 0,
                       partitions: int | None = None) -> tuple[DataFrame, int]:
    """``key_serial`` plus the number of rows numbered (known from the offsets)."""
    spark = rows.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order) if order else rows)
    staged = ordered.checkpoint(eager=True)
    mono = F.monotonically_increasing_id()
    with_pos = staged.withColumn("_mid", mono)
    counts = (with_pos.groupBy(F.shiftright("_mid", _LOCAL_BITS).alias("p"))
              .agg(F.count(F.lit(1)).alias("n")).collect())
    by_part = {int(r["p"]): int(r["n"]) for r in counts}
    offsets, running = [], 0
    for p in sorted(by_part):
        offsets.append((p, running))
        running += by_part[p]
    # One row per partition: its size is bounded by the partition count, so the
    # offsets table is broadcast explicitly instead of inlined into the plan.
    table = spark.createDataFrame(offsets or [(0, 0)], "_p bigint, _offset bigint")
    base = start if isinstance(start, Column) else F.lit(int(start))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    joined = with_pos.join(F.broadcast(table),
                           F.shiftright("_mid", _LOCAL_BITS) == F.col("_p"), "inner")
    ids = base.cast("bigint") + F.col("_offset") + local + F.lit(1)
    return joined.withColumn(id_col, ids).drop("_p", "_offset", "_mid"), running
