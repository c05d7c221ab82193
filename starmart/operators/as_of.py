"""Join rows with the value that held at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, changes: DataFrame, key: str, at: str, value: str, span: int) -> DataFrame:
    """``rows`` with ``value`` as of the last of their key's ``changes`` up to ``at``, that moment included.

    Rows and changes are sorted together, and each row takes the change seen last.
    Every key's time is cut into spans of ``span`` (in the unit of ``at``) that are
    sorted apart, so a key that holds much of the data is spread over many tasks; a
    span starts with the last value of the spans before it, of which there is one row each.

    Rows before their key's first change, and those without a key or time, get null.
    Of several changes at one moment the largest value holds.
    """
    known = changes.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    held = F.struct(F.col(value).alias("value"))  # tells a change to null from no change
    none, no_row = (F.lit(None).cast(frame.select(c.alias("c")).schema[0].dataType)
                    for frame, c in ((known, held), (rows, F.struct("*"))))
    both = (rows.select(F.col(key).alias("key"), F.col(at).alias("at"), F.struct("*").alias("row"), none.alias("held"))
            .unionByName(known.select(F.col(key).alias("key"), F.col(at).alias("at"), no_row.alias("row"), held.alias("held")))
            .withColumn("span", F.floor(F.col("at") / span)))
    before = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = both.where("key is not null and at is not null").groupBy("key", "span").agg(
        F.max(F.when(F.col("held").isNotNull(), F.struct("at", "held"))).alias("last")).select(
        "key", "span", F.last("last.held", ignorenulls=True).over(before).alias("opening"))
    so_far = (Window.partitionBy("key", "span").orderBy("at", F.col("row").isNotNull(), "held")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = both.join(spans, ["key", "span"], "left").withColumn(
        "now", F.coalesce(F.last("held", ignorenulls=True).over(so_far), F.col("opening")))
    return joined.where("row is not null").select("row.*", F.col("now.value").alias(value))
