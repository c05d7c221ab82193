"""Filters, projections, distinct, counts and previews.

Each operator is a plain DataFrame-to-DataFrame function; predicates are
built-in expressions, so Catalyst pushes them into the Parquet scan and
prunes unread columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def filter_plays(events: DataFrame, page_column: str = "page",
                 play_page: str = PLAY_PAGE) -> DataFrame:
    """Keep events whose page equals the play page exactly (case and spaces matter)."""
    return events.where(F.col(page_column) == F.lit(play_page))


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``; empty strings are kept."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def filter_non_empty(rows: DataFrame, column: str) -> DataFrame:
    """Drop rows whose text ``column`` is the empty string (or null).

    A value of only spaces is not empty.
    """
    return rows.where(F.col(column) != F.lit(""))


def project_rename(rows: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select columns by output name: each value is a source column name or an expression."""
    return rows.select([(F.col(v) if isinstance(v, str) else v).alias(k)
                        for k, v in mapping.items()])


def project_positional(rows: DataFrame, positions: Sequence[int],
                       names: Sequence[str] | None = None,
                       fields: Sequence[str] | None = None) -> DataFrame:
    """Select columns by index; negative indexes count from the end.

    ``fields`` restricts the numbering to those columns (in order); ``names``
    renames the selected columns.
    """
    cols = list(fields) if fields is not None else rows.columns
    picked = [cols[i] for i in positions]
    names = list(names) if names is not None else picked
    if len(names) != len(picked):
        raise ValueError("one name is needed per position")
    return rows.select([F.col(f"`{c}`").alias(n) for c, n in zip(picked, names)])


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Remove whole-row duplicates; nulls compare equal.  Keys may still repeat.

    Planned as a partial (map-side) aggregate on every column, then a final
    aggregate after one shuffle.
    """
    return rows.distinct()


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count, repeats included.

    Each count is a partial count per task plus one tiny final merge; the
    per-table one-row results are unioned into a single report.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_limit(rows: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows for a quick look.  With ``order_by`` the choice is repeatable
    (a top-n sort, not a full sort)."""
    if order_by:
        rows = rows.orderBy(*order_by)
    return rows.limit(n)


def clustering_order(table: DataFrame, partition_values: Mapping[str, object],
                     clustering_key: Sequence[str], columns: Sequence[str] | None = None
                     ) -> DataFrame:
    """One partition of a keyed table in ascending clustering-key order.

    The equality filters on the partition key reach the scan as pushed
    filters; Parquet min/max statistics then skip row groups of other keys.
    """
    cond = F.lit(True)
    for k, v in partition_values.items():
        cond = cond & (F.col(k) == F.lit(v))
    out = table.where(cond).orderBy(*clustering_key)
    return out.select(*columns) if columns else out


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate row sets by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
