"""Keyed merges: first row wins, chosen columns update, last row wins.

A DataFrame has no arrival order, so every merge takes an explicit ``order``
(a list of columns, earliest first).  Stored target rows always count as
earlier than new rows.  Every merge is one aggregate per key with ``min_by``
or ``max_by`` over structs: Spark plans these as partial aggregates, so a hot
key (one listener with a tenth of the log) is combined inside each task
before the shuffle and never gathers all its rows in one task.  Ties in
``order`` are broken by the row values, so results never depend on layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _order_aliases(order: Sequence[str]) -> list[str]:
    return [f"_o{i}" for i in range(len(order))]


def first_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """The earliest row per key in ``order`` over the value ``columns``."""
    aliases = _order_aliases(order)
    vals = [c for c in columns if c not in key]
    src = rows.select(*key, *vals, *[F.col(o).alias(a) for o, a in zip(order, aliases)])
    agg = F.min_by(F.struct(*vals), F.struct(*aliases, *vals)).alias("_v")
    out = src.groupBy(*key).agg(agg)
    return out.select(*key, *[F.col(f"_v.{c}").alias(c) for c in vals]).select(*columns)


def last_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """The latest row per key in ``order`` over the value ``columns``."""
    aliases = _order_aliases(order)
    vals = [c for c in columns if c not in key]
    src = rows.select(*key, *vals, *[F.col(o).alias(a) for o, a in zip(order, aliases)])
    agg = F.max_by(F.struct(*vals), F.struct(*aliases, *vals)).alias("_v")
    out = src.groupBy(*key).agg(agg)
    return out.select(*key, *[F.col(f"_v.{c}").alias(c) for c in vals]).select(*columns)


def insert_ignore(target: DataFrame | None, rows: DataFrame, key: Sequence[str],
                  order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Merge ``rows`` into ``target`` where the first row per key wins.

    Stored rows never change; a new key takes its earliest new row.  New rows
    are first reduced to one per key, then only keys absent from the target
    are added: a left anti join that shuffles just the target's key columns.
    """
    if target is None:
        return first_per_key(rows, key, order, list(columns or rows.columns))
    return target.unionByName(new_keys_only(target, rows, key, order))


def new_keys_only(target: DataFrame, rows: DataFrame, key: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """The rows ``insert_ignore`` would add: the earliest new row of every key the
    target does not hold yet.  Appending them is the whole merge, so a load never
    rewrites stored rows, and running it again adds nothing."""
    firsts = first_per_key(rows, key, order, list(target.columns))
    return firsts.join(target.select(*key), list(key), "left_anti")


def upsert_columns(target: DataFrame | None, rows: DataFrame, key: Sequence[str],
                   update: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Merge where columns in ``update`` take the latest value and all other
    value columns keep the first; stored rows count as earliest."""
    cols = list(target.columns) if target is not None else list(columns or rows.columns)
    kept = [c for c in cols if c not in key and c not in update]
    upd = [c for c in cols if c not in key and c in update]
    aliases = _order_aliases(order)
    new = rows.select(*key, *kept, *upd,
                      *[F.col(o).alias(a) for o, a in zip(order, aliases)],
                      F.lit(1).alias("_rank"))
    if target is not None:
        stored = target.select(*key, *kept, *upd,
                               *[F.lit(None).cast(rows.schema[o].dataType).alias(a)
                                 for o, a in zip(order, aliases)],
                               F.lit(0).alias("_rank"))
        new = stored.unionByName(new)
    rank_order = ["_rank", *aliases]
    aggs = []
    if kept:
        aggs.append(F.min_by(F.struct(*kept), F.struct(*rank_order, *kept)).alias("_k"))
    if upd:
        aggs.append(F.max_by(F.struct(*upd), F.struct(*rank_order, *upd)).alias("_u"))
    if not aggs:
        return new.select(*key).distinct()
    merged = new.groupBy(*key).agg(*aggs)
    named = {c: F.col(c) for c in key}
    named.update({c: F.col(f"_k.{c}") for c in kept})
    named.update({c: F.col(f"_u.{c}") for c in upd})
    return merged.select(*[named[c].alias(c) for c in cols])


def upsert_last_wins(target: DataFrame | None, rows: DataFrame, key: Sequence[str],
                     order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Merge where the latest row per key replaces earlier ones (every value updates).

    Identical repeats collapse; merging the same rows again changes nothing.
    """
    cols = list(target.columns) if target is not None else list(columns or rows.columns)
    values = [c for c in cols if c not in key]
    return upsert_columns(target, rows, key, values, order, cols)
