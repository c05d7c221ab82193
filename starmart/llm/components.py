"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import stored


def spanning_stars(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """The same connections as links a-b, as (id, smallest id of its component)."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for end in (x, y, root[x], root[y]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    far = root != np.arange(len(ids))
    return pd.DataFrame({"id": ids[far], "root": ids[root[far]]})


def _contracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield spanning_stars(rows["id"].to_numpy(), rows["root"].to_numpy())


def components(links: DataFrame) -> DataFrame:
    """``links`` (id, root; root < id) to (id, root): the smallest id reachable from each id.

    Ids that are the smallest of their component have no row.  Each pass links
    every id's larger neighbours, and then its smaller ones, to the smallest
    id it knows; the number of passes grows with the logarithm of the longest
    chain.  Minima are combined inside each task, so an id with very many
    links isn't gathered anywhere.
    """
    links = stored(links.mapInPandas(_contracted, "id long, root long").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("root", "id")).toDF("id", "near")
        least = both.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("low"))
        up = (both.join(least, "id").where("near > id")
              .select(F.col("near").alias("id"), F.col("low").alias("root"))).distinct()
        low = up.groupBy("id").agg(F.min("root").alias("low"))
        down = up.join(low, "id").where("root > low").select(
            F.col("root").alias("id"), F.col("low").alias("root"))
        links = stored(down.union(low).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == seen:
            return links
        seen = now
