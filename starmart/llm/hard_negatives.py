"""Mine hard negatives: rows that look almost as close to an anchor as its positives, with another label.

Anchors are clustered by direction.  For a block of candidates each cluster
sorts them once, by the highest score any of its members could reach: the
candidate's length times the cosine of its angle to the centre less the
cluster's widest angle.  All members walk that list, and a member leaves when
the next bound is below what it has found, so nothing better can follow.

Candidates are dealt into blocks that fit in a task; the anchors stream past
each block, and what they find in the blocks is ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.corpus import stored

SCALE = 256  # components are compared as whole numbers of 1/256
CLUSTERS = 32
SAMPLED_ANCHORS = 5_000  # anchors that the cluster centres are learned from
BLOCK_ROWS = 250_000  # candidates that a task holds
_STEP = 2_048  # candidates that the members of a cluster look at together
_SLACK = 1e-9  # of a bound, for rounding


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (whole numbers) of the rows that take part.

    Rows with a null id, label or vector, an empty vector, or a null or
    non-finite component don't.  Of rows that share an id one takes part.
    """
    value = F.col("embedding")
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = rows.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
    return (kept.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")))
                                       .alias("row")).select("vec_id", "row.*"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros.

    Floats give exact scores up to 2^53 and are used as long as no score can be larger.
    """
    rows = [np.frombuffer(v, "<i8") for v in vectors]
    width = max(map(len, rows), default=0)
    if any(len(r) < width for r in rows):
        rows = [np.pad(r, (0, width - len(r))) for r in rows]
    return np.array(rows, np.int64).reshape(len(rows), width)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2.0 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    return rows / np.where(size > 0, size, 1)


def _angles(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    width = min(rows.shape[1], len(centre))
    return np.arccos(np.clip(_unit(rows)[:, :width] @ centre[:width], -1, 1))


def centres(vectors: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Directions around which ``vectors`` lie, by spherical k-means."""
    unit = _unit(vectors)
    found = unit[np.linspace(0, len(unit) - 1, min(clusters, len(unit))).astype(int)]
    for _ in range(rounds):
        nearest = (unit @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, unit)
        found = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _unit(sums), found)
    return found


class Block:
    """Candidates that are searched together."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.sizes = np.linalg.norm(self.vectors.astype(np.float64), axis=1)

    def sorted_for(self, centre: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        """The candidates by their bound for members within ``width`` of ``centre``, and the bounds."""
        bound = self.sizes * np.cos(np.maximum(0, _angles(self.vectors, centre) - width))
        order = np.argsort(-bound, kind="stable")
        return order, bound[order]

    def best(self, wanted: pd.DataFrame, order: np.ndarray, bound: np.ndarray, same: bool,
             top: int) -> tuple[pd.DataFrame, int]:
        """The ``top`` candidates of each wanted row, and how many scores that took.

        A candidate has to score from ``low`` to ``high`` and to have the wanted
        row's label (``same``) or another.  Of equal scores the smaller id is better.
        """
        anchor, vectors = wanted["anchor"].to_numpy(), _matrix(wanted["vector"])
        sizes = np.linalg.norm(vectors.astype(np.float64), axis=1) * (1 + _SLACK)
        low, high, label = (wanted[c].to_numpy() for c in ("low", "high", "label"))
        none = np.iinfo(np.int64).min + 1  # its negative fits too
        score, at = np.full((len(wanted), top), none), np.full((len(wanted), top), -1)
        going, seen = np.arange(len(wanted)), 0
        for start in range(0, len(order), _STEP):
            reach = sizes[going] * bound[start]
            reach += np.abs(reach) * _SLACK + 1e-6
            going = going[(reach >= score[going, -1]) & (reach >= low[going])]
            if not len(going):
                break
            here = np.sort(order[start:start + _STEP])  # in the order of ids
            found = _scores(vectors[going], self.vectors[here])
            seen += found.size
            fits = (found >= low[going, None]) & (found <= high[going, None]) & (
                (self.labels[here] == label[going, None]) == same) & (self.ids[here] != anchor[going, None])
            found = np.where(fits, found, none)
            for _ in range(min(top, len(here))):
                j = found.argmax(axis=1)
                value = found[np.arange(len(going)), j]
                better = np.flatnonzero(value > none)
                if not len(better):
                    break
                rows, new, where = going[better], value[better], here[j[better]]
                found[better, j[better]] = none
                all_scores = np.column_stack([score[rows], new])
                all_at = np.column_stack([at[rows], where])
                keep = np.lexsort((all_at, -all_scores))[:, :top]
                score[rows], at[rows] = (np.take_along_axis(x, keep, 1) for x in (all_scores, all_at))
        row, k = np.nonzero(at >= 0)
        return pd.DataFrame({"anchor": anchor[row], "positive": wanted["positive"].to_numpy()[row],
                             "found": self.ids[at[row, k]], "score": score[row, k]}), seen


def _search(candidates: DataFrame, wanted: DataFrame, blocks: int, centre: np.ndarray, widths: dict[int, float],
            same: bool, top: int) -> DataFrame:
    """The ``top`` candidates of each wanted row over all blocks: ``anchor``, ``positive``, ``found``, ``score``, ``rank``."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held, block, lists = None, [], None, {}
        for rows in batches:
            for (at, candidate), part in rows.groupby(["block", "candidate"], sort=False):
                if at != number:
                    number, held, block, lists = at, [], None, {}
                if candidate:
                    held.append(part)
                    continue
                if not held:
                    continue  # a block without candidates
                if block is None:
                    block = Block(*(np.concatenate([p[c].to_numpy() for p in held]) for c in ("anchor", "label")),
                                  _matrix(pd.concat([p["vector"] for p in held])))
                for cluster, members in part.groupby("cluster", sort=False):
                    if cluster not in lists:
                        lists = {cluster: block.sorted_for(centre[cluster], widths[cluster])}
                    yield block.best(members, *lists[cluster], same, top)[0]

    none = F.lit(None).cast("long")
    dealt = candidates.select("block", F.lit(True).alias("candidate"), F.lit(-1).alias("cluster"),
                              F.col("vec_id").alias("anchor"), none.alias("positive"), "label",
                              none.alias("low"), none.alias("high"), "vector")
    asked = wanted.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(False).alias("candidate"),
                          "cluster", "anchor", "positive", "label", "low", "high", "vector")
    found = (dealt.unionByName(asked).repartitionByRange(blocks, "block")
             .sortWithinPartitions("block", F.desc("candidate"), "cluster")
             .mapInPandas(walk, "anchor long, positive long, found long, score long"))
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, clusters: int = CLUSTERS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hard negatives among ``rows`` (``vec_id``, ``embedding``, ``label``) for the rows where ``is_anchor`` holds.

    A score is the inner product of two vectors of whole numbers (see
    ``usable``, which also says which rows take part); it has to fit 64 bits.
    An anchor's positives are the first ``positives`` other rows of its label by
    score, of equal scores the smaller id.  For each of them the first
    ``negatives`` rows of other labels are returned that score between ``least``
    and ``most`` percent of the positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Every row is a candidate.  Only the cluster centres come from a sample, of
    at most ``SAMPLED_ANCHORS`` anchors; they decide how soon a walk ends, not what it finds.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield part.assign(vector=[np.asarray(v, "<i8").tobytes() for v in part["vector"]])

    spark = rows.sparkSession
    packed = stored(usable(rows).mapInPandas(pack, "vec_id long, label long, vector binary"), "vectors")
    blocks = max(packed.count() // block_rows + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    candidates = packed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    anchors = packed.where(is_anchor)
    sample = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_ANCHORS).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    centre = centres(_matrix(sample["vector"]), clusters)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if len(part):
                vectors = _matrix(part["vector"])
                width = min(vectors.shape[1], centre.shape[1])
                nearest = (_unit(vectors)[:, :width] @ centre[:, :width].T).argmax(axis=1)
                angle = [_angles(vectors[k:k + 1], centre[c])[0] for k, c in enumerate(nearest)]
                yield part.assign(cluster=nearest, angle=angle)

    placed = stored(anchors.mapInPandas(assign, "vec_id long, label long, vector binary, cluster int, angle double"),
                    "anchors")
    widths = {r[0]: r[1] + 1e-6 for r in placed.groupBy("cluster").agg(F.max("angle")).collect()}
    anchor = placed.select(F.col("vec_id").alias("anchor"), "label", "vector", "cluster")
    limit = F.lit((1 << 63) - 1)
    closest = stored(_search(candidates, anchor.withColumns({"positive": F.lit(0).cast("long"), "low": -limit, "high": limit}),
                             blocks, centre, widths, True, positives), "positives")
    pairs = closest.select("anchor", F.col("found").alias("positive"), F.col("score").alias("positive_score"))
    share = F.col("positive_score").cast("decimal(38,0)") / 100
    wanted = anchor.join(pairs, "anchor").withColumns(
        {"low": F.ceil(share * least).cast("long"), "high": F.floor(share * most).cast("long")}).where("low <= high")
    hard = _search(candidates, wanted, blocks, centre, widths, False, negatives)
    return hard.join(pairs, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
