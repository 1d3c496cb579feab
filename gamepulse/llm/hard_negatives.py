"""Hard negatives: for an anchor and a row of its kind, the rows of other kinds that come closest.

All inner products above a threshold are found as in L2AP. An inverted index holds, for each slice of
dimensions, the values of the vectors there, in descending order of the vectors' length up to that slice.
By the Cauchy-Schwarz inequality, a vector that is too short up to a slice can't reach the threshold with
what comes before it, so a list is read only as far as those lengths matter and the rest is left out.
Partial scores are summed from the last slice to the first; vectors that can't reach the threshold any
more, whatever the remaining dimensions hold, are dropped. A search begins with a high threshold and
lowers it until the windows of scores that it has to fill are full.

Anchors and rows meet in blocks of bounded size. A block returns no more than the rows asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gamepulse.llm.common import written
from gamepulse.llm.vector_search import matrix

ANCHOR_BLOCK, ROW_BLOCK = 10_000, 20_000
#: Dimensions in one list of the index.
SLICE = 16
#: Anchors that are searched together, and rows of a block that suggest the first thresholds.
TOGETHER, FEW = 64, 256
#: A negative's score lies between these hundredths of the positive's.
LEAST, MOST = 30, 90
PAIR = "anchor_id bigint, vec_id bigint, score double"
TRIPLE = "anchor_id bigint, positive_id bigint, positive_score double, vec_id bigint, score double"

Rows = tuple[np.ndarray, np.ndarray]  # places in a block, and their scores


class Window(NamedTuple):
    """Least and greatest score of the rows that are wanted, and the positive that asks for them."""

    least: float = -np.inf
    most: float = np.inf
    positive_id: int = -1
    positive_score: float = np.nan


class SliceIndex:
    """Inverted index of a block of vectors, by slices of dimensions."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.ends = [*range(SLICE, vectors.shape[1], SLICE), vectors.shape[1]]
        squares = np.cumsum(vectors ** 2, axis=1)
        self.lengths = np.sqrt(squares[:, [end - 1 for end in self.ends]]).T
        self.order = np.argsort(-self.lengths, axis=1, kind="stable")
        begins = [0, *self.ends[:-1]]
        self.values = [vectors[order, begin:end] for order, begin, end in zip(self.order, begins, self.ends, strict=True)]
        self.slices = [slice(begin, end) for begin, end in zip(begins, self.ends, strict=True)]
        self.longest = self.lengths[-1].max(initial=0.0)

    def at_least(self, queries: np.ndarray, thresholds: np.ndarray) -> list[Rows]:
        """For each query, all vectors whose inner product with it reaches its threshold, up to rounding."""
        reach = np.sqrt(np.cumsum(queries ** 2, axis=1))[:, [end - 1 for end in self.ends]].T
        least = thresholds - 1e-9 * (1 + reach[-1] * self.longest)  # less by more than rounding can add up to
        partial = np.zeros((len(self.vectors), len(queries)))
        rest = self.lengths[-1][:, None] * reach[-1]  # what the dimensions not yet read can add
        for step in range(len(self.ends) - 1, -1, -1):
            order, lengths = self.order[step], self.lengths[step]
            shortest = np.min(least / np.maximum(reach[step], 1e-300))
            rows = order[:np.searchsorted(-lengths[order], -shortest, "right")]
            still_open = (partial[rows] + rest[rows] >= least).any(1)
            rows = rows[still_open]
            partial[rows] += self.values[step][:len(still_open)][still_open] @ queries[:, self.slices[step]].T
            rest[rows] = self.lengths[step - 1][rows, None] * reach[step - 1] if step else 0.0
        query, found = np.nonzero((partial + rest >= least).T)
        scores = np.einsum("ij,ij->i", self.vectors[found], queries[query])
        above = scores >= least[query]
        ends = np.cumsum(np.bincount(query[above], minlength=len(queries)))[:-1]
        return list(zip(np.split(found[above], ends), np.split(scores[above], ends), strict=True))


class Search:
    """Fills the windows of anchors with the k best fitting rows of one block.

    ``windows`` gives an anchor's windows: the least and greatest score of each. ``fits`` says which rows,
    given by ids and labels, an anchor can have.
    """

    def __init__(self, block: pa.Table, k: int, windows: Callable[[dict], list[Window]],
                 fits: Callable[[dict, np.ndarray, np.ndarray], np.ndarray]):
        self.ids, self.labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        self.index = SliceIndex(matrix(block["vector"]))
        self.k, self.windows, self.fits = k, windows, fits

    def best(self, anchor: dict, rows: Rows, window: Window) -> Rows:
        """The best of the given rows; of equal scores, those with the least ids."""
        places, scores = rows
        inside = (scores >= window.least) & (scores <= window.most) & self.fits(anchor, self.ids[places], self.labels[places])
        order = np.lexsort((self.ids[places[inside]], -scores[inside]))[:self.k]
        return places[inside][order], scores[inside][order]

    def thresholds(self, anchor: dict, scores: np.ndarray) -> list[float]:
        """Falling thresholds, from the scores of a few rows: their best, their k-th best, and the windows' ends."""
        found = [(window, self.best(anchor, (np.arange(len(scores)), scores), window)[1]) for window in self.windows(anchor)]
        return [min(own[place] if place < len(own) else window.least for window, own in found)
                for place in (0, self.k - 1, self.k)]

    def run(self, anchors: pa.Table) -> Iterator[tuple[dict, Window, np.ndarray, np.ndarray]]:
        """Anchor, window, ids and scores of everything found."""
        queries, known = matrix(anchors["vector"]), anchors.drop_columns("vector").to_pylist()
        few = self.index.vectors[:FEW].T
        for begin in range(0, len(known), TOGETHER):
            waiting = [at for at in range(begin, min(begin + TOGETHER, len(known))) if self.windows(known[at])]
            levels = {at: self.thresholds(known[at], queries[at] @ few) for at in waiting}
            while waiting:
                least = np.array([levels[at].pop(0) for at in waiting])
                results = self.index.at_least(queries[waiting], least)
                missing = []
                for at, threshold, rows in zip(waiting, least, results, strict=True):
                    found = [(window, *self.best(known[at], rows, window)) for window in self.windows(known[at])]
                    if all(len(scores) == self.k or threshold <= window.least for window, _, scores in found):
                        yield from ((known[at], window, self.ids[places], scores) for window, places, scores in found)
                    else:
                        missing.append(at)
                waiting = missing


def positives_in_block(anchors: pa.Table, block: pa.Table, k: int) -> Iterator[tuple]:
    """The k best rows of each anchor's label in the block."""
    search = Search(block, k, lambda anchor: [Window()],
                    lambda anchor, ids, labels: (labels == anchor["label"]) & (ids != anchor["anchor_id"]))
    for anchor, _, ids, scores in search.run(anchors):
        yield np.full(len(ids), anchor["anchor_id"]), ids, scores


def negatives_in_block(anchors: pa.Table, block: pa.Table, k: int) -> Iterator[tuple]:
    """The k best rows of other labels in the block within the window of each anchor's positives."""
    def windows(anchor: dict) -> list[Window]:
        # A positive with a negative score has no window.
        return [Window(LEAST * own["score"] / 100, MOST * own["score"] / 100, own["vec_id"], own["score"])
                for own in anchor["positives"] if own["score"] >= 0]

    search = Search(block, k, windows, lambda anchor, ids, labels: labels != anchor["label"])
    for anchor, window, ids, scores in search.run(anchors):
        yield (np.full(len(ids), anchor["anchor_id"]), np.full(len(ids), window.positive_id),
               np.full(len(ids), window.positive_score), ids, scores)


def _searched(anchors: DataFrame, rows: DataFrame, search: Callable[..., Iterator[tuple]], k: int, schema: str) -> DataFrame:
    """What ``search`` finds for every block of anchors in every block of rows."""
    names = [column.split()[0] for column in schema.split(", ")]
    anchor_blocks, row_blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1, -(-rows.count() // ROW_BLOCK) or 1

    def dealt(table: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(search(left, right, k)) if left.num_rows and right.num_rows else []
        columns = [np.concatenate(part) for part in zip(*found, strict=True)] if found else [
            np.empty(0, float if name.endswith("score") else np.int64) for name in names]
        return pa.table(dict(zip(names, columns, strict=True)))

    keys = ["dimensions", "anchor_block", "row_block"]
    return (dealt(anchors, "anchor_id", "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(*keys)
            .cogroup(dealt(rows, "vec_id", "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*keys))
            .applyInArrow(meet, schema))


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = W.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def comparable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, vec_id: str = "vec_id",
                   label: str = "label", vector: str = "vector") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the other rows of its label with the greatest inner products. For each of
    them, the negatives are the rows of other labels whose inner product with the anchor is between 30 %
    and 90 % of the positive's, greatest first. Ties go to the smaller vec_id.

    Labels are whole numbers. Rows without an id, a label or a vector, or with a component that is missing or not finite,
    take no part, and vectors of different sizes are never compared. Of rows that repeat an id, the one with the least label
    and vector counts. Positives with a negative score have no negatives. Without anchors the result is empty.
    """
    known = (rows.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & comparable(F.col(vector)))
             .select(F.col(vec_id).cast("bigint").alias("vec_id"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
                     F.struct(F.col(label).cast("bigint").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
                     .alias("row"))
             .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")))
    known = written(known.select("vec_id", "is_anchor", "row.*", F.size("row.vector").alias("dimensions")), "vectors")
    anchors = known.filter("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector", "dimensions")
    table = known.drop("is_anchor")

    near = _ranked(_searched(anchors, table, positives_in_block, positives, PAIR), ["anchor_id"], positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    paired = written(anchors.join(near, "anchor_id"), "anchors")
    found = _ranked(_searched(paired, table, negatives_in_block, negatives, TRIPLE), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
