"""Hard negatives for contrastive training, found exactly with multiway hyperplane trees.

A tree node has several split points far from each other, and every vector belongs to the nearest one.
For each split point the node stores the range of its distances to the vectors under
every sibling.  A search for scores within a window asks for vectors in an annulus around the query, and a
subtree is passed over where, for any split point, the annulus and the stored range cannot meet.  Leaves
are compared exactly, so nothing is missed.

One extra column makes all vectors equally long, which turns inner products into distances.
Each task builds the tree of one block of vectors and searches it for one block of queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.storage import stored

WAYS = 12  # split points of a node
LEAF = 512  # vectors compared without a further split
BLOCK = 1 << 16  # vectors of one tree
QUERIES = 1024  # queries that a task searches it for
SCALE = 256  # components are rounded down to multiples of one over this


def lengthened(vectors: np.ndarray, square: float) -> np.ndarray:
    """``vectors`` with one column more, which gives each the squared length ``square``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(square - (vectors**2).sum(1), 0))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


@dataclass
class Node:
    points: np.ndarray
    low: np.ndarray  # least distance from split point i to the vectors under child j
    high: np.ndarray
    children: list[Node | np.ndarray]  # a leaf is the numbers of its vectors


def build_tree(vectors: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Node | np.ndarray:
    """The tree over ``rows`` of the lengthened ``vectors``; equal vectors share a leaf of any size."""
    if len(rows) <= LEAF:
        return rows
    sample = vectors[rng.choice(rows, min(len(rows), 20 * WAYS), replace=False)]
    chosen = [0]
    reach = distances(sample, sample[:1])[:, 0]
    while len(chosen) < WAYS and reach.max() > 0:
        chosen.append(int(reach.argmax()))
        reach = np.minimum(reach, distances(sample, sample[chosen[-1:]])[:, 0])
    apart = distances(vectors[rows], sample[chosen])
    nearest = apart.argmin(1)
    groups = [nearest == j for j in range(len(chosen)) if (nearest == j).any()]
    if len(groups) == 1:
        return rows
    return Node(sample[chosen], np.array([apart[g].min(0) for g in groups]).T, np.array([apart[g].max(0) for g in groups]).T,
                [build_tree(vectors, rows[g], rng) for g in groups])


class Search:
    """The ``k`` best vectors for each query among those that ``wanted`` admits, with scores from ``low`` to ``high``."""

    def __init__(self, vectors: np.ndarray, wanted, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        self.vectors, self.wanted, self.queries, self.k = vectors, wanted, queries, k
        self.low, self.high = low.astype(float), high.astype(float)
        self.square = (vectors**2).sum(1).max(initial=0.0)
        self.top = np.full((len(queries), k), -np.inf)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, vectors and scores that may be among the best; all of the best are."""
        tree = build_tree(lengthened(self.vectors, self.square), np.arange(len(self.vectors)), np.random.default_rng(0))
        self._visit(tree, np.arange(len(self.queries)))
        return tuple(np.concatenate(part) for part in zip(*self.found)) if self.found else (np.zeros(0, int),) * 3

    def _visit(self, node: Node | np.ndarray, asking: np.ndarray) -> None:
        if isinstance(node, np.ndarray):
            for start in range(0, len(node), 4 * LEAF):
                self._compare(node[start:start + 4 * LEAF], asking)
            return
        queries = np.column_stack([self.queries[asking], np.zeros(len(asking))])
        apart = distances(queries, node.points)
        square = (queries**2).sum(1) + self.square
        order = np.argsort(apart.mean(0)[:len(node.children)])
        for child in order:
            # The annulus of the scores still wanted, a little wider than its rounded borders.
            least = np.maximum(self.low[asking], self.top[asking, 0])
            outer = np.sqrt(np.maximum(square - 2 * least, 0)) * (1 + 1e-6) + 1e-3
            inner = np.sqrt(np.maximum(square - 2 * self.high[asking], 0)) * (1 - 1e-6) - 1e-3
            near = np.maximum(apart - outer[:, None], inner[:, None] - apart)
            far = apart + outer[:, None]
            alive = ((node.low[:, child] <= far) & (node.high[:, child] >= near)).all(1) & (least <= self.high[asking])
            if alive.any():
                self._visit(node.children[child], asking[alive])

    def _compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        scores = self.queries[asking] @ self.vectors[rows].T
        fits = self.wanted(asking, rows) & (scores <= self.high[asking, None])
        fits &= scores >= np.maximum(self.low[asking], self.top[asking, 0])[:, None]
        query, row = np.nonzero(fits)
        if len(query):
            self.found.append((asking[query], rows[row], scores[query, row]))
            both = np.concatenate([self.top[asking], np.where(fits, scores, -np.inf)], axis=1)
            self.top[asking] = np.sort(np.partition(both, -self.k, axis=1)[:, -self.k:], axis=1)


# What names a query: an anchor, and for negatives one of its positives with its score (zeros for positives).
KEY = ("id", "positive_id", "positive_score")


def search_blocks(vectors: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of ``vectors`` (``id, label, vector``) for each of ``queries`` (with ``KEY, low, high`` too).

    ``same_label`` looks among the other rows with the query's label, otherwise among those with another one.
    Returns the ``KEY``, ``found, score`` and ``rank``, equal scores by the smaller id.
    """
    n, m = vectors.count(), queries.count()
    trees, askers = max(1, -(-n // BLOCK)), max(1, -(-m // QUERIES))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own)
        return df.select(*(F.col(c).alias(c) for c in df.columns), mine, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(data: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(data) or not len(asking):
            return pd.DataFrame({c: np.zeros(0, int) for c in (*KEY, "found", "score")})
        ids, labels, own, label = (c.to_numpy() for c in (data["id"], data["label"], asking["id"], asking["label"]))

        def wanted(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
            alike = labels[rows] == label[queries, None]
            return alike & (ids[rows] != own[queries, None]) if same_label else ~alike

        query, row, score = Search(np.stack(data["vector"]), wanted, np.stack(asking["vector"]),
                                   asking["low"].to_numpy(), asking["high"].to_numpy(), k).run()
        found = asking[[*KEY]].iloc[query].assign(found=ids[row], score=score.astype("int64"))
        return found.sort_values([*KEY, "score", "found"], ascending=[True] * 3 + [False, True]).groupby([*KEY]).head(k)

    found = (dealt(vectors, "tree", trees, "asker", askers).groupBy("tree", "asker")
             .cogroup(dealt(queries, "asker", askers, "tree", trees).groupBy("tree", "asker"))
             .applyInPandas(search, "id long, positive_id long, positive_score long, found long, score long"))
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """Rows of another label that are nearly as close to an anchor as its positives.

    Anchors are the rows that ``anchors`` selects, and their positives the best ``positives`` other rows of the same
    label.  For each pair the best ``negatives`` rows of other labels are returned whose score is between the two
    percentages ``window`` of the positive's: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Scores are inner products of the components times ``SCALE``, rounded down, exact up to 2^53;
    equal ones go by the smaller id.  Rows without an id or a label, with a NULL vector or one holding a NULL or
    non-finite component, and vectors of another length than most take no part.  Rows that repeat an id count once.
    """
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(anchors, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (width["width"] if width else 0)).select(
        "id", "label", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")).alias("vector"), "asks")
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("r")).select("id", "r.*"), "vectors")
    data, asking = rows.select("id", "label", "vector"), rows.where("asks").drop("asks")

    zero = F.lit(0).cast("long")
    anyone = {"positive_id": zero, "positive_score": zero, "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    best = stored(search_blocks(data, asking.withColumns(anyone), positives, same_label=True).select(
        "id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score, (least, most) = F.col("positive_score"), window
    pairs = asking.join(best, "id").withColumns({
        "low": F.ceil(score * least / 100).cast("double"), "high": F.floor(score * most / 100).cast("double")})
    return search_blocks(data, pairs.where("low <= high"), negatives, same_label=False).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
