"""Approximate nearest neighbours by largest inner product.

Vectors are filed in lists around centroids.  A query scans the lists nearest to
it, a block of (randomly rotated) columns at a time: after a rotation every
block carries its share of a distance, so a partial distance that is already
too large for its number of columns rules a candidate out with high confidence,
and most candidates are given up after the first block.  What survives is scored
exactly on the original vectors.

A query's nearest list comes first; each later round of lists gets the score to beat and
returns nothing below it, so the work of merging stays with the number of queries.

How many lists a query scans is measured on the table itself: some of the queries
are answered by brute force, and lists are added until enough of those true
neighbours are found.

One extra column makes all vectors equally long, which turns the largest inner
product into the smallest distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.sampling import fixed_order
from postlens.llm.storage import stored

SAMPLE = 20_000  # vectors the centroids are fitted on, at most
LIST_SIZE = 1024  # vectors per list, on average
MAX_LISTS = 4096
RECALL = 0.9  # share of the true neighbours to find
TRIALS = 200  # queries answered by brute force, at most, to measure it
ROUND = 4  # each round scans up to this many times the lists scanned before it
BLOCK = 2048  # vectors, or queries, of one list that a task holds at a time
COLUMNS = (16, 32, 48)  # columns read before each test
CONFIDENCE = 2.1  # in the test partial <= share * bound * (1 + CONFIDENCE / sqrt(columns))^2


def usable(vector: Column) -> Column:
    """True for vectors that are not NULL, empty or zero and hold finite numbers only."""
    value = vector.cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def lengthened(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """``vectors`` with a column more that makes all as long as ``longest`` (None: a zero, for queries)."""
    rest = np.zeros(len(vectors))
    if longest is not None:
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)


def fit_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """A few rounds of k-means."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(8):
        nearest = _distances(sample, centres).argmin(1)
        for i in range(len(centres)):
            if len(mine := sample[nearest == i]):
                centres[i] = mine.mean(0)
    return centres


def best(ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray, query: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` of ``rows`` with the largest inner products, ties to the smaller id, and these products."""
    scores = (vectors[rows] * query).sum(1)
    if len(rows) > k:
        high = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[high], scores[high]
    order = np.lexsort((ids[rows], -scores))[:k]
    return rows[order], scores[order]


def scan(ids: np.ndarray, vectors: np.ndarray, own: int, query: np.ndarray, rotated: np.ndarray,
         rotated_query: np.ndarray, k: int, confidence: float = CONFIDENCE,
         least: float = -np.inf, longest: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of one block for one query, none below the score ``least``: rows and exact inner products.

    ``longest`` is the common length of the lengthened vectors.  ``rotated`` holds the lengthened, rotated vectors by column.  With an infinite
    ``confidence`` no neighbour is missed.
    """
    rows = np.flatnonzero(ids != own)
    width, done = len(rotated), 0
    partial = np.zeros(len(ids))
    # On vectors of one length a score to reach is a distance to keep.
    bound = (query**2).sum() + longest**2 - 2 * least
    for upto in (*(c for c in COLUMNS if c < width), width):
        partial[rows] += ((rotated[done:upto, rows] - rotated_query[done:upto, None])**2).sum(0)
        done = upto
        if upto == min(COLUMNS[0], width) and len(rows) > k:
            # The nearest so far set the distance to beat: that of the k-th best exact score.
            seeds = rows[np.argpartition(partial[rows], k - 1)[:k]]
            bound = min(bound, ((rotated[:, seeds] - rotated_query[:, None])**2).sum(0).max())
        # A partial distance above the whole bound rules a candidate out for certain.
        share = min(1.0, done / width * (1 + confidence / np.sqrt(done))**2) if done < width else 1.0
        rows = rows[partial[rows] <= bound * share * (1 + 1e-9) + 1e-12]
    rows, scores = best(ids, vectors, rows, query, k)
    return rows[scores >= least], scores[scores >= least]


def probes_needed(places: np.ndarray, recall: float) -> int | None:
    """The fewest lists to scan for ``recall``, with two standard errors to spare; None if no number is enough.

    ``places`` has a row per query and a column per true neighbour: how many
    lists are nearer to the query than the neighbour's, infinite if the scan misses it.
    """
    for probes in np.unique(places[np.isfinite(places)]).astype(int) + 1:
        found = np.nanmean(np.where(np.isnan(places), np.nan, places < probes), axis=1)
        if found.mean() - 2 * found.std() / np.sqrt(len(found)) >= recall:
            return int(probes)
    return None


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``queries`` selects.

    Returns ``query_id, rank, vec_id, score``, ties to the smaller id; a row is
    no neighbour of its own.  At least ``recall`` of the true neighbours are found,
    as measured on up to ``TRIALS`` of the queries.  An id asks once and is found once, however
    many rows repeat it; of different vectors under one id any may be the one compared.  Rows without an id, unusable
    vectors (see ``usable``) and vectors of another length than most take no part.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    sizes = rows.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("n"), F.max(norm(F.col("vector"))).alias("longest")).orderBy(F.desc("n"), "width").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, count, longest = sizes["width"], sizes["n"], sizes["longest"]
    rows = rows.where(F.size("vector") == width)
    sample = np.array([r["vector"] for r in rows.orderBy(fixed_order("id")).limit(SAMPLE).select("vector").collect()])
    centres = fit_centroids(lengthened(sample, longest), min(MAX_LISTS, max(1, count // LIST_SIZE)))

    def file(batches):
        for batch in batches:
            yield batch.assign(list=_distances(lengthened(np.stack(batch["vector"]), longest), centres).argmin(1))

    filed = stored(rows.mapInPandas(file, "id long, vector array<double>, asks boolean, list int"), "filed")
    probes, confidence = measured_effort(filed, centres, longest, k, recall)

    def ask(batches):
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start:start + 1024]
                yield part.assign(probed=list(nearest_lists(np.stack(part["vector"]), centres)[:, :probes]))

    asked = stored(filed.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
                   .mapInPandas(ask, "id long, vector array<double>, probed array<int>"), "asked")
    found, done = None, 0
    while done < probes:
        upto = max(1, ROUND * done)
        now = asked.select("id", "vector", F.explode(F.slice("probed", done + 1, upto - done)).alias("list"))
        if found is None:
            now = now.withColumn("least", F.lit(float("-inf")))
        else:
            least = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
            now = now.join(least, "id", "left").fillna({"least": float("-inf")})
        more = search_lists(filed, now, longest, k, confidence)
        found = stored(top(more if found is None else found.drop("rank").unionByName(more), k), "found")
        done = upto
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_lists(queries: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each query all lists, nearest first."""
    return np.argsort(_distances(lengthened(queries, None), centres), axis=1, kind="stable")


def top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    if "list" not in found.columns:
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def measured_effort(filed: DataFrame, centres: np.ndarray, longest: float, k: int, recall: float) -> tuple[int, float]:
    """The number of lists to scan, and the confidence to scan them with, that reach ``recall`` on this table.

    Up to ``TRIALS`` queries are compared with all vectors.  The lists that hold
    their true neighbours are then scanned, to see which of them a search would return.
    """
    trials = {r["id"]: np.array(r["vector"])
              for r in filed.where("asks").orderBy(fixed_order("id", 1)).limit(TRIALS).select("id", "vector").collect()}
    if not trials:
        return 1, CONFIDENCE

    def compare(batches):
        for batch in batches:
            ids, data, lists = batch["id"].to_numpy(), np.stack(batch["vector"]), batch["list"].to_numpy()
            for own, query in trials.items():
                rows, scores = best(ids, data, np.flatnonzero(ids != own), query, k)
                yield pd.DataFrame({"query_id": own, "vec_id": ids[rows], "score": scores, "list": lists[rows]})

    true = top(filed.select("id", "vector", "list").mapInPandas(
        compare, "query_id long, vec_id long, score double, list int"), k).collect()
    if not true:
        return 1, CONFIDENCE
    place = {own: np.argsort(order) for own, order in zip(trials, nearest_lists(np.stack(list(trials.values())), centres))}
    # The search ends with the score of the last true neighbour as the one to reach.
    least = {own: min(r["score"] for r in true if r["query_id"] == own) for own in {r["query_id"] for r in true}}
    asked = filed.sparkSession.createDataFrame(
        [(own, trials[own].tolist(), at, least[own]) for own, at in sorted({(r["query_id"], r["list"]) for r in true})],
        "id long, vector array<double>, list int, least double")
    wanted = filed.sparkSession.createDataFrame([(r["query_id"], r["vec_id"]) for r in true], "query_id long, vec_id long")
    seen = {tuple(r) for r in search_lists(filed, asked, longest, k, CONFIDENCE)
            .join(F.broadcast(wanted), ["query_id", "vec_id"]).select("query_id", "vec_id").collect()}
    exact = np.full((len(trials), k), np.nan)
    scanned = exact.copy()
    line = {own: i for i, own in enumerate(trials)}
    for r in true:
        at = line[r["query_id"]], r["rank"] - 1
        exact[at] = place[r["query_id"]][r["list"]]
        scanned[at] = exact[at] if (r["query_id"], r["vec_id"]) in seen else np.inf
    if probes := probes_needed(scanned, recall):
        return probes, CONFIDENCE
    return probes_needed(exact, recall) or len(centres), np.inf


def search_lists(filed: DataFrame, asked: DataFrame, longest: float, k: int, confidence: float) -> DataFrame:
    """The ``k`` best of every block of the lists that ``asked`` (``id, vector, list, least``) names: ``query_id, vec_id, score``.

    Nothing below a query's ``least`` score is returned.
    """
    # Large lists, and lists with many queries, are split into blocks; every pair of blocks is a task's work.
    parts = (filed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
             .join(asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("askers")), "list"))

    def dealt(df: DataFrame, own: str, other: str, *columns: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        return df.join(F.broadcast(parts), "list").select(
            *(F.col(c).alias(c) for c in ("id", "vector", *columns, "list")), mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            left = left.drop_duplicates("id")
            ids, data = left["id"].to_numpy(), np.stack(left["vector"])
            asking = np.stack(right["vector"])
            width = data.shape[1] + 1
            turn = np.linalg.qr(np.random.default_rng(0).standard_normal((width, width)))[0]
            by_column = np.ascontiguousarray((lengthened(data, longest) @ turn).T)
            turned = lengthened(asking, None) @ turn
            for own, query, rotated_query, least in zip(right["id"], asking, turned, right["least"]):
                near, scores = scan(ids, data, own, query, by_column, rotated_query, k, confidence, least, longest)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["list", "blocks", "askers"]
    return (dealt(filed, "blocks", "askers").groupBy(*key)
            .cogroup(dealt(asked, "askers", "blocks", "least").groupBy(*key))
            .applyInPandas(search, "query_id long, vec_id long, score double"))
