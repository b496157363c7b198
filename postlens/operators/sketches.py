"""Bounded-memory summaries: heavy hitters by mergeable Misra-Gries counters.

Each task keeps at most ``k`` counters over its words (one Arrow batch at a
time, so memory is bounded by ``k`` plus one batch), the per-task summaries
are merged by a Spark aggregate on the word, and the merged summary is cut
back to ``k`` counters.  By the mergeable-summaries theorem the counters
under-count a word by at most ``(W - W_kept) / (k + 1)`` where ``W`` is the
number of words and ``W_kept`` the sum of the surviving counters; adding that
bound back gives an estimate ``n <= n_est <= n + W / (k + 1)``.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "word string, c long, total long"

# The per-task summariser runs in Python workers; ship this module's code with
# the task so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _cut(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest counter, keep positives."""
    if len(counts) <= k:
        return counts
    threshold = counts.nlargest(k + 1).iloc[-1]
    counts = counts - threshold
    return counts[counts > 0]


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            words = batch["word"]
            total += len(words)
            summary = _cut(summary.add(words.value_counts(), fill_value=0).astype("int64"), k)
        rows = pd.DataFrame({"word": summary.index.astype(object), "c": summary.values.astype("int64"),
                             "total": 0})
        stats = pd.DataFrame({"word": [None], "c": [0], "total": [total]})
        yield pd.concat([rows, stats], ignore_index=True)
    return run


def heavy_hitters(words: DataFrame, support: float, k: int, summary_path: str | None = None) -> DataFrame:
    """Words whose estimated count reaches ``support`` of all words: ``word, n_est``.

    Every word with a true count of at least ``support * W`` is listed and each
    estimate lies in ``[n, n + W / (k + 1)]``.  ``summary_path``, when given,
    receives the per-task summaries so the merge does not rerun the scan.
    """
    summaries = words.select("word").mapInPandas(_summarise(k), SUMMARY_SCHEMA)
    if summary_path:
        summaries.write.mode("overwrite").parquet(summary_path)
        summaries = words.sparkSession.read.schema(SUMMARY_SCHEMA).parquet(summary_path)
    total = summaries.agg(F.sum("total")).scalar()
    merged = summaries.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("c").alias("c"))
    # The (k+1)-th largest merged counter (0 when there are at most k): a
    # bounded top-(k+1), not a global sort.
    top = merged.orderBy(F.desc("c")).limit(k + 1)
    kth = top.agg(F.when(F.count(F.lit(1)) > k, F.min("c")).otherwise(F.lit(0))).scalar()
    kept = merged.select("word", (F.col("c") - kth).alias("c")).where(F.col("c") > 0)
    kept_total = F.coalesce(kept.agg(F.sum("c")).scalar(), F.lit(0))
    slack = F.floor((total - kept_total) / F.lit(k + 1))
    return (kept.select("word", (F.col("c") + slack).cast("long").alias("n_est"))
            .where(F.col("n_est") >= F.lit(support) * total))
