"""Approximate jobs hold their stated error bounds against exact answers."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.operators.sketches import heavy_hitters
from postlens.plans import words


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_heavy_hitter_bounds(spark, request, tables):
    root = request.getfixturevalue(tables)
    exact = {r.word: r.n for r in words.word_counts(spark, root).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in words.approx_top_words(spark, root).collect()}
    for word, n in exact.items():
        if n >= 0.005 * total:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= 0.0025 * total
        assert exact[word] <= est <= exact[word] + 0.001 * total


def test_heavy_hitters_with_few_counters_per_task(spark):
    # Skewed made-up stream over many partitions and few counters: the bound
    # n <= n_est <= n + W / (k + 1) must still hold.
    rows = [("hot",)] * 3000 + [("warm",)] * 800 + [(f"w{i % 997}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "word string").repartition(7)
    exact = Counter(r[0] for r in rows)
    total = len(rows)
    k = 49
    got = {r.word: r.n_est for r in heavy_hitters(df, 0.02, k).collect()}
    assert set(got) >= {w for w, n in exact.items() if n >= 0.02 * total}
    for word, est in got.items():
        assert exact[word] <= est <= exact[word] + total / (k + 1)


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, tables):
    root = request.getfixturevalue(tables)
    exact = words.word_counts(spark, root).count()
    est = words.approx_distinct_words(spark, root).first().n_distinct
    assert abs(est - exact) <= 0.05 * exact
    users = {r.day: r.n_users for r in words.approx_distinct_users_per_day(spark, root).collect()}
    from postlens.sources.tables import read_statuses
    from postlens.functions.time import utc_date
    s = read_statuses(spark, root)
    truth = {r.day: r.n for r in s.groupBy(utc_date(s.created_at).alias("day")).agg(
        F.count_distinct("user_id").alias("n")).collect()}
    assert set(users) == set(truth)
    for day, n in truth.items():
        assert abs(users[day] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_quantile_rank_bounds(spark, request, tables):
    root = request.getfixturevalue(tables)
    from postlens.functions.text import clean_text, split_words
    from postlens.operators.posts import distinct_posts
    from postlens.sources.tables import read_statuses

    posts = distinct_posts(read_statuses(spark, root).where(F.col("text").isNotNull()), ("lang", "text"))
    values = {}
    for r in posts.select("lang", F.size(split_words(clean_text(F.col("text")))).alias("t")).collect():
        values.setdefault(r.lang, []).append(r.t)
    for r in words.approx_post_length_quantiles(spark, root).collect():
        vals = sorted(values[r.lang])
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.lang, v)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1
