"""Physical plan shape: filters reach the scan, only needed columns are read,
enrichment needs no shuffle and no Python, counting shuffles once after a
partial aggregate."""

from __future__ import annotations

import re

from postlens.operators import words as W
from postlens.operators.enrich import enrich_posts
from postlens.sources.tables import read_statuses
from postlens.sources.wordlists import read_lexicon, read_stop_list

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_needs_no_shuffle_and_no_python(spark, small):
    df = enrich_posts(read_statuses(spark, small), read_stop_list(spark, small), read_lexicon(spark, small))
    plan = _plan(df)
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in plan
    assert "user_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_word_counts_shuffle_once_after_partial_aggregation(spark, small):
    df = W.word_counts(read_statuses(spark, small), read_stop_list(spark, small))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning(word") == 1
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(word")
    assert "ReadSchema: struct<text:string>" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_reports_shuffle_no_texts(spark, small):
    from postlens.plans import profiles, scorer

    for report in (profiles.daily_sentiment, profiles.link_cut_loss, profiles.post_length_by_language,
                   profiles.sentiment_words, scorer.scorer_agreement):
        aggregates = [line for line in report(spark, small)._jdf.queryExecution().optimizedPlan().toString().split("\n")
                     if "Aggregate [post_id" in line]
        assert aggregates and not any(re.search(r"\btext#", line) for line in aggregates), aggregates
