"""The command-line runner finds every ready-made job and runs one."""

from __future__ import annotations

import os

from postlens.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    assert {"word_counts", "enrich_backfill", "train_intent_model", "top_words"} <= set(found)
    assert "fit_intent_model" not in found  # returns a tuple, not a DataFrame


def test_runs_a_job_to_parquet(spark, scratch_dir, small):
    out = os.path.join(scratch_dir, "top")
    main(["top_words", small, "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
