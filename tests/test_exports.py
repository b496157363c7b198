"""Written outputs: the text export folder holds exactly the exported lines, and
the backfill table is replaced, not appended, on a rerun."""

from __future__ import annotations

import os
from collections import Counter

from postlens.plans import enrichment


def test_text_export_folder(spark, scratch_dir, small):
    out = os.path.join(scratch_dir, "text")
    lines = enrichment.enriched_text_export(spark, small, out)
    written = Counter(r.value for r in spark.read.text(out).collect())
    # Lines may hold newlines from the post text, so compare joined content.
    expected = Counter()
    for r in lines.collect():
        for piece in r.line.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
            expected[piece] += 1
    assert written == expected
    assert all(r.line.startswith("Extract(") and r.line.endswith(")") for r in lines.collect())


def test_backfill_rerun_replaces(spark, scratch_dir, small):
    out = os.path.join(scratch_dir, "enriched")
    first = enrichment.enrich_backfill(spark, small, out).count()
    second = enrichment.enrich_backfill(spark, small, out).count()
    assert first == second == enrichment.enriched(spark, small).count()
