"""Repeated identifiers, column names with dots, reply cycles: no distinct content may get lost."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import chat, exact_dedup, simhash, vector_search, warc

# Made-up rows: identifier 1 carries two texts, one of them a copy; one row is there twice; two have no identifier.
LONG = " ".join(f"w{i}" for i in range(200))
ROWS = [(1, "only here", "a"), (1, "a copy", "b"), (0, "A copy", "c"), (5, LONG, "d"), (5, LONG, "d"),
        (None, "nameless", "e"), (None, "Nameless", "f")]
SCHEMA = "doc_id long, text string, `meta.url` string"


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_one_row_of_each_text_stays(spark, drop):
    left = drop(spark.createDataFrame(ROWS, SCHEMA).repartition(3))
    assert left.columns == ["doc_id", "text", "meta.url"]
    kept = [tuple(r) for r in left.collect()]
    assert Counter(r[1].lower() for r in kept) == Counter({"only here": 1, "a copy": 1, LONG: 1, "nameless": 1})
    assert (0, "A copy", "c") in kept and (1, "only here", "a") in kept


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_many_runs_merge_to_the_same_groups(spark, keep):
    texts = [f"text {i * i % 37}" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(70)  # three rounds
    best = max if keep == "largest" else min
    members = {t: [i for i, other in enumerate(texts) if other == t] for t in set(texts)}
    found = exact_dedup.exact_duplicates(docs, keep=keep)
    assert {tuple(r) for r in found.select("doc_id", "keep_id", "group_size", "kept").collect()} == {
        (i, best(members[t]), len(members[t]), i == best(members[t])) for i, t in enumerate(texts)}
    runs = spark.createDataFrame([(0, b"a", 1, (1, 2), 1)], "run int, digest binary, n_bytes int, "
                                 "best struct<a: int, b: int>, group_size long")
    plan = exact_dedup.merge_runs(runs, 9)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan


def test_every_payload_of_a_repeated_page_is_archived(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "<p>same"), (1, "u", "<p>other"), (2, "v", "<p>same")],
                                  "page_id long, url string, html string")
    warc.write_warc(pages, f"{scratch_dir}/a")
    records = warc.read_warc(spark, f"{scratch_dir}/a").select("record_type", "payload").collect()
    assert Counter(map(tuple, records)) == Counter(
        [("response", "<p>same"), ("response", "<p>other"), ("revisit", None)])


def test_reply_cycles_end(spark):
    # Made-up messages: 2 and 3 reply to each other, 4 to 3; 1 stands alone.
    rows = [("t", 1, None, "user", "start", 0.0), ("t", 2, 3, "user", "x", 0.0), ("t", 3, 2, "user", "y", 0.0),
            ("t", 4, 3, "user", "z", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    assert [r["leaf"] for r in chat.format_conversations(messages, branches=9).collect()] == [1]


def test_repeated_vectors_are_found_once(spark):
    data = np.random.default_rng(3).normal(size=(40, 6)).tolist()
    rows = [(i, v) for i, v in enumerate(data)]
    table = spark.createDataFrame(rows + rows[:20] + rows[:20], "vec_id long, embedding array<double>")
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, want = (vector_search.nearest(t, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
                   for t in (table, once))
    assert found == want and len(found) == 10
