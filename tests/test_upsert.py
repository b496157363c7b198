"""Keyed upsert: reruns and re-deliveries leave one row per key, in any order of pieces."""

from __future__ import annotations

import os
from collections import Counter

from postlens.sinks.writers import read_upserted, upsert_by_key


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_merging_is_idempotent_and_order_free(spark, scratch_dir):
    # Made-up keyed rows; key 2 is delivered twice with equal content.
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (4, "d")]
    df = spark.createDataFrame(rows, "post_id long, v string")
    once = os.path.join(scratch_dir, "once")
    upsert_by_key(spark, df, once, "post_id")
    upsert_by_key(spark, df, once, "post_id")
    pieces = os.path.join(scratch_dir, "pieces")
    for part in (rows[3:], rows[:2], rows[1:4]):
        upsert_by_key(spark, spark.createDataFrame(part, "post_id long, v string"), pieces, "post_id")
    expected = Counter([(1, "a"), (2, "b"), (3, "c"), (4, "d")])
    assert _rows(read_upserted(spark, once)) == expected
    assert _rows(read_upserted(spark, pieces)) == expected


def test_new_key_inserted_existing_replaced(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    upsert_by_key(spark, spark.createDataFrame([(1, "old"), (2, "keep")], "post_id long, v string"), target, "post_id")
    upsert_by_key(spark, spark.createDataFrame([(1, "new"), (3, "add")], "post_id long, v string"), target, "post_id")
    assert _rows(read_upserted(spark, target)) == Counter([(1, "new"), (2, "keep"), (3, "add")])


def test_partitioned_merge_rewrites_touched_partitions_only(spark, scratch_dir):
    import glob

    schema = "post_id long, v string, day string"
    target = os.path.join(scratch_dir, "parts")
    upsert_by_key(spark, spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2"), (3, "c", None)], schema),
                  target, "post_id", partition_col="day")
    untouched = sorted(glob.glob(os.path.join(target, "*", "day=d2", "*.parquet")))
    # Key 1 moves from d1 to d3; key 4 is new in d1; the NULL partition is not touched.
    out = upsert_by_key(spark, spark.createDataFrame([(1, "a2", "d3"), (4, "d", "d1")], schema),
                        target, "post_id", partition_col="day")
    merged = _rows(out)
    assert merged == Counter([(1, "a2", "d3"), (2, "b", "d2"), (3, "c", None), (4, "d", "d1")])
    assert sorted(glob.glob(os.path.join(target, "*", "day=d2", "*.parquet"))) == untouched
    again = upsert_by_key(spark, spark.createDataFrame([(1, "a2", "d3"), (4, "d", "d1")], schema),
                          target, "post_id", partition_col="day")
    assert _rows(again) == merged


def test_key_that_empties_its_partition_moves(spark, scratch_dir):
    schema = "post_id long, v string, day string"
    target = os.path.join(scratch_dir, "moved")
    for rows in ([(1, "a", "d1"), (2, "b", "d2")], [(1, "a2", "d3")], []):
        out = upsert_by_key(spark, spark.createDataFrame(rows, schema), target, "post_id", partition_col="day")
    assert _rows(out) == Counter([(1, "a2", "d3"), (2, "b", "d2")])
