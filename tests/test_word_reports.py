"""Reports on words, over small hand-worked tables."""

from __future__ import annotations

import datetime as dt

from postlens import schemas
from postlens.plans import words


def _tables(spark, folder: str) -> str:
    def post(day: int, text: str | None):
        row = dict.fromkeys(schemas.TABLES["statuses"].names)
        return row | {"post_id": day, "created_at": dt.datetime(2026, 3, day, 12), "text": text}

    # Made-up posts on days 1, 2 and 4.
    posts = [post(1, "the red red fox"), post(2, "the blue fox fox"), post(2, "Blue sky"), post(2, None), post(4, "new day")]
    spark.createDataFrame(posts, schemas.TABLES["statuses"]).write.parquet(f"{folder}/statuses.parquet")
    spark.createDataFrame([("the",), ("The",), ("don't",), ("the",), ("sky",)], "word string").write.parquet(
        f"{folder}/stop_words.parquet")
    return folder


def test_stop_list_coverage_and_trending_words(spark, scratch_dir):
    root = _tables(spark, scratch_dir)
    assert {tuple(r) for r in words.stop_list_coverage(spark, root).collect()} == {
        ("the", 2), ("The", 0), ("don't", 0), ("sky", 1)}
    # Day 2 follows day 1; day 4 follows a day without words.
    day = dt.date(2026, 3, 2)
    assert sorted(tuple(r) for r in words.trending_words(spark, root).collect()) == [
        (day, 1, "blue", 2, 2), (day, 2, "fox", 2, 1)]
