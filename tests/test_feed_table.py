"""The stored table of enriched posts: any landing order, restarts and merges give the same posts."""

from __future__ import annotations

import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions.json import whole_document
from postlens.sinks.batches import merge_batches, read_batches, segments
from postlens.sources.wordlists import lexicon_of, stop_list_of
from postlens.streaming import feed_table, jobs


def status(post_id: int, text: str | None, lang: str = "en", **more) -> str:
    """A made-up feed line."""
    return json.dumps({"id": post_id, "user": {"id": 1}, "text": text, "lang": lang} | more)


def notice(post_id: int) -> str:
    return json.dumps({"delete": {"status": {"id": post_id}}})


LINES = [status(1, "the good day"), status(2, "bad"), status(1, "later copy"), notice(2), status(2, "bad again"),
         notice(3), status(3, "too late"), status(4, "hola", "es"), status(4, "now English"), status(5, None), " \r", '{"id": 9',
         status(6, "x") + "]", status(7, "y") + "] junk", status(8, "a") + "],[" + status(9, "b"), status(1, "z") + "}",
         json.dumps({"limit": {"track": 1}})]
# Worked by hand: 2 and 3 are deleted, 4 is first seen in English on its second line, 5 has no text.
POSTS = {1: ("the good day", "good day", "positive"), 4: ("now english", "now english", "neutral"), 5: (None, None, None)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_landing_order_gives_the_same_table(spark, scratch_dir, seed):
    stop, lexicon = stop_list_of(spark, ["the"]), lexicon_of(spark, {"good": 1, "bad": -1})
    rows = [(i, None, line) for i, line in enumerate(LINES)]
    random.Random(seed).shuffle(rows)
    landing, table, checkpoint = (os.path.join(scratch_dir, d) for d in ("landing", "table", "checkpoint"))
    for part in range(0, len(rows), 4):  # every part lands in files of its own and is read by a new run
        spark.createDataFrame(rows[part:part + 4], schemas.STATUS_JSON).write.mode("append").parquet(landing)
        jobs.run_until_idle(feed_table.start_feed_table(spark, landing, stop, lexicon, table, checkpoint, jobs.REPLAY_TRIGGER,
                                                        max_files_per_trigger=1 + seed % 2, merge_every=3))
        merge_batches(spark, f"{table}/posts", combine=feed_table.combined)
    found = feed_table.read_feed_table(spark, table).collect()
    assert {r["post_id"]: (r["text"], r["stop_word_removed_text"], r["sentiment"]) for r in found} == POSTS
    assert len(found) == len(POSTS) and found[0]["created_at"] is None
    assert sorted(r["line_id"] for r in feed_table.read_quarantine(spark, table).collect()) == [11, 12, 13, 14, 15]


def test_plain_text_files_feed_the_table(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.json"), "w", encoding="utf-8") as file:
        file.write("\n".join([status(1, "hi"), notice(2), status(2, "gone"), '{"id": ']))
    jobs.run_until_idle(feed_table.start_feed_table(
        spark, jobs.read_feed_lines(spark, landing), stop_list_of(spark, []), lexicon_of(spark, {"x": 1}),
        f"{scratch_dir}/table", f"{scratch_dir}/checkpoint", jobs.REPLAY_TRIGGER))
    assert [(r["post_id"], r["text"]) for r in feed_table.read_feed_table(spark, f"{scratch_dir}/table").collect()] == [(1, "hi")]
    assert feed_table.read_quarantine(spark, f"{scratch_dir}/table").count() == 1


def test_only_whole_documents_count(spark):
    good = ['{"id": 1}', ' {"id": 1} \r', '{"id": 1, "geo": 5}']
    bad = ['{"id": 1}]', '{"id": 1}] junk', '{"id": 1}],[{"id": 2}', '{"id": 1}}', '{"id": 1},"y":{"id": 2}', '{"id": 1}, {"id": 2}',
           '{"id": 1} x', '{"id": 1', '{"id": 1},', "", "null"]
    df = spark.createDataFrame([(v,) for v in good + bad], "value string")
    read = df.where(whole_document(F.col("value"), schemas.STATUS_DOCUMENT)["id"] == 1)
    assert {r["value"] for r in read.collect()} == set(good)


def test_merges_keep_every_row_once(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")

    def write(batch: int, *values: int) -> None:
        spark.createDataFrame([(v,) for v in values], "v int").write.mode("overwrite").parquet(f"{root}/batch_id={batch}")

    def rows() -> Counter:
        return Counter(r["v"] for r in read_batches(spark, root, "v int").collect())

    assert rows() == Counter()
    for batch in range(5):
        write(batch, batch, 7)
    want = rows()
    assert want == Counter({0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 7: 5})
    merge_batches(spark, root)
    assert rows() == want and [(s.first, s.last, s.n_files) for s in segments(spark, root)] == [(0, 4, 1)]
    write(4, 4, 7)  # a replayed batch
    assert rows() == want
    write(5, 5)
    merge_batches(spark, root)
    os.remove(os.path.join(root, "merged=0-5", "_SUCCESS"))  # as if the merge had broken off
    assert rows() == want + Counter([5]) and len(segments(spark, root)) == 2
    merge_batches(spark, root)
    assert rows() == want + Counter([5]) and len(segments(spark, root)) == 1
    merge_batches(spark, root)
    assert len(segments(spark, root)) == 1
