"""Running word counts: expiring snapshots, and totals carried over to another number of partitions."""

from __future__ import annotations

import os

import pytest

from postlens import schemas
from postlens.sources.wordlists import stop_list_of
from postlens.streaming import jobs
from postlens.streaming.progress import BatchTimes, read_batch_times
from postlens.streaming.rescale import carry_word_counts


@pytest.fixture()
def feed(spark, scratch_dir):
    """Lands made-up posts, one file per call."""
    landing, posts = os.path.join(scratch_dir, "landing folder"), iter(range(100))

    def land(*texts: str) -> str:
        rows = [(next(posts), None, None, 1, "en", t, None, None, None, None) for t in texts]
        spark.createDataFrame(rows, schemas.STATUSES).coalesce(1).write.mode("append").parquet(landing)
        return landing
    return land


def totals(df) -> dict:
    return {r["word"]: r["n"] for r in df.collect()}


def test_latest_snapshots_stay_across_restarts(spark, scratch_dir, feed):
    stop, out, ckpt = stop_list_of(spark, []), f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    with pytest.raises(ValueError, match="no batch"):
        jobs.last_snapshot(spark, out)
    for i in range(7):
        landing = feed(f"day word{chr(97 + i)}")
        if i % 3 == 2 or i == 6:  # several files for one run, then a restart
            jobs.run_until_idle(jobs.start_word_counts(spark, landing, stop, out, ckpt, jobs.REPLAY_TRIGGER,
                                                       max_files_per_trigger=1, keep=3))
    kept = jobs.read_snapshots(spark, out, 3)
    assert {(r["batch_id"], r["n"]) for r in kept.where("word = 'day'").collect()} == {(4, 5), (5, 6), (6, 7)}
    assert totals(jobs.last_snapshot(spark, out)) == {"day": 7} | {f"word{c}": 1 for c in "abcdefg"}
    assert len(os.listdir(out)) == 4  # three and the one that is written next


@pytest.mark.parametrize("before, after", [(2, 5), (5, 1)])
def test_totals_move_to_other_partitions(spark, scratch_dir, feed, before, after):
    stop = stop_list_of(spark, ["the"])
    ckpts = [f"{scratch_dir}/ckpt{i}" for i in range(4)]

    def run(landing: str, i: int, partitions: int) -> dict:
        query = jobs.start_word_counts(spark, landing, stop, f"{scratch_dir}/out{i}", ckpts[i], jobs.REPLAY_TRIGGER,
                                       partitions=partitions, max_files_per_trigger=2)
        jobs.run_until_idle(query)
        states = os.listdir(os.path.join(ckpts[i], "state", "0"))
        assert sum(name.isdigit() for name in states) == partitions
        rows.append(sum(p["numInputRows"] for p in query.recentProgress))
        return totals(jobs.last_snapshot(spark, f"{scratch_dir}/out{i}"))

    rows: list[int] = []
    for text in ("the red", "red blue", "old"):
        landing = feed(text)
    assert run(landing, 0, before) == {"red": 2, "blue": 1, "old": 1}
    landing = feed("red new", "new")
    carry_word_counts(spark, ckpts[0], ckpts[1])
    want = {"red": 3, "blue": 1, "old": 1, "new": 2}
    assert run(landing, 1, after) == want
    assert rows == [3, 2 + 3]  # new posts and saved totals: no old post was read
    landing = feed("blue")
    assert run(landing, 1, after) == want | {"blue": 2}  # the new run resumes
    carry_word_counts(spark, ckpts[1], ckpts[2])
    carry_word_counts(spark, ckpts[2], ckpts[3])  # twice in a row, and no file is left
    assert run(landing, 3, before) == want | {"blue": 2}
    with pytest.raises(ValueError, match="already run"):
        carry_word_counts(spark, ckpts[0], ckpts[1])


def test_one_row_per_batch_with_its_time(spark, scratch_dir, feed):
    for i in range(3):
        landing = feed(*["hello"] * (i + 1))
    listener = BatchTimes(spark, f"{scratch_dir}/times", flush_every=2)
    spark.streams.addListener(listener)
    try:
        query = jobs.start_language_counts(spark, landing, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", jobs.REPLAY_TRIGGER, 1)
        jobs.run_until_idle(query)
        listener.wait_for(query.runId)
    finally:
        spark.streams.removeListener(listener)
    found = read_batch_times(spark, f"{scratch_dir}/times").orderBy("batch_id").collect()
    assert [(r["batch_id"], r["n_rows"]) for r in found] == [(0, 1), (1, 2), (2, 3)]
    assert all(r["seconds"] > 0 and r["in_time"] == (r["seconds"] <= 5) for r in found)
