"""Streaming jobs over files landed by the test: running totals in complete and
update mode across a stop and restart, first arrivals, and stream = batch."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from postlens import schemas
from postlens.operators import words as W
from postlens.sources.wordlists import stop_list_of
from postlens.streaming import jobs

STOP = ["a", "and", "i", "is", "not", "the", "this", "don't"]
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _land(spark, folder, index, rows):
    """Write made-up status rows as one landed file with an mtime in arrival order."""
    df = spark.createDataFrame(rows, schemas.STATUSES).coalesce(1)
    staging = os.path.join(folder, "..", f"staging-{index}")
    df.write.mode("overwrite").parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            target = os.path.join(folder, f"part-{index:04d}.parquet")
            os.rename(os.path.join(staging, name), target)
            os.utime(target, (1_700_000_000 + index, 1_700_000_000 + index))


def _post(pid, text, minutes=0, lang="en"):
    t = T0 + dt.timedelta(minutes=minutes)
    return (pid, t, t, 1, lang, text, None, None, None, None)


BATCHES = [[_post(1, "red red blue")], [_post(2, "the blue green")], [_post(3, "This is the")]]


def _run(query):
    jobs.run_until_idle(query)


@pytest.fixture()
def stop(spark):
    return stop_list_of(spark, STOP)


def test_complete_snapshots_survive_restarts(spark, scratch_dir, stop):
    landing, ckpt, snaps = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "snaps"))
    expected = [{"blue": 1, "red": 2}, {"blue": 2, "green": 1, "red": 2}, {"blue": 2, "green": 1, "red": 2}]
    for i, rows in enumerate(BATCHES):
        _land(spark, landing, i, rows)
        _run(jobs.start_word_counts(spark, landing, stop, snaps, ckpt, jobs.REPLAY_TRIGGER, with_lines=True))
        last = {r.word: r.n for r in jobs.last_snapshot(spark, snaps).collect()}
        assert last == expected[i]
    lines = {r.line for r in jobs.last_snapshot(spark, snaps).collect()}
    assert lines == {"blue : 2", "green : 1", "red : 2"}


def test_update_mode_emits_changed_words_only(spark, scratch_dir, stop):
    landing, ckpt, ups = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "ups"))
    for i, rows in enumerate(BATCHES):
        _land(spark, landing, i, rows)
        _run(jobs.start_word_count_updates(spark, landing, stop, ups, ckpt, jobs.REPLAY_TRIGGER))
    per_batch = {}
    for r in spark.read.parquet(ups).collect():
        per_batch.setdefault(r.batch_id, {})[r.word] = r.n
    assert [per_batch[b] for b in sorted(per_batch)] == [{"blue": 1, "red": 2}, {"blue": 2, "green": 1}]
    assert {r.word: r.n for r in jobs.latest_updates(spark, ups).collect()} == {"blue": 2, "green": 1, "red": 2}


def test_first_arrival_stream(spark, scratch_dir):
    landing, ckpt, sink = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "sink"))
    early, late = T0, T0 + dt.timedelta(hours=3)
    first = [(1, T0, late, 1, "en", "x", None, None, None, None),
             (1, T0, early, 1, "en", "x", None, None, None, None),
             (2, T0, early, 2, "fr", None, None, None, None, None)]
    second = [(1, T0, late + dt.timedelta(days=1), 1, "en", "x", None, None, None, None),
              (3, T0, late, 3, "en", "y", None, None, None, None)]
    _land(spark, landing, 0, first)
    _run(jobs.start_dedupe(spark, landing, sink, ckpt, jobs.REPLAY_TRIGGER))
    _land(spark, landing, 1, second)
    _run(jobs.start_dedupe(spark, landing, sink, ckpt, jobs.REPLAY_TRIGGER))
    rows = jobs.read_batches(spark, sink).collect()
    assert sorted((r.post_id, r.received_at) for r in rows) == [(1, early), (2, early), (3, late)]


def test_first_arrivals_do_not_depend_on_the_clock(spark):
    from postlens.streaming.dedupe import new_arrivals

    # Made-up updates of a batch that runs ten minutes before an earlier one.
    now, ahead = T0, T0 + dt.timedelta(minutes=10)
    updates = spark.createDataFrame([(1, now, ahead, (ahead, "a")), (2, now, now, (now, "b"))],
                                    "post_id long, _since timestamp, _latest timestamp, "
                                    "_first struct<received_at: timestamp, text: string>")
    assert [tuple(r) for r in new_arrivals(updates, ["post_id", "text"]).collect()] == [(2, "b")]


def test_stream_enrichment_equals_batch(spark, scratch_dir, stop, medium):
    from postlens.operators.enrich import enrich_posts
    from postlens.sources.tables import read_statuses
    from postlens.sources.wordlists import read_lexicon

    lexicon = read_lexicon(spark, medium)
    statuses = read_statuses(spark, medium)
    landing, ckpt, sink = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "sink"))
    halves = statuses.randomSplit([0.5, 0.5], seed=7)
    _land(spark, landing, 0, halves[0].collect())
    _run(jobs.start_enrich(spark, landing, stop, lexicon, sink, ckpt, jobs.REPLAY_TRIGGER))
    _land(spark, landing, 1, halves[1].collect())
    _run(jobs.start_enrich(spark, landing, stop, lexicon, sink, ckpt, jobs.REPLAY_TRIGGER))
    streamed = Counter(tuple(r) for r in jobs.read_batches(spark, sink).collect())
    batch = Counter(tuple(r) for r in enrich_posts(statuses, stop, lexicon).collect())
    assert streamed == batch


def test_running_counts_equal_batch_counts(spark, scratch_dir, stop, small):
    from postlens.sources.tables import read_statuses

    statuses = read_statuses(spark, small)
    landing, ckpt, snaps = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "snaps"))
    for i, part in enumerate(statuses.randomSplit([0.3, 0.3, 0.4], seed=3)):
        _land(spark, landing, i, part.collect())
        _run(jobs.start_word_counts(spark, landing, stop, snaps, ckpt, jobs.REPLAY_TRIGGER))
    streamed = {r.word: r.n for r in jobs.last_snapshot(spark, snaps).collect()}
    assert streamed == {r.word: r.n for r in W.word_counts(statuses, stop).collect()}


def test_fan_out_batch_replay_is_idempotent(spark, scratch_dir, stop, small):
    from postlens.operators.enrich import enrich_posts
    from postlens.sources.tables import read_statuses
    from postlens.sources.wordlists import read_lexicon

    batch = enrich_posts(read_statuses(spark, small), stop, read_lexicon(spark, small))
    records, reports = os.path.join(scratch_dir, "records"), os.path.join(scratch_dir, "reports")
    jobs.write_fan_out_batch(batch, 0, records, reports)
    first = (Counter(tuple(r) for r in spark.read.parquet(records).collect()),
             Counter(tuple(r) for r in spark.read.parquet(reports).collect()))
    jobs.write_fan_out_batch(batch, 0, records, reports)  # a replay of batch 0
    again = (Counter(tuple(r) for r in spark.read.parquet(records).collect()),
             Counter(tuple(r) for r in spark.read.parquet(reports).collect()))
    assert first == again
    assert sum(first[0].values()) == sum(first[1].values()) == batch.count()


def test_hourly_counts_close_old_hours_and_drop_late_rows(spark, scratch_dir, stop):
    landing, ckpt, sink = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "sink"))
    ten_hours_on = T0 + dt.timedelta(hours=10)
    batches = [
        [(1, T0, T0, 1, "en", "red red", None, None, None, None)],
        [(2, ten_hours_on, ten_hours_on, 1, "en", "blue", None, None, None, None)],
        # Created in the first hour but arriving after it closed: dropped.
        [(3, T0, ten_hours_on + dt.timedelta(minutes=5), 1, "en", "red", None, None, None, None)],
    ]
    for i, rows in enumerate(batches):
        _land(spark, landing, i, rows)
        _run(jobs.start_hourly_word_counts(spark, landing, stop, sink, ckpt, jobs.REPLAY_TRIGGER,
                                           lateness="6 hours", max_files_per_trigger=1))
    got = {(r.hour_start, r.word): r.n for r in spark.read.parquet(sink).collect()}
    assert got == {(T0, "red"): 2}


def test_status_ingest_stream_equals_batch(spark, scratch_dir, small):
    from postlens.sources import feed
    from postlens.sources.tables import read_status_json

    lines = read_status_json(spark, small)
    landing, ckpt, out = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "out"))
    parts = lines.randomSplit([0.4, 0.3, 0.3], seed=11)
    for i, part in enumerate(parts):
        df = part.coalesce(1)
        staging = os.path.join(scratch_dir, f"staging-{i}")
        df.write.parquet(staging)
        os.makedirs(landing, exist_ok=True)
        for name in os.listdir(staging):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"part-{i:04d}.parquet")
                os.rename(os.path.join(staging, name), target)
                os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
        _run(jobs.start_status_ingest(spark, landing, out, ckpt, jobs.REPLAY_TRIGGER, max_files_per_trigger=1))
    classified = feed.classify_lines(lines)
    for kind, batch in (("status", feed.flat_statuses(classified)), ("junk", feed.junk_lines(classified))):
        streamed = Counter(tuple(r) for r in jobs.read_ingested_stream(spark, out, kind).collect())
        assert streamed == Counter(tuple(r) for r in batch.collect()), kind


def test_enrichment_stream_as_text_lines(spark, scratch_dir, stop, small):
    from postlens.operators.enrich import enrich_posts, record_line
    from postlens.sources.tables import read_statuses
    from postlens.sources.wordlists import read_lexicon

    lexicon = read_lexicon(spark, small)
    statuses = read_statuses(spark, small).where("text IS NULL OR NOT (text RLIKE '[\\r\\n]')")
    landing, ckpt, sink = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "sink"))
    _land(spark, landing, 0, statuses.collect())
    _run(jobs.start_enrich(spark, landing, stop, lexicon, sink, ckpt, jobs.REPLAY_TRIGGER, fmt="text"))
    written = Counter(r.value for r in spark.read.text(sink).collect())
    expected = Counter(r.line for r in enrich_posts(statuses, stop, lexicon).select(record_line().alias("line")).collect())
    assert written == expected


def test_long_word_lists_give_the_same_streams(spark, scratch_dir, small):
    from postlens.sources.tables import read_statuses
    from postlens.sources.wordlists import read_lexicon, read_stop_list

    landing = os.path.join(scratch_dir, "landing")
    for i, part in enumerate(read_statuses(spark, small).randomSplit([0.5, 0.5], seed=5)):
        _land(spark, landing, i, part.collect())
    seen = []
    for limit in (50_000, 0):  # inlined, joined
        stop, lexicon = read_stop_list(spark, small, limit), read_lexicon(spark, small, limit)
        at = {name: os.path.join(scratch_dir, f"{name}-{limit}") for name in (
            "enriched", "records", "reports", "moods", "words", "c1", "c2", "c3", "c4")}
        _run(jobs.start_enrich(spark, landing, stop, lexicon, at["enriched"], at["c1"], jobs.REPLAY_TRIGGER, 1))
        _run(jobs.start_fan_out(spark, landing, stop, lexicon, at["records"], at["reports"], at["c2"],
                                jobs.REPLAY_TRIGGER, 1))
        _run(jobs.start_sentiment_counts(spark, landing, lexicon, at["moods"], at["c3"], jobs.REPLAY_TRIGGER, 1))
        _run(jobs.start_word_counts(spark, landing, stop, at["words"], at["c4"], jobs.REPLAY_TRIGGER))
        tables = [jobs.read_batches(spark, at[n]) for n in ("enriched", "records", "reports")]
        tables += [jobs.last_snapshot(spark, at[n]) for n in ("moods", "words")]
        seen.append([Counter(tuple(r) for r in t.collect()) for t in tables])
    assert seen[0] == seen[1] and all(seen[0])


def test_plain_json_files(spark, scratch_dir):
    from postlens.streaming.jobs import read_feed_lines, read_landed

    feed_dir, flat_dir = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "flat")
    os.makedirs(feed_dir)
    os.makedirs(flat_dir)
    with open(os.path.join(feed_dir, "a.json"), "w", encoding="utf-8") as f:
        # Made-up feed lines: a status and junk.
        f.write('{"created_at": "Wed Mar 04 10:12:33 +0000 2026", "id": 7, "user": {"id": 1}, "text": "hi", "lang": "en"}\n{"id": \n')
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run(jobs.start_status_ingest(spark, read_feed_lines(spark, feed_dir), out, ckpt, jobs.REPLAY_TRIGGER))
    assert [(r.post_id, r.text) for r in jobs.read_ingested_stream(spark, out).collect()] == [(7, "hi")]
    assert jobs.read_ingested_stream(spark, out, "junk").count() == 1

    with open(os.path.join(flat_dir, "a.json"), "w", encoding="utf-8") as f:
        f.write('{"post_id": 1, "lang": "en"}\n{"post_id": 2, "lang": "en"}\n')
    snaps, ckpt = os.path.join(scratch_dir, "snaps"), os.path.join(scratch_dir, "ckpt2")
    _run(jobs.start_language_counts(spark, read_landed(spark, flat_dir, fmt="json"), snaps, ckpt, jobs.REPLAY_TRIGGER))
    assert [tuple(r) for r in jobs.last_snapshot(spark, snaps).collect()] == [("en", 2)]
