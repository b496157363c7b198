"""Answers kept between scoring runs, hashtags of posts, and terms that share a hashed slot."""

from __future__ import annotations

import json
import os

import pytest

from postlens import schemas
from postlens.models import labelled
from postlens.plans import feed, intents, scorer


@pytest.fixture()
def tables(spark, scratch_dir):
    """Writes made-up rows as a table of a new folder."""
    def write(**rows) -> str:
        for name, values in rows.items():
            spark.createDataFrame(values, schemas.TABLES[name]).write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")
        return scratch_dir
    return write


def test_a_second_run_asks_only_about_failed_posts(spark, tables):
    def post(post_id, text, lang="en"):
        return post_id, None, None, 1, lang, text, None, None, None, None

    root = tables(statuses=[post(1, "one"), post(2, "two"), post(2, "two"), post(3, "three"), post(4, None), post(5, "cinq", "fr")],
                  scorer_responses=[(1, None, '{"results": {"polarity": 4}}'), (2, None, "oops"), (5, None, None),
                                    (9, None, '{"results": {"polarity": 0}}')])
    asked = os.path.join(root, "asked")
    os.makedirs(asked)

    def service(fails: str):
        def make():
            def answer(requests):
                for text in requests:
                    open(os.path.join(asked, f"{fails}-{text}"), "a").close()
                if fails in requests:
                    raise ConnectionError(fails)
                return [json.dumps({"results": {"polarity": 0}})]
            return answer
        return make

    first = scorer.score_backlog(spark, root, service("three"), f"{root}/answers").orderBy("post_id").collect()
    assert [tuple(r) for r in first] == [(1, 4, "positive", "recorded"), (2, 0, "negative", "service"), (3, None, None, "service")]
    again = scorer.score_backlog(spark, root, service("none"), f"{root}/answers").orderBy("post_id").collect()
    assert [tuple(r) for r in again] == [*map(tuple, first[:2]), (3, 0, "negative", "service")]
    assert sorted(os.listdir(asked)) == ["none-three", "three-three", "three-two"]


def test_hashtags_count_once_per_post(spark, tables):
    def line(line_id, post_id, text, *tags, lang="en"):
        return line_id, None, json.dumps({"id": post_id, "user": {"id": 1}, "text": text, "lang": lang,
                                          "entities": {"hashtags": [{"text": t} for t in tags]}})

    root = tables(lexicon=[("good", 1), ("bad", -1)], status_json=[
        line(1, 1, "good", "Phone", "phone", "phone!", None, ""), line(2, 1, "bad", "later"), line(3, 2, "bad", "PHONE"),
        line(4, 3, "so so", "phone"), line(5, 4, "gut", "phone", lang="de"), line(6, 5, None, "phone"),
        (7, None, '{"id": 6, "user": {}, "lang": "en", "text": "good"}')])
    assert {tuple(r) for r in feed.sentiment_by_hashtag(spark, root).collect()} == {("phone", 3, 1, 1, 1), ("phone!", 1, 1, 0, 0)}


def test_colliding_terms_equal_all_pairs(spark):
    known, terms = ([f"t{i}" for i in range(a, b)] for a, b in ((0, 12), (6, 40)))
    rows = spark.createDataFrame([(t, t) for t in {*known, *terms}], "term string, text string")
    slot = {r["term"]: r["slot"] for r in labelled.hashed_frequencies(rows, "term", "text", 32).collect()}
    want = {t for t in terms if any(slot[t] == slot[k] for k in known if k != t)}
    found = labelled.colliding_terms(*(spark.createDataFrame([(t,) for t in x], "term string") for x in (known, terms)), slots=32)
    assert {r["term"] for r in found.collect()} == want and 0 < len(want) < len(terms)


def test_hashed_predictions_agree_with_their_report(spark, small):
    found = intents.predict_intents_hashed(spark, small)
    report = intents.train_intent_model_hashed(spark, small).first()
    assert (found.count(), found.where("label = prediction_hashed").count()) == (report["n_test"], report["n_correct"])
    words = found.selectExpr("line_id", "label", "prediction_words")
    assert sorted(map(tuple, words.collect())) == sorted(map(tuple, intents.predict_intents(spark, small).collect()))
