"""Reports on sentiment and intents, over small hand-worked tables."""

from __future__ import annotations

import datetime as dt

import pytest

from postlens import schemas
from postlens.models import labelled as L
from postlens.operators.enrich import enrich_posts, report_line
from postlens.plans import intents, profiles, scorer
from postlens.sources.tables import read_statuses
from postlens.sources.wordlists import read_lexicon, read_stop_list

# Made-up posts: id, day, hour of arrival, account, language, text, country.
POSTS = [
    (1, 1, 13, 7, "en", "Good good purchase", "Norway"),
    (1, 1, 14, 7, "en", "Good good purchase", "Norway"),  # delivered again
    (2, 1, 13, 7, "en", "The screen is broken - bad!", "Norway"),
    (3, 2, 13, 8, "en", "purchase", None),
    (4, 2, 13, 8, "en", None, "Norway"),
    (5, 2, 13, 8, "es", "good", "Spain"),
    (6, 2, 13, 8, "en", "good but bad bad bad", None),
]
# Made-up answers of the outside service.
ANSWERS = [
    (1, '{"results": {"polarity": 4}}'),
    (2, '{"results": {"polarity": 4}}'),
    (3, "oops"),
    (4, '{"results": {"polarity": 0}}'),
    (5, '{"results": {"polarity": 4}}'),
    (6, '{"results": {"polarity": 0}}'),
]
# Made-up training lines; the first four train the model, the others test it.
TRAINING = ["Buying purchase order", "buying purchase", "Help broken", "help broken stuck"]
TESTING = ["buying purchase", "help broken", "help purchase", "advice stuck"]


def _line_ids(spark, split: str, n: int) -> list[int]:
    keys = L.with_split(spark.range(100), "id").where(f"split = '{split}'").orderBy("id").limit(n)
    return [r.id for r in keys.collect()]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("reports"))

    def write(name: str, rows: list) -> None:
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")

    nothing = dict.fromkeys(schemas.TABLES["statuses"].names)
    write("statuses", [nothing | {
        "post_id": post, "created_at": dt.datetime(2026, 3, day, 12), "received_at": dt.datetime(2026, 3, day, hour),
        "user_id": user, "lang": lang, "text": text, "country": country}
        for post, day, hour, user, lang, text, country in POSTS])
    write("scorer_responses", [(post, dt.datetime(2026, 3, 3), answer) for post, answer in ANSWERS])
    write("lexicon", [("good", 2), ("bad", -1), ("awful", -3)])
    write("stop_words", [("the",), ("is",)])
    write("labelled_lines", list(zip(_line_ids(spark, "train", 4), TRAINING)) + list(zip(_line_ids(spark, "test", 4), TESTING)))
    return folder


def _rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_sentiment_by_country(spark, root):
    # Posts, positive, neutral, negative, without text.
    assert _rows(profiles.sentiment_by_country(spark, root)) == {("Norway", 3, 1, 0, 1, 1), (None, 2, 0, 1, 1, 0)}


def test_user_sentiment(spark, root):
    # Posts, positive, neutral, negative, total score.
    assert _rows(profiles.user_sentiment(spark, root)) == {(7, 2, 1, 0, 1, 3), (8, 2, 0, 1, 1, -1)}


def test_sentiment_words(spark, root):
    # Weight, occurrences, posts, contribution.
    assert _rows(profiles.sentiment_words(spark, root)) == {
        ("good", 2, 3, 2, 6), ("bad", -1, 4, 2, -4), ("awful", -3, 0, 0, 0)}


def test_scorer_agreement(spark, root):
    assert _rows(scorer.scorer_agreement(spark, root)) == {
        ("positive", "positive", 1), ("negative", "positive", 1), ("negative", "negative", 1)}


def test_intent_confusion_and_metrics(spark, root):
    assert _rows(intents.intent_confusion(spark, root)) == {(1, 1, 1), (4, 4, 1), (4, 1, 1), (3, 4, 1)}
    # Test lines, predictions, hits, precision, recall.
    assert _rows(intents.per_class_metrics(spark, root)) == {
        (1, 1, 2, 1, 0.5, 1.0), (3, 1, 0, 0, None, 0.0), (4, 2, 2, 1, 0.5, 0.5)}


def test_daily_intents(spark, root):
    # Post 6 has no known term: both classes are as frequent, and the lower code wins.
    assert _rows(intents.daily_intents(spark, root)) == {
        (dt.date(2026, 3, 1), "buying", 1), (dt.date(2026, 3, 1), "help", 1), (dt.date(2026, 3, 2), "buying", 2)}


def test_labelled_report(spark, root):
    posts = read_statuses(spark, root).where("post_id = 2")
    line = enrich_posts(posts, read_stop_list(spark, root), read_lexicon(spark, root)).select(report_line()).first()[0]
    date, text, geo, rest, intent, sentiment = line.split(" | ")
    assert (date, text, rest) == (
        "Date: 2026-03-01T12:00:00Z", "Text: the screen is broken  bad", "StopWordRemoved: screen broken bad")
    assert geo.startswith("GeoInfo: ") and "Country: Norway" in geo
    assert (intent, sentiment) == ("Intents: UnKnown", "sentiment: negative")
