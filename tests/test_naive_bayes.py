"""Label parsing, the seeded split and naive Bayes on a hand-worked example."""

from __future__ import annotations

import hashlib
import math
import os

import pytest
from pyspark.sql import functions as F

from postlens.models import labelled as L
from postlens.models import naive_bayes as NB

# Made-up training lines covering the parsing edge cases.
LINES = [
    (1, "Buying Need a  NEW kettle!"),
    (2, "suggestion Any film tonight?"),
    (3, "ADVICE\tRent or own"),
    (4, "Help"),
    (5, "chat Nice day"),
    (6, " Help me"),
    (7, ""),
    (8, "  "),
    (9, "Question what now"),
]


def test_parse_lines(spark):
    df = spark.createDataFrame(LINES, "line_id long, value string")
    rows = {r.line_id: r for r in L.parse_lines(df).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6, 9}
    assert (rows[1].label_name, rows[1].text, rows[1].label) == ("buying", "need a new kettle!", 1)
    assert (rows[2].label, rows[3].label, rows[4].label, rows[5].label) == (2, 3, 4, 0)
    assert (rows[3].label_name, rows[3].text) == ("advice", "rent or own")
    assert rows[4].text == ""
    assert (rows[6].label_name, rows[6].text, rows[6].label) == ("help", "me", 4)
    assert rows[9].label == 0


def test_split_rule_matches_md5(spark):
    keys = [10000000001, 10000000002, 5, 123456789012]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.split for r in L.with_split(df, "k").collect()}
    for k in keys:
        h = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert got[k] == ("train" if h < 0.6 else "test")


def _worked_example(spark, labels):
    rows = [("x x y", labels[0]), ("x", labels[0]), ("y z z", labels[1])]
    return spark.createDataFrame(rows, "text string, label int")


def test_priors_and_likelihoods_by_hand(spark):
    train = _worked_example(spark, (0, 1))
    priors = {r.label: r.log_prior for r in NB.class_priors(train).collect()}
    assert priors[0] == pytest.approx(math.log(3 / 5))
    assert priors[1] == pytest.approx(math.log(2 / 5))
    terms = train.select("label", F.explode(F.split("text", " ")).alias("term")).groupBy("label", "term").agg(
        F.count(F.lit(1)).alias("tf"))
    theta = {(r.label, r.term): r.log_theta for r in NB.term_log_likelihoods(terms, [0, 1]).collect()}
    expected = {(0, "x"): 4 / 7, (0, "y"): 2 / 7, (0, "z"): 1 / 7, (1, "x"): 1 / 6, (1, "y"): 2 / 6, (1, "z"): 3 / 6}
    for key, p in expected.items():
        assert theta[key] == pytest.approx(math.log(p))


@pytest.mark.parametrize("labels", [(0, 1), (1, 4)])
def test_predictions_are_labels_not_positions(spark, labels):
    train = _worked_example(spark, labels)
    model = NB.TextClassifier().fit(train)
    got = [r.prediction for r in NB.predict(model, train).collect()]
    assert got == [labels[0], labels[0], labels[1]]
    empty = spark.createDataFrame([("",), ("unseen words",)], "text string")
    assert [r.prediction for r in NB.predict(model, empty).collect()] == [labels[0], labels[0]]


def test_ties_go_to_the_lowest_label(spark):
    train = spark.createDataFrame([("a", 3), ("b", 2)], "text string, label int")
    model = NB.TextClassifier().fit(train)
    rows = spark.createDataFrame([("",), ("a b",)], "text string")
    assert [r.prediction for r in NB.predict(model, rows).collect()] == [2, 2]


def test_empty_training_set_fails_clearly(spark):
    train = spark.createDataFrame([], "text string, label int")
    with pytest.raises(ValueError, match="empty"):
        NB.TextClassifier().fit(train)


def test_save_refuses_overwrite_and_round_trips(spark, scratch_dir):
    train = _worked_example(spark, (1, 4))
    model = NB.TextClassifier(unit="hashed").fit(train)
    path = os.path.join(scratch_dir, "model")
    NB.save_model(model, path)
    with pytest.raises(Exception, match="(?i)exist"):
        NB.save_model(model, path)
    NB.save_model(model, path, overwrite=True)
    loaded = NB.load_model(path, spark.newSession())
    rows = spark.createDataFrame([("X X Y",), ("Z z",)], "text string")
    assert [r.prediction for r in NB.predict(loaded, rows).collect()] == \
        [r.prediction for r in NB.predict(model, rows).collect()] == [1, 4]


def test_accuracy_report_without_test_rows(spark):
    train = _worked_example(spark, (0, 1))
    empty = spark.createDataFrame([], "label int, prediction int")
    row = NB.accuracy_report(empty, train).first()
    assert (row.n_train, row.n_test, row.n_correct, row.accuracy) == (3, 0, 0, None)


def test_hashed_frequencies_sum_to_term_count(spark):
    df = spark.createDataFrame([(1, "a b a c"), (2, ""), (3, "x")], "line_id long, text string")
    rows = L.hashed_frequencies(df).collect()
    per_line = {}
    for r in rows:
        assert 0 <= r.slot < L.HASH_SLOTS
        per_line[r.line_id] = per_line.get(r.line_id, 0) + r.tf
    assert per_line == {1: 4, 3: 1}


@pytest.mark.parametrize("unit", ["word", "char", "hashed"])
def test_predictions_equal_the_library_classifier(spark, medium, scratch_dir, unit):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizer, HashingTF, RegexTokenizer

    from postlens.plans.intents import _examples

    examples = _examples(spark, medium)
    train = examples.where(F.col("split") == "train")
    test = examples.where(F.col("split") == "test")
    model = NB.TextClassifier(unit=unit).fit(train)
    got = {r.line_id: r.prediction for r in NB.predict(model, test).collect()}

    pattern = {"pattern": "(?s).", "gaps": False} if unit == "char" else {"pattern": r"\s+"}
    tokens = RegexTokenizer(inputCol="text", outputCol="terms", **pattern)
    if unit == "hashed":
        vectors = HashingTF(inputCol="terms", outputCol="features", numFeatures=L.HASH_SLOTS)
    else:
        vectors = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=1 << 20).fit(tokens.transform(train))
    weights = NaiveBayes().fit(vectors.transform(tokens.transform(train)).coalesce(1))
    expected = weights.transform(vectors.transform(tokens.transform(test)))
    assert got == {r.line_id: int(r.prediction) for r in expected.select("line_id", "prediction").collect()}

    path = NB.save_model(model, os.path.join(scratch_dir, "model"))
    loaded = NB.load_model(path, spark)
    assert {r.line_id: r.prediction for r in NB.predict(loaded, test).collect()} == got


def test_texts_without_known_terms_and_repeated_texts(spark):
    train = _worked_example(spark, (1, 4))
    model = NB.TextClassifier().fit(train)
    rows = spark.createDataFrame([("x x y",), ("y z z",), ("y z z",), ("y z z",), ("",), (None,)], "text string")
    got = sorted(("NULL" if r.text is None else r.text, r.prediction) for r in NB.predict(model, rows).collect())
    assert got == [
        ("", 1), ("NULL", None), ("x x y", 1), ("y z z", 4), ("y z z", 4), ("y z z", 4)]


def test_training_rows_without_terms_predict_by_prior(spark):
    train = spark.createDataFrame([("", 2), (" ", 2), (None, 1)], "text string, label int")
    model = NB.TextClassifier().fit(train)
    rows = spark.createDataFrame([("any words",), ("",)], "text string")
    assert [r.prediction for r in NB.predict(model, rows).collect()] == [2, 2]


def test_labelled_text_file(spark, scratch_dir):
    from postlens.sources.tables import read_labelled_text

    path = os.path.join(scratch_dir, "intents.txt")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up training lines.
        f.write("ADVICE my kettle  leaks again\nchat snow on the roof!\n\n  \nHelp\n")
    parsed = L.parse_lines(read_labelled_text(spark, path)).orderBy("label_name").collect()
    assert [(r.label_name, r.text, r.label) for r in parsed] == [
        ("advice", "my kettle leaks again", 3), ("chat", "snow on the roof!", 0), ("help", "", 4)]
    assert len({r.line_id for r in parsed}) == 3


@pytest.mark.parametrize("share", [0.0, 0.3, 2.0])
def test_common_terms_change_no_prediction(spark, monkeypatch, share):
    """All, some or no terms are broadcast; one text repeats a word that the model does not know."""
    monkeypatch.setattr(NB, "COMMON_SHARE", share)
    model = NB.TextClassifier().fit(_worked_example(spark, (0, 1)))
    assert model.weights.where("common").count() == {0.0: 3, 0.3: 1, 2.0: 0}[share]
    texts = [("x",), ("z y",), ("z z x",), ("new new new",), ("",), (None,)]
    got = NB.predict(model, spark.createDataFrame(texts, "text string")).collect()
    # By hand, with 3 terms: theta is 4/7, 2/7, 1/7 for x, y, z under 0 and 1/6, 2/6, 3/6 under 1; priors 3/5 and 2/5.
    assert {r.text: r.prediction for r in got} == {"x": 0, "z y": 1, "z z x": 1, "new new new": 0, "": 0, None: None}


def _rows_shuffled(plan) -> int:
    """Rows that a plan which has run wrote to its shuffles."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _rows_shuffled(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _rows_shuffled(plan.plan())
    written = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return written + sum(_rows_shuffled(plan.children().apply(i)) for i in range(plan.children().size()))


def test_common_words_do_not_cross_the_shuffle_one_by_one(spark):
    """Made-up texts of 30 different common words each: a text is a few rows of the shuffles, not one per word."""
    texts = [(" ".join(f"w{(i + k) % 60}" for k in range(30)) + f" new{i}", i % 3) for i in range(300)]
    model = NB.TextClassifier().fit(spark.createDataFrame([(t.rsplit(" ", 1)[0], c) for t, c in texts], "text string, label int"))
    found = NB.predict(model, spark.createDataFrame(texts, "text string, label int"))
    assert len(found.collect()) == 300
    assert 0 < _rows_shuffled(found._jdf.queryExecution().executedPlan()) <= 10 * 300
