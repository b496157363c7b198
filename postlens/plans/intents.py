"""Intent classification jobs over ``labelled_lines``.

Lines are parsed (lower-cased label word + text), split 60/40 by a seeded MD5
of the line id, and a multinomial naive Bayes model is fitted on the training
part.  The model is saved with its tokeniser and label mapping so it can tag
raw posts later (``daily_intents``, the streaming intent job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import split_words
from postlens.functions.time import utc_date
from postlens.models import labelled as L
from postlens.models import naive_bayes as NB
from postlens.operators.posts import distinct_posts
from postlens.plans import _duckdb as D
from postlens.session import work_path
from postlens.sources.tables import read_labelled_lines, read_statuses


def parse_labelled_lines(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, label_name, text, label`` for every non-blank training line."""
    return L.parse_lines(read_labelled_lines(spark, root))


def _examples(spark: SparkSession, root: str, seed: int = L.DEFAULT_SEED) -> DataFrame:
    return L.with_split(parse_labelled_lines(spark, root), "line_id", seed)


def train_test_split(spark: SparkSession, root: str, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """``line_id, label, split``: each parsed line assigned to ``train`` or ``test``."""
    return _examples(spark, root, seed).select("line_id", "label", "split")


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, term, tf``: word features of every parsed line."""
    return L.term_frequencies(parse_labelled_lines(spark, root))


def char_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, ch, tf``: character features of every parsed line."""
    return L.char_frequencies(parse_labelled_lines(spark, root))


def hashed_features(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, slot, tf``: hashed word features (2^20 slots) of every parsed line."""
    return L.hashed_frequencies(parse_labelled_lines(spark, root))


def nb_priors(spark: SparkSession, root: str) -> DataFrame:
    """``label, n_rows, log_prior`` of the training lines."""
    train = _examples(spark, root).where(F.col("split") == "train")
    return NB.class_priors(train)


def nb_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """``label, term, n, log_theta`` for every training class and vocabulary term."""
    train = _examples(spark, root).where(F.col("split") == "train")
    classes = [r.label for r in train.select("label").distinct().collect()]
    terms = train.select("label", F.explode(split_words(F.col("text"))).alias("term"))
    counts = terms.groupBy("label", "term").agg(F.count(F.lit(1)).alias("tf"))
    return NB.term_log_likelihoods(counts, classes)


def fit_intent_model(spark: SparkSession, root: str, unit: str = "word", seed: int = L.DEFAULT_SEED):
    """Fit the intent model; returns ``(model, train rows, test rows)``."""
    examples = _examples(spark, root, seed)
    train = examples.where(F.col("split") == "train")
    test = examples.where(F.col("split") == "test")
    model = NB.TextClassifier(unit=unit).fit(train)
    return model, train, test


def _train_and_report(spark: SparkSession, root: str, unit: str, name: str,
                      model_path: str | None) -> DataFrame:
    model, train, test = fit_intent_model(spark, root, unit)
    NB.save_model(model, model_path or work_path(spark, name, fresh=True))
    return NB.accuracy_report(NB.predict(model, test), train)


def train_intent_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit the word-level intent model, save it, report hold-out accuracy."""
    return _train_and_report(spark, root, "word", "intent_model", model_path)


def train_intent_model_chars(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The intent model on single characters (spaces included); hold-out accuracy."""
    return _train_and_report(spark, root, "char", "intent_model_chars", model_path)


def train_intent_model_hashed(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The intent model on words hashed into 2^20 slots; hold-out accuracy."""
    return _train_and_report(spark, root, "hashed", "intent_model_hashed", model_path)


def predict_intents(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, label, prediction`` for every test line."""
    model, _, test = fit_intent_model(spark, root)
    return NB.predict(model, test).select("line_id", "label", "prediction")


def predict_intents_hashed(spark: SparkSession, root: str) -> DataFrame:
    """The hashed model's prediction next to the word model's, for every test line.

    Returns ``line_id, label, prediction_words, prediction_hashed`` and ``collides``: whether a term of the line
    shares its slot with a different term of the training lines.
    """
    words, train, test = fit_intent_model(spark, root)
    hashed = NB.TextClassifier(unit="hashed").fit(train)
    both = NB.predict(hashed, NB.predict(words, test, "prediction_words"), "prediction_hashed")
    lines = test.select("line_id", F.explode(F.array_distinct(split_words(F.lower("text")))).alias("term"))
    hit = lines.join(L.colliding_terms(words.weights.select("term"), lines.select("term")), "term", "left_semi")
    return (both.join(hit.select("line_id").distinct().withColumn("collides", F.lit(True)), "line_id", "left")
            .select("line_id", "label", "prediction_words", "prediction_hashed",
                    F.coalesce("collides", F.lit(False)).alias("collides")))


def intent_confusion(spark: SparkSession, root: str) -> DataFrame:
    """``label, prediction, n`` over the test lines."""
    return NB.confusion(predict_intents(spark, root))


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per intent code: test lines, predictions, hits, precision and recall."""
    return NB.class_metrics(predict_intents(spark, root))


def model_roundtrip(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Save the intent model, load it in a new session, predict the test lines with it.

    Saving again into the same folder without asking to overwrite is refused.
    """
    model, _, test = fit_intent_model(spark, root)
    path = NB.save_model(model, model_path or work_path(spark, "intent_model_roundtrip", fresh=True))
    try:
        NB.save_model(model, path)
    except Exception as refused:
        if "exist" not in str(refused).lower():
            raise
    else:
        raise RuntimeError(f"saving over the model at {path} was not refused")
    loaded = NB.load_model(path, spark.newSession())
    return NB.predict(loaded, test).select("line_id", "label", "prediction")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per lower-cased label word: its code, lines, distinct texts and empty texts."""
    p = parse_labelled_lines(spark, root)
    return p.groupBy("label_name").agg(
        F.max("label").alias("label"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("text").alias("n_texts"),
        F.count_if(F.col("text") == "").cast("long").alias("n_empty_text"))


def tag_intents(model, posts: DataFrame, text_col: str = "text") -> DataFrame:
    """``posts`` with ``intent``: the model's intent name; NULL text gives NULL."""
    tagged = NB.predict(model, posts, "_code", text_col)
    return tagged.withColumn("intent", L.intent_name(F.col("_code"))).drop("_code")


def daily_intents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted intents of English posts per UTC creation day: ``day, intent, n_posts``."""
    model, _, _ = fit_intent_model(spark, root)
    s = read_statuses(spark, root).where((F.col("lang") == "en") & F.col("text").isNotNull())
    posts = distinct_posts(tag_intents(model, s), ("created_at", "intent"))
    return posts.groupBy(utc_date(F.col("created_at")).alias("day"), "intent").agg(
        F.count(F.lit(1)).alias("n_posts"))


# Reference SQL (DuckDB) over views named after the tables.
PARSE_LABELLED_LINES_SQL = f"WITH {D.PARSED_LINES} SELECT line_id, label_name, text, label FROM parsed"

TRAIN_TEST_SPLIT_SQL = f"WITH {D.PARSED_LINES} SELECT line_id, label, {D.split_of('line_id')} AS split FROM parsed"

TERM_FREQUENCIES_SQL = f"""WITH {D.PARSED_LINES}
SELECT line_id, term, count(*) AS tf
FROM (SELECT line_id, unnest({D.tokens('text')}) AS term FROM parsed) GROUP BY line_id, term"""

CHAR_FREQUENCIES_SQL = f"""WITH {D.PARSED_LINES}
SELECT line_id, ch, count(*) AS tf
FROM (SELECT line_id, unnest({D.chars('text')}) AS ch FROM parsed) GROUP BY line_id, ch"""

LABEL_DISTRIBUTION_SQL = f"""WITH {D.PARSED_LINES}
SELECT label_name, max(label) AS label, count(*) AS n_lines, count(DISTINCT text) AS n_texts,
       count(*) FILTER (WHERE text = '') AS n_empty_text
FROM parsed GROUP BY label_name"""

_INTENT_EXAMPLES = f"""WITH {D.PARSED_LINES},
ex AS (SELECT line_id AS id, label, {D.split_of('line_id')} AS split, {D.tokens('text')} AS terms FROM parsed)"""

_INTENT_CHAR_EXAMPLES = f"""WITH {D.PARSED_LINES},
ex AS (SELECT line_id AS id, label, {D.split_of('line_id')} AS split, {D.chars('text')} AS terms FROM parsed)"""

NB_PRIORS_SQL = D.naive_bayes(_INTENT_EXAMPLES) + "\nSELECT label, n_rows, lp AS log_prior FROM priors"

NB_LIKELIHOODS_SQL = D.naive_bayes(_INTENT_EXAMPLES) + "\nSELECT label, term, n, lt AS log_theta FROM theta"

PREDICT_INTENTS_SQL = D.naive_bayes(_INTENT_EXAMPLES) + "\nSELECT id AS line_id, label, prediction FROM pred"

INTENT_CONFUSION_SQL = D.naive_bayes(_INTENT_EXAMPLES) + "\nSELECT label, prediction, count(*) AS n FROM pred GROUP BY ALL"

PER_CLASS_METRICS_SQL = D.naive_bayes(_INTENT_EXAMPLES) + """,
codes AS (SELECT label AS code FROM pred UNION SELECT prediction FROM pred),
per AS (SELECT code,
               (SELECT count(*) FROM pred WHERE pred.label = code) AS n_actual,
               (SELECT count(*) FROM pred WHERE pred.prediction = code) AS n_predicted,
               (SELECT count(*) FROM pred WHERE pred.label = code AND pred.prediction = code) AS n_correct
        FROM codes)
SELECT code AS label, n_actual, n_predicted, n_correct,
       CASE WHEN n_predicted = 0 THEN NULL ELSE n_correct::DOUBLE / n_predicted END AS precision,
       CASE WHEN n_actual = 0 THEN NULL ELSE n_correct::DOUBLE / n_actual END AS recall
FROM per"""

TRAIN_INTENT_MODEL_SQL = D.naive_bayes(_INTENT_EXAMPLES) + "\n" + D.ACCURACY

TRAIN_INTENT_MODEL_CHARS_SQL = D.naive_bayes(_INTENT_CHAR_EXAMPLES) + "\n" + D.ACCURACY

DAILY_INTENTS_SQL = D.intents_of(
    f"(SELECT post_id AS id, created_at, text FROM {D.first_arrival('created_at, text', "lang = 'en' AND text IS NOT NULL")})"
) + """
SELECT CAST(p.created_at AS DATE) AS day, tagged.intent, count(*) AS n_posts
FROM p JOIN tagged USING (id) GROUP BY ALL"""
