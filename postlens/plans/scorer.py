"""Jobs around the outside sentiment service: recorded answers, agreement with
the lexicon, live scoring, and a naive Bayes stand-in learnt from its answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.sentiment import polarity_name
from postlens.functions.text import clean_text
from postlens.models import labelled as L
from postlens.models import naive_bayes as NB
from postlens.operators.enrich import scored
from postlens.operators.posts import distinct_posts
from postlens.operators.scoring import ServiceFactory, response_polarity, score_with_service
from postlens.plans import _duckdb as D
from postlens.schemas import SCORER_ANSWERS
from postlens.session import work_path
from postlens.sinks.batches import BatchTable, read_batches, segments
from postlens.sources.tables import read_scorer_responses, read_statuses
from postlens.sources.wordlists import read_lexicon


def scorer_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per post: the latest valid recorded polarity (ties: the smaller), its name,
    the number of answers and of invalid answers."""
    r = read_scorer_responses(spark, root).withColumn("_p", response_polarity(F.col("response")))
    latest = F.max(F.when(F.col("_p").isNotNull(), F.struct(F.col("requested_at"), (-F.col("_p")).alias("neg"))))
    per_post = r.groupBy("post_id").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("_p").isNull()).cast("long").alias("n_invalid"))
    polarity = (-F.col("_latest.neg")).cast("int")
    return per_post.select("post_id", polarity.alias("polarity"), polarity_name(polarity).alias("sentiment"),
                           "n_responses", "n_invalid")


def scorer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Counts of (lexicon sentiment, recorded scorer sentiment) over English posts."""
    posts = scored(read_statuses(spark, root).where(F.col("lang") == "en"), read_lexicon(spark, root))
    lexicon = distinct_posts(posts.withColumnRenamed("sentiment", "lexicon_sentiment"), ("lexicon_sentiment",))
    recorded = scorer_sentiment(spark, root).select("post_id", F.col("sentiment").alias("scorer_sentiment"))
    both = lexicon.join(recorded, "post_id").where(
        F.col("lexicon_sentiment").isNotNull() & F.col("scorer_sentiment").isNotNull())
    return both.groupBy("lexicon_sentiment", "scorer_sentiment").agg(F.count(F.lit(1)).alias("n_posts"))


def external_sentiment(spark: SparkSession, root: str, make_service: ServiceFactory) -> DataFrame:
    """Score each English post's cleaned text once with the caller's service."""
    posts = read_statuses(spark, root).where((F.col("lang") == "en") & F.col("text").isNotNull())
    return score_with_service(distinct_posts(posts, ("text",)), make_service)


def score_backlog(spark: SparkSession, root: str, make_service: ServiceFactory, answers_dir: str | None = None,
                  seconds: float = 20.0) -> DataFrame:
    """The outside scorer's sentiment of every English post: ``post_id, polarity, sentiment, source``.

    A valid recorded answer counts as it is (``source`` is ``recorded``).  Only posts without one are sent to the
    service, each with at most ``seconds`` to answer, and its answers are added to the table in ``answers_dir``.  A later run
    with the same table finds them there and asks only about posts whose request failed; those have a NULL polarity.
    """
    answers_dir = answers_dir or work_path(spark, "scorer_answers", fresh=True)
    recorded = scorer_sentiment(spark, root).where(F.col("polarity").isNotNull()).select("post_id", "polarity")
    english = read_statuses(spark, root).where((F.col("lang") == "en") & F.col("text").isNotNull())
    stored = read_batches(spark, answers_dir, SCORER_ANSWERS).where(F.col("polarity").isNotNull()).select("post_id", "polarity")
    # Ids first: the texts of posts that have an answer never leave the scan's stage.
    open_posts = english.join(recorded.union(stored), "post_id", "left_anti")
    answers = score_with_service(distinct_posts(open_posts, ("text",)), make_service, seconds=seconds)
    run = 1 + max((s.last for s in segments(spark, answers_dir)), default=-1)
    BatchTable(answers_dir).write(answers.select(*SCORER_ANSWERS.names), run)

    # Of a post's answers a valid one counts, whichever run it came from.
    service = read_batches(spark, answers_dir, SCORER_ANSWERS).groupBy("post_id").agg(F.max("polarity").alias("polarity"))
    return (english.select("post_id").distinct().join(recorded.withColumn("source", F.lit("recorded")), "post_id", "left")
            .join(service.withColumnRenamed("polarity", "answer"), "post_id", "left")
            .select("post_id", F.coalesce("polarity", "answer").alias("polarity"),
                    polarity_name(F.coalesce("polarity", "answer")).alias("sentiment"),
                    F.coalesce("source", F.lit("service")).alias("source")))


def sentiment_examples(spark: SparkSession, root: str, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """``post_id, text (cleaned), label (polarity), split`` for posts with a recorded polarity."""
    recorded = scorer_sentiment(spark, root).where(F.col("polarity").isNotNull()).select(
        "post_id", F.col("polarity").alias("label"))
    posts = distinct_posts(read_statuses(spark, root).where(F.col("text").isNotNull()), ("text",))
    examples = posts.join(recorded, "post_id").select("post_id", clean_text(F.col("text")).alias("text"), "label")
    return L.with_split(examples, "post_id", seed)


def train_sentiment_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Naive Bayes on cleaned-text tokens learning the recorded polarity; saves the
    model and reports hold-out accuracy."""
    examples = sentiment_examples(spark, root)
    train = examples.where(F.col("split") == "train")
    test = examples.where(F.col("split") == "test")
    model = NB.TextClassifier(unit="word", lowercase=False).fit(train)
    NB.save_model(model, model_path or work_path(spark, "sentiment_model", fresh=True))
    return NB.accuracy_report(NB.predict(model, test), train)


# Reference SQL (DuckDB) over views named after the tables.
_VALID_ANSWERS = """
r AS (SELECT post_id, requested_at, CASE WHEN json_valid(response) THEN response END AS v FROM scorer_responses),
a AS (SELECT post_id, requested_at,
             CASE WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.results.polarity') IN ('BIGINT', 'UBIGINT')
                       AND json_extract(v, '$.results.polarity')::BIGINT IN (0, 2, 4)
                  THEN json_extract(v, '$.results.polarity')::INTEGER END AS p
      FROM r),
recorded AS (
  SELECT post_id, CAST(first(p ORDER BY requested_at DESC, p) FILTER (WHERE p IS NOT NULL) AS INTEGER) AS polarity,
         count(*) AS n_responses, count(*) FILTER (WHERE p IS NULL) AS n_invalid
  FROM a GROUP BY post_id)"""

SCORER_SENTIMENT_SQL = f"""WITH {_VALID_ANSWERS}
SELECT post_id, polarity, {D.polarity_name('polarity')} AS sentiment, n_responses, n_invalid FROM recorded"""

# The service of this statement answers a cleaned text by the lexicon, and fails on an empty one.
SCORE_BACKLOG_SQL = f"""WITH {_VALID_ANSWERS}, {D.LEXICON_MAP},
p AS (SELECT post_id, text FROM {D.first_arrival('text', "lang = 'en' AND text IS NOT NULL")}),
whole AS (SELECT p.post_id, r.polarity IS NOT NULL AS known,
             coalesce(r.polarity, CASE WHEN {D.clean('p.text')} <> '' THEN {D.polarity(D.score('p.text'))} END) AS polarity
      FROM p CROSS JOIN lex LEFT JOIN recorded r ON r.post_id = p.post_id)
SELECT post_id, CAST(polarity AS INTEGER) AS polarity, {D.polarity_name('polarity')} AS sentiment,
       CASE WHEN known THEN 'recorded' ELSE 'service' END AS source FROM whole"""

SCORER_AGREEMENT_SQL = f"""WITH {_VALID_ANSWERS}, {D.LEXICON_MAP},
lexical AS (SELECT post_id, {D.polarity_name(D.polarity(D.score('text')))} AS s
            FROM {D.first_arrival('text', "lang = 'en'")}, lex)
SELECT lexical.s AS lexicon_sentiment, {D.polarity_name('recorded.polarity')} AS scorer_sentiment, count(*) AS n_posts
FROM lexical JOIN recorded USING (post_id)
WHERE lexical.s IS NOT NULL AND recorded.polarity IS NOT NULL
GROUP BY ALL"""

TRAIN_SENTIMENT_MODEL_SQL = D.naive_bayes(f"""WITH {_VALID_ANSWERS},
ex AS (SELECT p.post_id AS id, recorded.polarity AS label, {D.split_of('p.post_id')} AS split,
              {D.tokens(D.clean('p.text'))} AS terms
       FROM {D.first_arrival('text', 'text IS NOT NULL')} p JOIN recorded ON recorded.post_id = p.post_id
       WHERE recorded.polarity IS NOT NULL)""") + "\n" + D.ACCURACY
