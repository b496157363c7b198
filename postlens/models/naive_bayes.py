"""Multinomial naive Bayes text classifiers, trained from distributed counts.

Training is one pass that counts ``(label, term)`` pairs on the cluster, so it
spreads over as many tasks as the data has splits.  With smoothing 1, N training
rows, C labels present, and V distinct training terms (or all slots for hashed
words):

    log_prior(c)    = ln((rows of c + 1) / (N + C))
    log_theta(c, t) = ln((count of t in c + 1) / (terms in c + V))

The model stays a table with one row per term, holding ``ln(count + 1)`` for the
labels the term occurs with: the other labels would add ln(1) = 0.  Prediction
joins term counts to it, in batches or in each micro-batch of a stream.  Common terms are marked
in the table and broadcast, so that no task has to join all texts that hold one.  Spark's driver
sees one short record per label only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import split_chars, split_words
from postlens.models.labelled import HASH_SLOTS
from postlens.session import work_path
from postlens.sinks.writers import replace_table

SMOOTHING = 1.0
UNITS = ("word", "char", "hashed")
# Scores closer than this many decimals are ties; sums of logarithms differ in
# their last digits with the order of summation.
SCORE_DECIMALS = 9
# A term is common if it makes up at least this share of all training terms, so at most 10,000 terms are;
# longer ones are left out to bound what is broadcast.
COMMON_SHARE, COMMON_LENGTH = 1e-4, 100


@dataclass
class TextClassifier:
    """Settings of a naive Bayes text classifier.

    ``unit`` is ``word`` (white-space separated terms), ``char`` (Unicode code
    points) or ``hashed`` (words hashed into ``slots`` slots).  ``lowercase``
    lower-cases the text before splitting.
    """

    unit: str = "word"
    lowercase: bool = True
    slots: int = HASH_SLOTS

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(f"unit must be one of {UNITS}, not {self.unit!r}")

    def occurrences(self, rows: DataFrame, key: str, text_col: str) -> DataFrame:
        """``key, term, tf``: the terms of every row, and a NULL term for the row itself; not summed."""
        text = F.lower(text_col) if self.lowercase else F.col(text_col)
        words = split_chars(text) if self.unit == "char" else split_words(text)
        found = rows.select(key, F.coalesce(words, F.array().cast("array<string>")).alias("_words"))
        if self.unit == "hashed":
            hashed = HashingTF(inputCol="_words", outputCol="_v", numFeatures=self.slots).transform(found)
            # The sparse vector is unpacked without leaving the JVM.
            v = F.from_json(F.to_json(F.struct("_v")), "_v struct<indices: array<string>, values: array<double>>")["_v"]
            terms = F.transform(F.arrays_zip(v["indices"].alias("term"), v["values"].alias("tf")),
                                lambda p: F.struct(p["term"].alias("term"), p["tf"].cast("long").alias("tf")))
            found = hashed.select(key, terms.alias("_terms"))
        else:
            found = found.select(key, F.transform("_words", lambda w: F.struct(
                w.alias("term"), F.lit(1).cast("long").alias("tf"))).alias("_terms"))
        itself = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(1).cast("long").alias("tf")))
        return found.select(key, F.explode(F.concat(itself, "_terms")).alias("_t")).select(key, "_t.term", "_t.tf")

    def fit(self, train: DataFrame, text_col: str = "text", label_col: str = "label") -> NaiveBayesModel:
        """Fit on ``text_col`` and the integer ``label_col`` (rows with a NULL label are left out)."""
        labelled = train.where(F.col(label_col).isNotNull()).select(F.col(label_col).alias("label"), text_col)
        counts = replace_table(
            self.occurrences(labelled, "label", text_col).groupBy("label", "term").agg(F.sum("tf").alias("tf")),
            work_path(train.sparkSession, "naive_bayes/counts", fresh=True))
        is_term = F.col("term").isNotNull()
        per_label = counts.groupBy("label").agg(
            F.sum(F.when(~is_term, F.col("tf"))).alias("n_rows"),
            F.sum(F.when(is_term, F.col("tf")).otherwise(0)).alias("n_terms")).collect()
        if not per_label:
            raise ValueError("naive Bayes needs at least one training row; the training set is empty")
        common = F.sum("tf") >= COMMON_SHARE * sum(r.n_terms for r in per_label)
        weights = replace_table(
            counts.where(is_term).groupBy("term").agg(
                F.collect_list(F.struct("label", F.log(F.col("tf") + SMOOTHING).alias("weight"))).alias("weights"),
                (common & (F.length("term") <= COMMON_LENGTH)).alias("common")),
            work_path(train.sparkSession, "naive_bayes/weights", fresh=True))
        vocabulary = self.slots if self.unit == "hashed" else weights.count()
        n_rows = sum(r.n_rows for r in per_label)
        classes = [ClassWeights(r.label, math.log((r.n_rows + SMOOTHING) / (n_rows + SMOOTHING * len(per_label))),
                                math.log(max(r.n_terms + SMOOTHING * vocabulary, 1.0)))
                   for r in sorted(per_label, key=lambda r: r.label)]
        return NaiveBayesModel(self, classes, weights)


@dataclass(frozen=True)
class ClassWeights:
    """What a label adds to the score of a text: once, and (taken off) per known term."""

    label: int
    log_prior: float
    log_terms: float


@dataclass
class NaiveBayesModel:
    settings: TextClassifier
    classes: list[ClassWeights]
    weights: DataFrame  # term, weights array<struct<label, weight>>, common boolean


def _per_class(model: NaiveBayesModel, which: str, names: list[str]) -> DataFrame:
    """``term`` and its weight for every class, in one column each, for the terms that meet the condition ``which``."""
    by_label = F.map_from_entries(F.col("weights").cast("array<struct<label: int, weight: double>>"))
    return model.weights.where(which).select("term", *[
        F.coalesce(F.try_element_at(by_label, F.lit(c.label)), F.lit(0.0)).alias(name)
        for c, name in zip(model.classes, names)])


def _text_sums(model: NaiveBayesModel, keyed: DataFrame, text_col: str, sums: list[str]) -> DataFrame:
    """Per ``_key`` the summed weights of its terms for every class, ``_known`` terms and ``_copies`` of the text.

    Common terms meet a broadcast table and are summed up before the first shuffle, which a text crosses as one
    row and one more for each of its other terms.  In the join of those, the row of the text itself takes part under
    its key, after a space: no term is written so, and such rows spread over all tasks.
    """
    weights = [f"_w{i}" for i in range(len(sums))]
    every_term = model.settings.unit == "hashed"
    is_term, found = F.col("term").isNotNull(), F.col(weights[0]).isNotNull()
    near = (model.settings.occurrences(keyed, "_key", text_col)
            .join(F.broadcast(_per_class(model, "common", weights)), "term", "left")
            .groupBy("_key", F.when(is_term & ~found, F.col("term")).alias("_other"))
            .agg(*[F.sum(F.coalesce(F.col("tf") * F.col(w), F.lit(0.0))).alias(s) for w, s in zip(weights, sums)],
                 F.sum(F.when(is_term, F.col("tf")).otherwise(0)).alias("_known"),
                 F.sum(F.when(is_term, 0).otherwise(F.col("tf"))).alias("_copies")))
    others = _per_class(model, "NOT common", weights).withColumnRenamed("term", "_term")
    joined = near.join(others, F.coalesce("_other", F.concat(F.lit(" "), "_key")) == F.col("_term"), "left")
    if not every_term:
        joined = joined.where(F.col("_other").isNull() | found)
    return joined.groupBy("_key").agg(
        *[F.sum(F.col(s) + F.coalesce(F.col("_known") * F.col(w), F.lit(0.0))).alias(s) for w, s in zip(weights, sums)],
        F.sum("_known").alias("_known"), F.sum("_copies").alias("_copies"))


def predict(model: NaiveBayesModel, rows: DataFrame, prediction_col: str = "prediction",
            text_col: str = "text") -> DataFrame:
    """``rows`` with the best label of ``text_col`` as an integer; ties go to the lowest label.

    Terms unknown to the model are passed over, a text without known terms gets
    the largest prior, and NULL text a NULL prediction.  Each distinct text is
    scored once, under its digest: copies collapse before the shuffle, and no
    text crosses it.
    """
    digest = F.md5(text_col)
    keyed = rows.where(F.col(text_col).isNotNull()).select(digest.alias("_key"), text_col)
    sums = [f"_sum{i}" for i in range(len(model.classes))]
    texts = _text_sums(model, keyed, text_col, sums)
    scores = [F.struct(F.round(F.lit(c.log_prior) + (F.col(s) - F.col("_known") * c.log_terms) / F.col("_copies"),
                               SCORE_DECIMALS).alias("score"), F.lit(-c.label).alias("minus_label"))
              for c, s in zip(model.classes, sums)]
    picked = texts.select("_key", (-F.array_max(F.array(*scores))["minus_label"]).cast("int").alias(prediction_col))
    return rows.withColumn("_key", digest).join(picked, "_key", "left").drop("_key")


def save_model(model: NaiveBayesModel, path: str, overwrite: bool = False) -> str:
    """Save to ``path``; an existing model there is an error unless ``overwrite``."""
    spark, mode = model.weights.sparkSession, "overwrite" if overwrite else "error"
    model.weights.write.mode(mode).parquet(f"{path}/weights")
    s = model.settings
    spark.createDataFrame(
        [(s.unit, s.lowercase, s.slots, c.label, c.log_prior, c.log_terms) for c in model.classes],
        "unit string, lowercase boolean, slots int, label int, log_prior double, log_terms double",
    ).coalesce(1).write.mode(mode).parquet(f"{path}/classes")
    return path


def load_model(path: str, spark: SparkSession | None = None) -> NaiveBayesModel:
    """Load a saved model, optionally through a given session."""
    spark = spark or SparkSession.active()
    rows = spark.read.parquet(f"{path}/classes").orderBy("label").collect()
    settings = TextClassifier(*[rows[0][f.name] for f in fields(TextClassifier)])
    classes = [ClassWeights(*[r[f.name] for f in fields(ClassWeights)]) for r in rows]
    return NaiveBayesModel(settings, classes, spark.read.parquet(f"{path}/weights"))


def accuracy_report(predictions: DataFrame, train: DataFrame, label_col: str = "label",
                    prediction_col: str = "prediction") -> DataFrame:
    """One row: ``n_train, n_test, n_correct, accuracy`` (NULL accuracy without test rows).

    ``predictions`` are the scored test rows, ``train`` the training rows
    (counted through a scalar subquery).
    """
    hit = F.col(label_col) == F.col(prediction_col)
    agg = predictions.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(hit).cast("long").alias("n_correct"))
    n_train = train.agg(F.count(F.lit(1))).scalar()
    return agg.select(n_train.cast("long").alias("n_train"), "n_test", "n_correct",
                      F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")).alias("accuracy"))


def confusion(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """``label, prediction, n`` for every pair that occurs."""
    return predictions.groupBy(F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def class_metrics(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Per code seen as a label or a prediction: counts, precision and recall."""
    pairs = confusion(predictions, label_col, prediction_col)
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("label").alias("code"), F.col("n").alias("actual"), F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("correct")),
        F.struct(F.col("prediction").alias("code"), F.lit(0).cast("long").alias("actual"),
                 F.col("n").alias("predicted"), F.lit(0).cast("long").alias("correct")),
    )).alias("s")).select("s.*")
    per = sides.groupBy("code").agg(F.sum("actual").alias("n_actual"), F.sum("predicted").alias("n_predicted"),
                                    F.sum("correct").alias("n_correct"))
    return per.select(
        F.col("code").cast("int").alias("label"), "n_actual", "n_predicted", "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_predicted")).alias("precision"),
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_actual")).alias("recall"))


def class_priors(train: DataFrame, label_col: str = "label") -> DataFrame:
    """``label, n_rows, log_prior`` of the training rows (smoothing 1).

    The per-label table has one row per class, so the totals over it are a
    window over a handful of rows.
    """
    per = train.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    everything = Window.partitionBy()
    n, c = F.sum("n_rows").over(everything), F.count(F.lit(1)).over(everything)
    return per.select("label", "n_rows", F.log((F.col("n_rows") + SMOOTHING) / (n + SMOOTHING * c)).alias("log_prior"))


def term_log_likelihoods(train_terms: DataFrame, classes: list, label_col: str = "label",
                         term_col: str = "term", tf_col: str = "tf") -> DataFrame:
    """``label, term, n, log_theta`` for every class in ``classes`` and vocabulary term.

    ``train_terms`` holds long-form counts of the training rows; ``classes`` are
    the labels present among the training rows (a class whose rows have no
    terms still gets a row per term).  The counts of a term are gathered in one
    row and looked up for every class, so every (class, term) pair -- zero
    counts included -- comes out without a cross join.
    """
    label_type = train_terms.schema[label_col].dataType
    counts = train_terms.groupBy(F.col(label_col).alias("label"), F.col(term_col).alias("term")).agg(
        F.sum(tf_col).alias("n"))
    per_term = counts.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("_n"))
    every_class = F.array(*[F.lit(c).cast(label_type) for c in sorted(classes)])
    pairs = per_term.select("term", F.explode(F.transform(every_class, lambda c: F.struct(
        c.alias("label"), F.coalesce(F.try_element_at("_n", c), F.lit(0)).cast("long").alias("n")))).alias("_p"))
    long_form = pairs.select("_p.label", "term", "_p.n")
    # One row per class.
    totals = long_form.groupBy("label").agg(F.sum("n").alias("_total"), F.count(F.lit(1)).alias("_v"))
    with_totals = long_form.join(totals, "label")
    return with_totals.select(
        "label", "term", "n",
        F.log((F.col("n") + SMOOTHING) / (F.col("_total") + SMOOTHING * F.col("_v"))).alias("log_theta"))
