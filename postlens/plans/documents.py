"""The naive Bayes text classifier on a second task: labelled documents.

Documents are long (up to tens of thousands of words) and the whole text is
used.  The labels table is joined to the documents on ``doc_id``; the split
is the same seeded MD5 rule as for the intent lines, on ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.models import labelled as L
from postlens.models import naive_bayes as NB
from postlens.plans import _duckdb as D
from postlens.session import work_path
from postlens.sources.tables import read_table


def document_examples(spark: SparkSession, root: str, label: str, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """``doc_id, text, label, split`` for labelled documents with text."""
    labels = read_table(spark, root, "labels").where(F.col(label).isNotNull()).select(
        "doc_id", F.col(label).alias("label"))
    docs = read_table(spark, root, "documents").where(F.col("text").isNotNull()).select("doc_id", "text")
    return L.with_split(docs.join(labels, "doc_id"), "doc_id", seed)


def _classify(spark: SparkSession, root: str, label: str, model_path: str | None) -> DataFrame:
    examples = document_examples(spark, root, label)
    train = examples.where(F.col("split") == "train")
    test = examples.where(F.col("split") == "test")
    model = NB.TextClassifier(unit="word", lowercase=True).fit(train)
    NB.save_model(model, model_path or work_path(spark, f"{label}_model", fresh=True))
    return NB.accuracy_report(NB.predict(model, test), train)


def quality_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Hold-out accuracy of naive Bayes on document quality labels."""
    return _classify(spark, root, "quality", model_path)


def toxicity_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Hold-out accuracy of naive Bayes on document toxicity labels."""
    return _classify(spark, root, "toxic", model_path)


def _document_sql(label: str) -> str:
    return D.naive_bayes(f"""WITH ex AS (
  SELECT d.doc_id AS id, l.{label} AS label, {D.split_of('d.doc_id')} AS split, {D.tokens('lower(d.text)')} AS terms
  FROM documents d JOIN labels l ON l.doc_id = d.doc_id
  WHERE d.text IS NOT NULL AND l.{label} IS NOT NULL)""") + "\n" + D.ACCURACY


# Reference SQL (DuckDB) over views named after the tables.
QUALITY_CLASSIFIER_SQL = _document_sql("quality")
TOXICITY_CLASSIFIER_SQL = _document_sql("toxic")
