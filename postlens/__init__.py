"""postlens: Spark-native analytics for streams of short social posts.

The package cleans and tokenises post text, removes stop words, enriches
posts with location, time, sentiment and intent, keeps running word counts
that survive a restart, and trains, evaluates and applies naive Bayes text
classifiers.  Every transform is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so the same code serves a historical backfill and
a Structured Streaming query.

Layout:

* ``functions``  column expressions (cleaning, tokens, geo summary, time, sentiment)
* ``sources``    table readers with declared schemas, word lists, raw feed parsing
* ``operators``  table-level operators (enrichment, word counts, de-duplication, profiles, sketches)
* ``models``     labelled-line parsing, features and naive Bayes training/serving
* ``sinks``      table, text and upsert writers
* ``streaming``  Structured Streaming jobs with checkpoints
* ``plans``      ready-made jobs of the form ``job(spark, root) -> DataFrame`` over a folder of tables
"""

__version__ = "0.1.0"
