"""Declared schemas of the tables postlens reads and writes.

Reading with a declared schema means no inference pass over the data and a
stable layout for streams, whose schema must be fixed before the first file
arrives.
"""

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

# A post as the feed delivers it, flattened.
STATUSES = StructType([
    StructField("post_id", LongType()),
    StructField("created_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("user_id", LongType()),
    StructField("lang", StringType()),
    StructField("text", StringType()),
    StructField("place_name", StringType()),
    StructField("country", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
])

# One raw feed line as landed.
STATUS_JSON = StructType([
    StructField("line_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("value", StringType()),
])

STOP_WORDS = StructType([StructField("word", StringType())])

LEXICON = StructType([
    StructField("word", StringType()),
    StructField("weight", IntegerType()),
])

LABELLED_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("value", StringType()),
])

SCORER_RESPONSES = StructType([
    StructField("post_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("response", StringType()),
])

# Answers of the outside scorer that live requests brought.
SCORER_ANSWERS = StructType([
    StructField("post_id", LongType()),
    StructField("response", StringType()),
    StructField("error", StringType()),
    StructField("polarity", IntegerType()),
])

DOCUMENTS = StructType([
    StructField("doc_id", LongType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("source", StringType()),
    StructField("n_chars", LongType()),
])

LABELS = StructType([
    StructField("doc_id", LongType()),
    StructField("quality", IntegerType()),
    StructField("toxic", IntegerType()),
])

TABLES = {
    "statuses": STATUSES,
    "status_json": STATUS_JSON,
    "stop_words": STOP_WORDS,
    "lexicon": LEXICON,
    "labelled_lines": LABELLED_LINES,
    "scorer_responses": SCORER_RESPONSES,
    "documents": DOCUMENTS,
    "labels": LABELS,
}

# The enriched record: the feed key plus six strings.
ENRICHED = StructType([
    StructField("post_id", LongType()),
    StructField("created_at", StringType()),
    StructField("geo_info", StringType()),
    StructField("text", StringType()),
    StructField("stop_word_removed_text", StringType()),
    StructField("intents", StringType()),
    StructField("sentiment", StringType()),
])

# The parts of a v1.1 feed document that ingest reads: a status, or a delete notice.
STATUS_DOCUMENT = StructType([
    StructField("created_at", StringType()),
    StructField("id", LongType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("user", StructType([StructField("id", LongType())])),
    StructField("place", StructType([
        StructField("full_name", StringType()),
        StructField("country", StringType()),
    ])),
    StructField("geo", StructType([
        StructField("coordinates", ArrayType(DoubleType())),
    ])),
    # Present on delete notices only.
    StructField("delete", StructType([
        StructField("status", StructType([StructField("id", LongType())])),
    ])),
])

# A status with the hashtags that the feed found in its text.
TAGGED_STATUS_DOCUMENT = StructType([
    *STATUS_DOCUMENT.fields,
    StructField("entities", StructType([
        StructField("hashtags", ArrayType(StructType([StructField("text", StringType())]))),
    ])),
])

WORD_COUNTS = StructType([
    StructField("word", StringType()),
    StructField("n", LongType()),
])

QUARANTINE = StructType([
    StructField("line_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("value", StringType()),
    StructField("reason", StringType()),
])

