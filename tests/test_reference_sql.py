"""Every job that has reference SQL returns the same rows as DuckDB running it,
on the regular tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from postlens.plans import documents, enrichment, feed, intents, posts, profiles, scorer, words
from tests.oracle import assert_same

PAIRS = {
    "clean_text": (posts.clean_text, posts.CLEAN_TEXT_SQL),
    "remove_stop_words": (posts.remove_stop_words, posts.REMOVE_STOP_WORDS_SQL),
    "geo_info": (posts.geo_info, posts.GEO_INFO_SQL),
    "score_sentiment": (posts.score_sentiment, posts.SCORE_SENTIMENT_SQL),
    "normalized_stop_words": (posts.normalized_stop_words, posts.NORMALIZED_STOP_WORDS_SQL),
    "unmatchable_stop_words": (posts.unmatchable_stop_words, posts.UNMATCHABLE_STOP_WORDS_SQL),
    "word_counts": (words.word_counts, words.WORD_COUNTS_SQL),
    "keep_empty_word_counts": (words.keep_empty_word_counts, words.KEEP_EMPTY_WORD_COUNTS_SQL),
    "daily_word_counts": (words.daily_word_counts, words.DAILY_WORD_COUNTS_SQL),
    "top_words": (words.top_words, words.TOP_WORDS_SQL),
    "top_words_by_language": (words.top_words_by_language, words.TOP_WORDS_BY_LANGUAGE_SQL),
    "language_counts": (profiles.language_counts, profiles.LANGUAGE_COUNTS_SQL),
    "geo_coverage": (profiles.geo_coverage, profiles.GEO_COVERAGE_SQL),
    "user_activity": (profiles.user_activity, profiles.USER_ACTIVITY_SQL),
    "top_posters": (profiles.top_posters, profiles.TOP_POSTERS_SQL),
    "arrival_lateness": (profiles.arrival_lateness, profiles.ARRIVAL_LATENESS_SQL),
    "post_length_by_language": (profiles.post_length_by_language, profiles.POST_LENGTH_BY_LANGUAGE_SQL),
    "empty_after_cleaning": (profiles.empty_after_cleaning, profiles.EMPTY_AFTER_CLEANING_SQL),
    "link_cut_loss": (profiles.link_cut_loss, profiles.LINK_CUT_LOSS_SQL),
    "repeated_texts": (profiles.repeated_texts, profiles.REPEATED_TEXTS_SQL),
    "sentiment_by_country": (profiles.sentiment_by_country, profiles.SENTIMENT_BY_COUNTRY_SQL),
    "daily_sentiment": (profiles.daily_sentiment, profiles.DAILY_SENTIMENT_SQL),
    "user_sentiment": (profiles.user_sentiment, profiles.USER_SENTIMENT_SQL),
    "sentiment_words": (profiles.sentiment_words, profiles.SENTIMENT_WORDS_SQL),
    "scorer_requests": (posts.scorer_requests, posts.SCORER_REQUESTS_SQL),
    "enrich_backfill": (enrichment.enrich_backfill, enrichment.ENRICH_BACKFILL_SQL),
    "enriched_text_export": (enrichment.enriched_text_export, enrichment.ENRICHED_TEXT_EXPORT_SQL),
    "enriched_upsert": (enrichment.enriched_upsert, enrichment.ENRICHED_UPSERT_SQL),
    "enrich_with_intents": (enrichment.enrich_with_intents, enrichment.ENRICH_WITH_INTENTS_SQL),
    "sentiment_by_hashtag": (feed.sentiment_by_hashtag, feed.SENTIMENT_BY_HASHTAG_SQL),
    "dedupe_statuses": (feed.dedupe_statuses, feed.DEDUPE_STATUSES_SQL),
    "quarantine_statuses": (feed.quarantine_statuses, feed.QUARANTINE_STATUSES_SQL),
    "ingest_status_json": (feed.ingest_status_json, feed.INGEST_STATUS_JSON_SQL),
    "apply_delete_notices": (feed.apply_delete_notices, feed.APPLY_DELETE_NOTICES_SQL),
    "parse_labelled_lines": (intents.parse_labelled_lines, intents.PARSE_LABELLED_LINES_SQL),
    "train_test_split": (intents.train_test_split, intents.TRAIN_TEST_SPLIT_SQL),
    "term_frequencies": (intents.term_frequencies, intents.TERM_FREQUENCIES_SQL),
    "char_frequencies": (intents.char_frequencies, intents.CHAR_FREQUENCIES_SQL),
    "label_distribution": (intents.label_distribution, intents.LABEL_DISTRIBUTION_SQL),
    "nb_priors": (intents.nb_priors, intents.NB_PRIORS_SQL),
    "nb_likelihoods": (intents.nb_likelihoods, intents.NB_LIKELIHOODS_SQL),
    "predict_intents": (intents.predict_intents, intents.PREDICT_INTENTS_SQL),
    "intent_confusion": (intents.intent_confusion, intents.INTENT_CONFUSION_SQL),
    "per_class_metrics": (intents.per_class_metrics, intents.PER_CLASS_METRICS_SQL),
    "train_intent_model": (intents.train_intent_model, intents.TRAIN_INTENT_MODEL_SQL),
    "train_intent_model_chars": (intents.train_intent_model_chars, intents.TRAIN_INTENT_MODEL_CHARS_SQL),
    "scorer_sentiment": (scorer.scorer_sentiment, scorer.SCORER_SENTIMENT_SQL),
    "scorer_agreement": (scorer.scorer_agreement, scorer.SCORER_AGREEMENT_SQL),
    "train_sentiment_model": (scorer.train_sentiment_model, scorer.TRAIN_SENTIMENT_MODEL_SQL),
    "quality_classifier": (documents.quality_classifier, documents.QUALITY_CLASSIFIER_SQL),
    "toxicity_classifier": (documents.toxicity_classifier, documents.TOXICITY_CLASSIFIER_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    root = request.getfixturevalue(tables)
    job, sql = PAIRS[name]
    assert_same(job(spark, root), root, sql)
