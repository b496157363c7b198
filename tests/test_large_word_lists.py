"""Word lists too large to inline are joined instead; the results must equal the
inlined path (the brute-force check of the join path)."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from postlens.functions.text import clean_text
from postlens.operators import words as W
from postlens.operators.enrich import enrich_posts
from postlens.operators.textops import with_lexicon_score, with_stop_words_removed
from postlens.sources.tables import read_statuses, read_table
from postlens.sources.wordlists import lexicon_from, stop_list_from


def _lists(spark, root, limit):
    return (stop_list_from(read_table(spark, root, "stop_words"), limit),
            lexicon_from(read_table(spark, root, "lexicon"), limit))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_probe_decides_inlining(spark, small):
    inline, _ = _lists(spark, small, 10_000)
    joined, _ = _lists(spark, small, 0)
    assert inline.inline and not joined.inline
    assert inline.values == {r.word for r in read_table(spark, small, "stop_words").collect()}


def test_stop_word_removal_paths_agree(spark, odd):
    posts = read_statuses(spark, odd).select("post_id", clean_text(F.col("text")).alias("clean"))
    a, _ = _lists(spark, odd, 10_000)
    b, _ = _lists(spark, odd, 0)
    assert _bag(with_stop_words_removed(posts, "clean", a)) == _bag(with_stop_words_removed(posts, "clean", b))


def test_lexicon_paths_agree(spark, odd):
    posts = read_statuses(spark, odd).select("post_id", clean_text(F.col("text")).alias("clean"))
    _, a = _lists(spark, odd, 10_000)
    _, b = _lists(spark, odd, 0)
    assert _bag(with_lexicon_score(posts, "clean", a)) == _bag(with_lexicon_score(posts, "clean", b))


def test_counts_and_enrichment_paths_agree(spark, odd):
    posts = read_statuses(spark, odd)
    stop_a, lex_a = _lists(spark, odd, 10_000)
    stop_b, lex_b = _lists(spark, odd, 0)
    assert _bag(W.word_counts(posts, stop_a)) == _bag(W.word_counts(posts, stop_b))
    assert _bag(W.empty_post_counts(posts, stop_a)) == _bag(W.empty_post_counts(posts, stop_b))
    assert _bag(enrich_posts(posts, stop_a, lex_a)) == _bag(enrich_posts(posts, stop_b, lex_b))


def test_stop_file_keeps_entries_exactly(spark, scratch_dir):
    import os

    from postlens.sources.wordlists import read_stop_file

    path = os.path.join(scratch_dir, "stop.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("the\nThe\ndon't\nyou \nin\tthe\nthe\n")
    assert read_stop_file(spark, path).values == {"the", "The", "don't", "you ", "in\tthe"}
