"""Profiles of the post feed: languages, places, accounts, arrival delays, text
shape and lexicon sentiment.

Counts "per post" take each post's first arrival (one row per ``post_id``);
counts "per row" take every delivery.  Distinct counts are left to Spark's
distinct-aggregate rewrite, which first aggregates on (group, value) so a hot
group -- the automated account, the English tag -- is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import clean_text, split_words
from postlens.functions.time import utc_date
from postlens.operators.enrich import scored
from postlens.operators.posts import distinct_posts
from postlens.operators.textops import with_stop_words_removed
from postlens.operators.words import ranked
from postlens.plans import _duckdb as D
from postlens.sources.tables import read_statuses
from postlens.sources.wordlists import read_lexicon, read_stop_list

_HOUR_MICROS = 3_600_000_000


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct posts per language tag (NULL its own group)."""
    s = read_statuses(spark, root)
    return s.groupBy("lang").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("post_id").alias("n_posts"))


def geo_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Posts with a place, a point, both or neither, and their missing place parts."""
    p = distinct_posts(read_statuses(spark, root), ("place_name", "country", "latitude", "longitude"))
    has_place = p.place_name.isNotNull() | p.country.isNotNull()
    has_point = p.latitude.isNotNull() & p.longitude.isNotNull()
    kind = (F.when(has_place & has_point, "both").when(has_place, "place_only")
            .when(has_point, "point_only").otherwise("neither"))
    return p.groupBy(kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        _count_if(p.place_name.isNull()).alias("n_place_name_missing"),
        _count_if(p.country.isNull()).alias("n_country_missing"))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per account: posts, rows, languages, first and last creation, posts with a point."""
    s = read_statuses(spark, root)
    point = s.latitude.isNotNull() & s.longitude.isNotNull()
    return s.groupBy("user_id").agg(
        F.count_distinct("post_id").alias("n_posts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("lang").alias("n_langs"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.count_distinct(F.when(point, s.post_id)).alias("n_with_point"))


def top_posters(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most posts, with their English posts and rows."""
    s = read_statuses(spark, root)
    per_user = s.groupBy("user_id").agg(
        F.count_distinct("post_id").alias("n_posts"),
        F.count_distinct(F.when(s.lang == "en", s.post_id)).alias("n_en_posts"),
        F.count(F.lit(1)).alias("n_rows"))
    return ranked(per_user, k, [F.desc("n_posts"), F.asc("user_id")]).select(
        "rank", "user_id", "n_posts", "n_en_posts", "n_rows")


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC creation day: rows, late and early arrivals, worst delay, re-deliveries.

    A row is a re-delivery when its post has an earlier-arriving row.  The
    first arrival per post comes from an aggregate joined back on the post, so
    a post delivered very often is split by adaptive skew-join handling rather
    than held in one window partition.
    """
    s = read_statuses(spark, root).select("post_id", "created_at", "received_at")
    first = s.groupBy("post_id").agg(F.min("received_at").alias("first_received"))
    rows = s.join(first, "post_id")
    delay = F.unix_micros(rows.received_at) - F.unix_micros(rows.created_at)
    return (rows.groupBy(utc_date(rows.created_at).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(delay > _HOUR_MICROS).alias("n_late"),
        _count_if(delay < 0).alias("n_early"),
        (F.max(delay) / 1_000_000).cast("long").alias("max_delay_seconds"),
        _count_if(rows.received_at > rows.first_received).alias("n_redelivered")))


def _flagged_posts(statuses: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Per language: distinct posts, and how many have each flag.

    The flags are computed in the scan, so only they and not the texts are shuffled.
    Of copies that arrived together, one without text counts.
    """
    flagged = statuses.withColumns(flags | {"has_text": F.col("text").isNotNull()})
    posts = distinct_posts(flagged, ("lang", "has_text", *flags))
    return posts.groupBy("lang").agg(F.count(F.lit(1)).alias("n_posts"), *[_count_if(F.col(f)).alias(f) for f in flags])


def post_length_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language: posts with text, mean and largest token count, longest text."""
    s = read_statuses(spark, root).where(F.col("text").isNotNull())
    s = s.withColumn("tokens", F.size(split_words(clean_text(s.text)))).withColumn("chars", F.length("text"))
    return distinct_posts(s, ("lang", "tokens", "chars")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("tokens").alias("avg_tokens"),
        F.max("tokens").cast("int").alias("max_tokens"),
        F.max("chars").cast("int").alias("n_chars_max"))


def empty_after_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Per language: posts whose text empties on cleaning or on stop-word removal."""
    s = read_statuses(spark, root).withColumn("clean", clean_text(F.col("text")))
    s = with_stop_words_removed(s, "clean", read_stop_list(spark, root), "rest")
    flags = {"n_null_text": s.text.isNull(), "n_empty_clean": s.clean == "", "n_empty_after_stop": s.rest == ""}
    return _flagged_posts(s, flags)


def link_cut_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per language: posts cut at ``https`` and posts losing words after the link."""
    s = read_statuses(spark, root).where(F.col("text").isNotNull())
    at = F.instr(s.text, "https")
    tail = F.substr(s.text, at + 5)
    lost = (at > 0) & tail.rlike(r"(?s)^\S*\s.*[A-Za-z]")
    return _flagged_posts(s, {"n_cut": at > 0, "n_lost": lost, "n_upper_only": s.text.contains("HTTPS") & (at == 0)})


def repeated_texts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` cleaned texts posted most often as distinct posts."""
    p = distinct_posts(read_statuses(spark, root), ("user_id", "text"))
    p = p.select("post_id", "user_id", clean_text(p.text).alias("clean")).where(F.col("clean") != "")
    per_text = p.groupBy("clean").agg(F.count(F.lit(1)).alias("n_posts"),
                                      F.count_distinct("user_id").alias("n_users"))
    return ranked(per_text, k, [F.desc("n_posts"), F.asc("clean")]).select("rank", "clean", "n_posts", "n_users")


def _english_scored(spark: SparkSession, root: str, columns: tuple[str, ...],
                    with_text_only: bool = False) -> DataFrame:
    """One row per English post: ``columns``, ``score``, ``sentiment`` and ``has_text``, scored before the shuffle."""
    s = read_statuses(spark, root).where(F.col("lang") == "en")
    if with_text_only:
        s = s.where(F.col("text").isNotNull())
    s = scored(s, read_lexicon(spark, root)).withColumn("has_text", F.col("text").isNotNull())
    return distinct_posts(s, columns + ("has_text", "score", "sentiment"))


def _sentiment_counts(df: DataFrame) -> list[Column]:
    return [_count_if(df.sentiment == "positive").alias("n_positive"),
            _count_if(df.sentiment == "neutral").alias("n_neutral"),
            _count_if(df.sentiment == "negative").alias("n_negative")]


def sentiment_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of English posts per place country."""
    p = _english_scored(spark, root, ("country",))
    return p.groupBy("country").agg(F.count(F.lit(1)).alias("n_posts"), *_sentiment_counts(p),
                                    _count_if(~p.has_text).alias("n_null_text"))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of English posts per UTC creation day, with the mean score."""
    p = _english_scored(spark, root, ("created_at",))
    return p.groupBy(utc_date(p.created_at).alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"), *_sentiment_counts(p),
        _count_if(~p.has_text).alias("n_null_text"),
        F.avg("score").alias("mean_score"))


def user_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment counts and total score per account over its English posts."""
    p = _english_scored(spark, root, ("user_id",), with_text_only=True)
    return p.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"), *_sentiment_counts(p),
                                    F.sum("score").cast("long").alias("total_score"))


def sentiment_words(spark: SparkSession, root: str) -> DataFrame:
    """How often each lexicon word occurs in English posts, and its score contribution."""
    lexicon = read_lexicon(spark, root)
    s = read_statuses(spark, root).where((F.col("lang") == "en") & F.col("text").isNotNull())
    found = split_words(clean_text(s.text))
    if lexicon.inline:  # the few words that count are picked in the scan, before posts are shuffled
        found = F.filter(found, lambda w: w.isin(sorted(lexicon.weights)))
    p = distinct_posts(s.withColumn("words", found), ("words",))
    hits = p.select("post_id", F.explode("words").alias("word"))
    if not lexicon.inline:
        hits = hits.join(lexicon.table.select("word"), "word", "left_semi")
    per_word = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n_occurrences"),
                                        F.count_distinct("post_id").alias("n_posts"))
    table = F.broadcast(lexicon.table) if lexicon.inline else lexicon.table
    out = table.join(per_word, "word", "left")
    n_occ = F.coalesce(out.n_occurrences, F.lit(0)).cast("long")
    return out.select("word", "weight", n_occ.alias("n_occurrences"),
                      F.coalesce(out.n_posts, F.lit(0)).cast("long").alias("n_posts"),
                      (out.weight * n_occ).cast("long").alias("contribution"))



# Reference SQL (DuckDB) over views named after the tables.
LANGUAGE_COUNTS_SQL = "SELECT lang, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts FROM statuses GROUP BY lang"

GEO_COVERAGE_SQL = f"""
SELECT kind, count(*) AS n_posts, count(*) FILTER (WHERE place_name IS NULL) AS n_place_name_missing,
       count(*) FILTER (WHERE country IS NULL) AS n_country_missing
FROM (SELECT *, CASE WHEN (place_name IS NOT NULL OR country IS NOT NULL)
                          AND latitude IS NOT NULL AND longitude IS NOT NULL THEN 'both'
                     WHEN place_name IS NOT NULL OR country IS NOT NULL THEN 'place_only'
                     WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 'point_only'
                     ELSE 'neither' END AS kind
      FROM {D.first_arrival('place_name, country, latitude, longitude')})
GROUP BY kind
"""

USER_ACTIVITY_SQL = """
SELECT user_id, count(DISTINCT post_id) AS n_posts, count(*) AS n_rows, count(DISTINCT lang) AS n_langs,
       min(created_at) AS first_created, max(created_at) AS last_created,
       count(DISTINCT post_id) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS n_with_point
FROM statuses GROUP BY user_id
"""

TOP_POSTERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, user_id) AS INTEGER) AS rank, user_id, n_posts, n_en_posts, n_rows
FROM (SELECT user_id, count(DISTINCT post_id) AS n_posts,
             count(DISTINCT post_id) FILTER (WHERE lang = 'en') AS n_en_posts, count(*) AS n_rows
      FROM statuses GROUP BY user_id)
QUALIFY rank <= 20
"""

ARRIVAL_LATENESS_SQL = """
SELECT CAST(s.created_at AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(s.received_at) - epoch_us(s.created_at) > 3600000000) AS n_late,
       count(*) FILTER (WHERE epoch_us(s.received_at) - epoch_us(s.created_at) < 0) AS n_early,
       CAST(trunc(max(epoch_us(s.received_at) - epoch_us(s.created_at)) / 1000000) AS BIGINT) AS max_delay_seconds,
       count(*) FILTER (WHERE s.received_at > f.first_received) AS n_redelivered
FROM statuses s JOIN (SELECT post_id, min(received_at) AS first_received FROM statuses GROUP BY post_id) f
  ON s.post_id = f.post_id
GROUP BY ALL
"""

POST_LENGTH_BY_LANGUAGE_SQL = f"""
SELECT lang, count(*) AS n_posts, avg(len({D.tokens(D.clean('text'))})) AS avg_tokens,
       CAST(max(len({D.tokens(D.clean('text'))})) AS INTEGER) AS max_tokens,
       CAST(max(length(text)) AS INTEGER) AS n_chars_max
FROM {D.first_arrival('lang, text', 'text IS NOT NULL')}
GROUP BY lang
"""

EMPTY_AFTER_CLEANING_SQL = f"""
WITH {D.STOP_LIST}
SELECT lang, count(*) AS n_posts, count(*) FILTER (WHERE text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE {D.clean('text')} = '') AS n_empty_clean,
       count(*) FILTER (WHERE text IS NOT NULL AND len({D.without_stop(D.tokens(D.clean('text')))}) = 0)
         AS n_empty_after_stop
FROM {D.first_arrival('lang, text')}, stop
GROUP BY lang
"""

LINK_CUT_LOSS_SQL = r"""
SELECT lang, count(*) AS n_posts, count(*) FILTER (WHERE strpos(text, 'https') > 0) AS n_cut,
       count(*) FILTER (WHERE strpos(text, 'https') > 0
                        AND regexp_matches(substr(text, strpos(text, 'https') + 5),
                                           '^[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r](?s:.)*[A-Za-z]')) AS n_lost,
       count(*) FILTER (WHERE strpos(text, 'HTTPS') > 0 AND strpos(text, 'https') = 0) AS n_upper_only
FROM """ + D.first_arrival("lang, text", "text IS NOT NULL") + " GROUP BY lang"

REPEATED_TEXTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, clean) AS INTEGER) AS rank, clean, n_posts, n_users
FROM (SELECT {D.clean('text')} AS clean, count(*) AS n_posts, count(DISTINCT user_id) AS n_users
      FROM {D.first_arrival('user_id, text')} WHERE {D.clean('text')} <> '' GROUP BY 1)
QUALIFY rank <= 20
"""

_ENGLISH_SCORED = f"""
WITH {D.LEXICON_MAP},
p AS (SELECT f.*, {D.score('f.text')} AS score FROM {{posts}} f, lex),
q AS (SELECT *, {D.polarity_name(D.polarity('score'))} AS sentiment FROM p)
"""

_SENTIMENT_COUNTS = """count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS n_neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative"""

SENTIMENT_BY_COUNTRY_SQL = _ENGLISH_SCORED.format(posts=D.first_arrival("country, text", "lang = 'en'")) + f"""
SELECT country, count(*) AS n_posts, {_SENTIMENT_COUNTS}, count(*) FILTER (WHERE text IS NULL) AS n_null_text
FROM q GROUP BY country
"""

DAILY_SENTIMENT_SQL = _ENGLISH_SCORED.format(posts=D.first_arrival("created_at, text", "lang = 'en'")) + f"""
SELECT CAST(created_at AS DATE) AS day, count(*) AS n_posts, {_SENTIMENT_COUNTS},
       count(*) FILTER (WHERE text IS NULL) AS n_null_text, avg(score) AS mean_score
FROM q GROUP BY 1
"""

USER_SENTIMENT_SQL = _ENGLISH_SCORED.format(
    posts=D.first_arrival("user_id, text", "lang = 'en' AND text IS NOT NULL")) + f"""
SELECT user_id, count(*) AS n_posts, {_SENTIMENT_COUNTS}, CAST(sum(score) AS BIGINT) AS total_score
FROM q GROUP BY user_id
"""

SENTIMENT_WORDS_SQL = f"""
WITH toks AS (SELECT post_id, unnest({D.tokens(D.clean('text'))}) AS word
              FROM {D.first_arrival('text', "lang = 'en' AND text IS NOT NULL")}),
hits AS (SELECT word, count(*) AS n_occurrences, count(DISTINCT post_id) AS n_posts FROM toks GROUP BY word)
SELECT l.word, l.weight, coalesce(h.n_occurrences, 0) AS n_occurrences, coalesce(h.n_posts, 0) AS n_posts,
       CAST(l.weight * coalesce(h.n_occurrences, 0) AS BIGINT) AS contribution
FROM lexicon l LEFT JOIN hits h ON l.word = h.word
"""
