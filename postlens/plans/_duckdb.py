"""DuckDB spellings of the text rules, used to build the reference SQL that
tests compare the Spark jobs with.  Tables are views named after the tables."""

# The six white-space characters as a DuckDB string expression.
WHITESPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def clean(col: str) -> str:
    """Cleaned text: cut at 'https', ASCII letters and white space only, trimmed, lower-case."""
    return (f"lower(trim(regexp_replace(split_part({col}, 'https', 1), "
            rf"'[^a-zA-Z \t\n\x0B\f\r]', '', 'g'), {WHITESPACE}))")


def tokens(expr: str) -> str:
    """Maximal runs of non-white-space."""
    return rf"regexp_extract_all({expr}, '[^ \t\n\x0B\f\r]+')"


def chars(expr: str) -> str:
    """Unicode code points as one-character strings."""
    return f"regexp_extract_all({expr}, '(?s).')"


# One row holding the distinct stop entries as a list.
STOP_LIST = "stop AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stop_words WHERE word IS NOT NULL)"
# One row holding the lexicon as a map.
LEXICON_MAP = "lex AS (SELECT map(list(word), list(weight)) AS m FROM lexicon)"


def without_stop(token_list: str) -> str:
    return f"list_filter({token_list}, lambda w: NOT list_contains(stop.words, w))"


def score(text: str) -> str:
    """Lexicon score of a text's cleaned tokens; NULL for NULL text (needs ``lex``)."""
    toks = tokens(clean(text))
    return (f"CASE WHEN {text} IS NULL THEN NULL ELSE CAST(coalesce(list_sum("
            f"list_transform({toks}, lambda w: coalesce(lex.m[w], 0))), 0) AS INTEGER) END")


def polarity(score_expr: str) -> str:
    return f"CASE WHEN {score_expr} > 0 THEN 4 WHEN {score_expr} < 0 THEN 0 WHEN {score_expr} = 0 THEN 2 END"


def polarity_name(code: str) -> str:
    return f"CASE {code} WHEN 0 THEN 'negative' WHEN 2 THEN 'neutral' WHEN 4 THEN 'positive' END"


def enriched_columns(post: str) -> str:
    """The columns of the enriched record of a row ``post`` of statuses (needs ``stop`` and ``lex``)."""
    text = f"{post}.text"
    return f"""{post}.post_id,
         strftime(timezone('UTC', {post}.created_at), '%Y-%m-%dT%H:%M:%SZ') AS created_at,
         'Place: ' || coalesce({post}.place_name, 'PLACE NAME NOT FOUND')
         || '; Country: ' || coalesce({post}.country, 'COUNTRY NAME NOT FOUND')
         || '; latlon: ' || CASE WHEN {post}.latitude IS NULL OR {post}.longitude IS NULL THEN 'COORDINATES NOT FOUND'
                                 ELSE CAST({post}.latitude AS VARCHAR) || ',' || CAST({post}.longitude AS VARCHAR) END AS geo_info,
         {clean(text)} AS text,
         CASE WHEN {text} IS NULL THEN NULL
              ELSE array_to_string({without_stop(tokens(clean(text)))}, ' ') END AS stop_word_removed_text,
         'UnKnown' AS intents,
         {polarity_name(polarity(score(text)))} AS sentiment"""


def first_arrival(columns: str, where: str = "TRUE") -> str:
    """One row per post: its earliest delivery (ties by the listed columns, NULL first)."""
    order = ", ".join(f"{c.strip()} NULLS FIRST" for c in columns.split(","))
    return (f"(SELECT post_id, {columns} FROM (SELECT *, row_number() OVER (PARTITION BY post_id "
            f"ORDER BY received_at, {order}) AS rn FROM statuses WHERE {where}) WHERE rn = 1)")


def split_of(key: str, seed: int = 42) -> str:
    """'train' when the first 8 hex digits of MD5('<seed>:<key>') over 2^32 are below 0.6."""
    return (f"CASE WHEN ('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT "
            f"/ 4294967296.0 < 0.6 THEN 'train' ELSE 'test' END")


# Parsed labelled lines: line_id, label_name, text, label.
PARSED_LINES = f"""parsed AS (
  SELECT line_id, w[1] AS label_name, array_to_string(w[2:], ' ') AS text,
         CASE w[1] WHEN 'buying' THEN 1 WHEN 'suggestion' THEN 2 WHEN 'advice' THEN 3 WHEN 'help' THEN 4
                   ELSE 0 END AS label
  FROM (SELECT line_id, {tokens('lower(value)')} AS w FROM labelled_lines) WHERE len(w) > 0)"""


def naive_bayes(examples: str) -> str:
    """CTEs ending in ``pred(id, label, prediction)`` for the test rows of ``examples``.

    ``examples`` must define ``ex(id, label, split, terms)``; smoothing 1,
    vocabulary of training terms, ties to the lowest label.
    """
    return f"""{examples},
train AS (SELECT * FROM ex WHERE split = 'train'),
test AS (SELECT * FROM ex WHERE split = 'test'),
nc AS (SELECT count(*) AS n, count(DISTINCT label) AS c FROM train),
priors AS (SELECT label, count(*) AS n_rows, ln((count(*) + 1.0) / (any_value(nc.n) + any_value(nc.c))) AS lp
           FROM train, nc GROUP BY label),
tt AS (SELECT label, unnest(terms) AS term FROM train),
vocab AS (SELECT DISTINCT term FROM tt),
vv AS (SELECT count(*) AS v FROM vocab),
counts AS (SELECT label, term, count(*) AS n FROM tt GROUP BY label, term),
totals AS (SELECT p.label, coalesce(sum(c.n), 0) AS total FROM priors p LEFT JOIN counts c USING (label) GROUP BY p.label),
theta AS (SELECT p.label, vocab.term, coalesce(c.n, 0) AS n, ln((coalesce(c.n, 0) + 1.0) / (t.total + vv.v)) AS lt
          FROM priors p CROSS JOIN vocab CROSS JOIN vv JOIN totals t ON t.label = p.label
          LEFT JOIN counts c ON c.label = p.label AND c.term = vocab.term),
test_tf AS (SELECT id, term, count(*) AS tf FROM (SELECT id, unnest(terms) AS term FROM test) GROUP BY id, term),
scores AS (SELECT t.id, p.label, p.lp + coalesce(sum(tf.tf * th.lt), 0) AS s
           FROM test t CROSS JOIN priors p LEFT JOIN test_tf tf ON tf.id = t.id
           LEFT JOIN theta th ON th.term = tf.term AND th.label = p.label
           GROUP BY t.id, p.label, p.lp),
pred AS (SELECT t.id, t.label, s.prediction FROM test t
         JOIN (SELECT id, first(label ORDER BY s DESC, label) AS prediction FROM scores GROUP BY id) s USING (id))"""


ACCURACY = """SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE label = prediction) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label = prediction))::DOUBLE / count(*) END AS accuracy
FROM pred"""


def intent_name(code: str) -> str:
    return (f"CASE {code} WHEN 0 THEN 'UnKnown' WHEN 1 THEN 'buying' WHEN 2 THEN 'suggestion' "
            f"WHEN 3 THEN 'advice' WHEN 4 THEN 'help' END")


def intents_of(posts: str) -> str:
    """CTEs ending in ``tagged(id, intent)``: the intent model (training lines,
    seed 42) applied to ``posts(id, text)``; NULL text gives NULL."""
    examples = f"""WITH {PARSED_LINES},
p AS {posts},
ex AS (SELECT line_id AS id, label, 'train' AS split, {tokens('text')} AS terms FROM parsed
       WHERE {split_of('line_id')} = 'train'
       UNION ALL
       SELECT id, NULL AS label, 'test' AS split, coalesce({tokens('lower(text)')}, []) AS terms FROM p)"""
    return naive_bayes(examples) + f""",
tagged AS (SELECT p.id, CASE WHEN p.text IS NULL THEN NULL ELSE {intent_name('pred.prediction')} END AS intent
           FROM p JOIN pred ON pred.id = p.id)"""
