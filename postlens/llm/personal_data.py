"""Personal data in texts: fixed patterns plus a semi-Markov conditional random field.

The patterns find e-mail and IP addresses, card and phone numbers written in
the usual way.  The random field then looks at what they leave: it scores whole
spans of words by how they are built and what precedes them, and chooses
boundaries and kinds jointly.  It learns from the patterns' own finds, also
rewritten in ways the patterns miss (``ann (at) mail.example.com``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.sampling import fixed_order

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind index, start, end (code points, end exclusive)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats keep every search linear in the text.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

TRAIN_DOCS = 3000  # documents read for training, at most
EXAMPLES = 12_000  # regions of them learnt from, at most
REGION = 20  # words of a region taken as one example
BLOCK = 1000  # words whose candidate spans are held at a time
MAX_WORDS = 5  # words in a span, at most
TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")
WORD = re.compile(r"\S+")
EDGES = "\"'.,;:!?|*#$%&<>{}"  # stripped from the ends of a span
SHAPES = {"email": re.compile(r"[\w.%+-]+ ?(?:@|[(\[]at[)\]]) ?[\w-]+(?:\.[\w-]+)+"),
          "ip": re.compile(r"\d{1,3}(?:\.\d{1,3}){3}"),
          "card": re.compile(r"\d{4}(?:[ .-]?\d{4}){2}[ .-]?\d{1,7}"),
          "phone": re.compile(r"(?:\+|00)?\d{0,3} ?\(?\d{2,4}\)?(?:[ .-]\d{2,4}){2,4}")}


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and then position."""
    spans, end = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            spans.append((0, start, m.end()))
            end = m.end()
    for m in IP.finditer(text):
        # Leading zeros may make a part long, so compare its significant digits.
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        if 13 <= len(number := _digits(m.group())) <= 19 and luhn(number):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            spans.append((3, *m.span()))
    return spans


def regions(text: str, taken: list[Span]) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit, ``@`` or ``(at)`` and touch no span of ``taken``.

    Other words can only lie outside personal data, except next to ``(at)``.
    """
    taken, at, done = sorted((s, e) for _, s, e in taken), 0, 0
    for trigger in iter(lambda: TRIGGER.search(text, done), None):
        start = text.rfind("\n", done, trigger.start()) + 1 or done
        end = text.find("\n", trigger.start())
        done = end = len(text) if end < 0 else end
        words = [m.span() for m in WORD.finditer(text, start, end)]
        hot = [TRIGGER.search(text, s, e) is not None for s, e in words]
        spoken = [text[s:e] in ("(at)", "[at]") for s, e in words]
        run: list[tuple[int, int]] = []
        for i, (s, e) in enumerate(words):
            while at < len(taken) and taken[at][1] <= s:
                at += 1
            free = at == len(taken) or taken[at][0] >= e
            if free and (hot[i] or any(spoken[max(0, i - 1):i + 2])):
                run.append((s, e))
            elif run:
                yield run
                run = []
        if run:
            yield run


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in EDGES:
        start += 1
    while start < end and text[end - 1] in EDGES:
        end -= 1
    return start, end


def span_features(text: str, start: int, end: int) -> np.ndarray:
    """How a whole span is built: size, characters, shapes and check sums."""
    start, end = _trim(text, start, end)
    span = text[start:end]
    digits = _digits(span)
    n = len(digits)
    return np.array([
        1.0, "@" in span, "(at)" in span or "[at]" in span, span.count(".") == 3, "+" in span[:1], "(" in span,
        9 <= n <= 12, 13 <= n <= 19, 13 <= n <= 19 and luhn(digits), n < 7, n > 19,
        any(c.isalpha() for c in span), span.count(" ") / 4,
        *(shape.fullmatch(span) is not None for shape in SHAPES.values())], dtype=float)


@dataclass
class SpanField:
    """The random field: one weight per kind and feature; words outside spans score zero."""

    weights: np.ndarray

    def segments(self, text: str, words: list[tuple[int, int]], first: int = 0, last: int | None = None):
        """Candidate spans that end after the words ``first`` to ``last``, as word ranges, with their features."""
        last = len(words) if last is None else last
        ranges = [(i, j) for j in range(first + 1, last + 1) for i in range(max(0, j - MAX_WORDS), j)]
        return ranges, np.array([span_features(text, words[i][0], words[j - 1][1]) for i, j in ranges])

    def best(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The best joint choice of spans and kinds (dynamic programming over word ends)."""
        value, back = [0.0] * (len(words) + 1), [None] * (len(words) + 1)
        for first in range(0, len(words), BLOCK):
            ranges, features = self.segments(text, words, first, min(first + BLOCK, len(words)))
            scores = features @ self.weights.T
            at = first
            for (i, j), top, kind in zip(ranges, scores.max(1), scores.argmax(1)):
                if j > at:  # the first span that ends here: by default its last word lies outside
                    value[j], at = value[j - 1], j
                if value[i] + top > value[j]:
                    value[j], back[j] = value[i] + top, (i, int(kind))
        spans, j = [], len(words)
        while j:
            if back[j]:
                i, kind = back[j]
                spans.append((kind, *_trim(text, words[i][0], words[j - 1][1])))
                j = i
            else:
                j -= 1
        return [s for s in spans if s[1] < s[2]]

    def gradient(self, text: str, words: list[tuple[int, int]], gold: dict[tuple[int, int], int]) -> np.ndarray:
        """Gradient of the log-likelihood of ``gold`` (word range to kind): seen minus expected features."""
        ranges, features = self.segments(text, words)
        scores = features @ self.weights.T
        inside = np.logaddexp.reduce(scores, axis=1)
        n = len(words)
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0.0
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1]] + [ahead[i] + inside[k] for k, (i, e) in enumerate(ranges)
                                                             if e == j])
        for i in range(n - 1, -1, -1):
            behind[i] = np.logaddexp.reduce([behind[i + 1]] + [behind[e] + inside[k] for k, (b, e) in enumerate(ranges)
                                                               if b == i])
        starts, ends = np.array(ranges).T
        chance = np.exp(scores + (ahead[starts] + behind[ends] - ahead[n])[:, None])
        seen = np.zeros_like(chance)
        for k, span in enumerate(ranges):
            if span in gold:
                seen[k, gold[span]] = 1.0
        return (seen - chance).T @ features


def _examples(text: str) -> Iterator[tuple[str, list[tuple[int, int]], dict]]:
    """Training regions: a pattern's find between its neighbours, as written and rewritten."""
    spans = pattern_spans(text)
    for kind, start, end in spans:
        found = text[start:end]
        forms = [found]
        if kind == 0:
            forms += [found.replace("@", "(at)"), found.replace("@", " (at) "), found.replace("@", " [at] ")]
        if kind == 3 and "(" in found:
            forms += [found[found.index("("):], "00" + found[1:]]
        for form in forms:
            words = [m.span() for m in WORD.finditer(form)]
            if 0 < len(words) <= MAX_WORDS:
                yield form, words, {(0, len(words)): kind}
    for words in regions(text, spans):
        for start in range(0, len(words), REGION):
            yield text, words[start:start + REGION], {}


def train_field(docs: DataFrame, passes: int = 12) -> SpanField:
    """Fit the field on at most ``TRAIN_DOCS`` documents that hold a digit or ``@``, and ``EXAMPLES`` regions of them.

    Both are drawn in a fixed pseudo-random order; regions with personal data come before those without.
    Without any example the field finds nothing.
    """
    rows = (docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", fixed_order("doc_id").alias("order"))
            .orderBy("order").limit(TRAIN_DOCS))
    texts = sorted(r["text"] for r in docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").collect())
    order = np.random.default_rng(0)
    examples = [x for i in order.permutation(len(texts)) for x in _examples(texts[i])]
    examples = sorted(examples, key=lambda example: not example[2])[:EXAMPLES]
    field = SpanField(np.zeros((len(KINDS), len(span_features("", 0, 0)))))
    field.weights[:, 0] = -4.0
    for step in range(passes if examples else 0):
        for i in order.permutation(len(examples)):
            field.weights += 0.3 / (1 + step) * field.gradient(*examples[i])
    return field


def find_spans(text: str | None, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans with those the field adds, each by kind and start."""
    text = text or ""
    if TRIGGER.search(text) is None:
        return [], []
    base = pattern_spans(text)
    added = [s for words in regions(text, base) for s in field.best(text, words)]
    return base, sorted(base + added)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``doc_id, base, spans``: the patterns' spans and all spans of each text, as ``kind:start:end`` lists.

    NULL and empty texts have none.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(t, field) for t in batch.pop("text")]
            yield batch.assign(base=[_written(b) for b, _ in found], spans=[_written(s) for _, s in found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        find, "doc_id long, base string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def mask_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; every row and column stays."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else mask(t, find_spans(t, field)[1]) for t in texts], dtype=object)

    return docs.withColumn("text", masked("text"))
