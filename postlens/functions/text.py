"""Text column expressions: cleaning, tokenising and stop-word removal.

All functions return Spark ``Column`` expressions, so they run inside the
JVM (whole-stage code generation where Spark supports it) and work the same
on batch and streaming DataFrames.

White space everywhere means the six characters space, tab, LF, VT, FF and
CR -- exactly what Java's regular-expression class ``\\s`` matches.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# The six white-space characters: space, tab, LF, VT, FF, CR.
WHITESPACE = " \t\n\x0b\x0c\r"


def _no_words() -> Column:
    return F.array().cast(ArrayType(StringType()))


def clean_text(text: Column) -> Column:
    """Cleaned post text.

    1. keep what precedes the first lower-case ``https`` (everything after an
       https link is dropped, the link included);
    2. delete every character that is not an ASCII letter or white space;
    3. trim white space at both ends;
    4. lower-case.

    Inner white space is kept as it is.  NULL stays NULL.
    """
    before_link = F.substring_index(text, "https", 1)
    letters = F.regexp_replace(before_link, r"[^A-Za-z\s]", "")
    return F.lower(F.btrim(letters, F.lit(WHITESPACE)))


def split_words(text: Column) -> Column:
    """Maximal runs of non-white-space, as an array; ``[]`` for blank text."""
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    return F.when(trimmed == "", _no_words()).otherwise(F.split(trimmed, r"\s+"))


def split_chars(text: Column) -> Column:
    """Unicode code points of ``text`` as one-character strings (spaces included)."""
    return F.when(text == "", _no_words()).otherwise(F.regexp_extract_all(text, F.lit("(?s)."), 0))


def drop_words(words: Column, stop: Iterable[str]) -> Column:
    """``words`` without entries equal to a stop word; order and repeats kept."""
    stop = sorted(set(stop))
    if not stop:
        return words
    return F.filter(words, lambda w: ~w.isin(stop))


def remove_stop_words(clean: Column, stop: Iterable[str]) -> Column:
    """Cleaned text without stop words, rejoined with single spaces."""
    return F.array_join(drop_words(split_words(clean), stop), " ")


def form_encode(text: Column) -> Column:
    """HTML form encoding over UTF-8 (``application/x-www-form-urlencoded``).

    ASCII letters, digits and ``.-*_`` stay, a space becomes ``+`` and every
    other byte becomes ``%XX`` with upper-case hex digits.  ``url_encode``
    implements this rule on the JVM.
    """
    return F.url_encode(text)
