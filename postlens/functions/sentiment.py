"""Lexicon sentiment: a score from word weights, a 0/2/4 polarity and its name."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Polarity codes (as sentiment services answer them) and their names.
POLARITY_NAMES = {0: "negative", 2: "neutral", 4: "positive"}


def lexicon_score(words: Column, weights: Mapping[str, int]) -> Column:
    """Sum of the lexicon weights of ``words``; other words add 0; NULL stays NULL.

    Each distinct weight is a set of words, so a lookup costs the same in a long lexicon.
    """
    score = F.when(words.isNotNull(), F.lit(0))
    for weight in sorted(set(weights.values())):
        found = F.filter(words, _one_of(w for w, v in weights.items() if v == weight))
        score = score + F.size(found) * int(weight)
    return score


def _one_of(words: Iterable[str]) -> Callable[[Column], Column]:
    known = sorted(words)
    return lambda word: word.isin(known)


def polarity(score: Column) -> Column:
    """4 for a positive score, 0 for a negative one, 2 for zero; NULL stays NULL."""
    return F.when(score > 0, 4).when(score < 0, 0).when(score == 0, 2)


def polarity_name(code: Column) -> Column:
    """``negative``, ``neutral`` or ``positive`` for 0, 2, 4; NULL otherwise."""
    out = F.lit(None).cast("string")
    for value, name in sorted(POLARITY_NAMES.items(), reverse=True):
        out = F.when(code == value, name).otherwise(out)
    return out
