"""Toxic text by compression distance.

Two separate zstandard dictionaries are trained, one on ordinary and one on toxic
documents.  Each learns all passages that mark its class against the other; what
both have in common would only add chance matches.  A text is cut into windows and each window is compressed with
both; toxic wording makes the toxic dictionary's output shorter.  The bytes
saved per byte of text become a probability through a logistic calibration on
documents that the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from postlens.llm.sampling import fixed_order, held_out, sample_texts

# Labelled documents learnt from, at most, per class; a third of each calibrates.
SAMPLE = {1: 1200, 0: 3600}
WINDOW = 128  # bytes compressed at a time
OVERLAP = 8
GRAM = 6  # bytes per segment, the shortest match
DOUBT = 1.0  # segments taken for telling by accident, on average
TIMES = 10  # times as many documents of its own class, in proportion, hold a telling segment
TOXIC_FROM = 0.3


def normal_bytes(text: str | None) -> bytes:
    """The words of ``text`` in lower case, each between two spaces."""
    return b" " + re.sub(rb"[^a-z\x80-\xff]+", b" ", (text or "").lower().encode("utf-8", "replace")) + b" "


def _windows(data: bytes, size: int) -> np.ndarray:
    """All runs of ``size`` bytes of ``data`` in order, each as an integer."""
    at = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = max(0, len(at) - size + 1)
    return sum((at[i:i + n] << np.uint64(8 * i) for i in range(size)), np.zeros(n, np.uint64))


def symbols(data: bytes) -> np.ndarray:
    """``data`` as a row of 32-bit symbols, one for every five neighbouring bytes.

    zstandard's shortest match is then two symbols, or six letters of text, and saves
    more than describing it costs.
    """
    return (_windows(data, 5) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype("<u4")


def telling_grams(own: list[bytes], other: list[bytes]) -> np.ndarray:
    """All segments that mark the texts ``own`` against ``other``, by a likelihood-ratio test over documents."""
    (grams, with_it), (known, times) = (
        np.unique(np.concatenate([np.unique(_windows(d, GRAM)) for d in docs]), return_counts=True) for docs in (own, other))
    if not len(grams) or not len(known):
        return grams[:0]
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    counts = np.array([with_it, np.where(known[at] == grams, times[at], 0)], float)
    sizes = np.array([[len(own)], [len(other)]], float)
    share = counts.sum(0) / sizes.sum()

    def term(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-12)), 0)

    ratio = 2 * (term(counts, sizes * share) + term(sizes - counts, sizes * (1 - share))).sum(0)
    # As many tests as there are segments: together they may err DOUBT times.
    sure = ratio > 2 * np.log(len(grams) / DOUBT)
    return grams[sure & (counts[0] / sizes[0] >= TIMES * counts[1] / sizes[1])]


def telling_passages(own: list[bytes], other: list[bytes]) -> list[bytes]:
    """Every passage of ``own`` made up of telling segments only, the most frequent last."""
    marks, found = telling_grams(own, other), Counter()
    for data in own:
        edges = np.diff(np.isin(_windows(data, GRAM), marks).astype(np.int8), prepend=0, append=0)
        found.update({data[i:j + GRAM - 1] for i, j in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))})
    return sorted(found, key=lambda passage: (found[passage], passage))


def _compressor(passages: list[bytes]) -> zstandard.ZstdCompressor:
    # The fast strategy indexes every third byte of a dictionary.  Fillers after each
    # passage put all their starts on such a byte; the tail keeps the content long
    # enough for zstandard where nothing was learnt.
    learnt = [np.append(found, np.zeros(3 - len(found) % 3, "<u4")) for found in map(symbols, passages)]
    content = np.concatenate([*learnt, np.arange(16, dtype="<u4")]).tobytes()
    # Fast strategy with a target length of 1 stores unmatched bytes as they are, so
    # output lengths differ by matches alone; a match needs two symbols.
    reach = max(14, (len(content) + 8 * WINDOW).bit_length())  # the whole dictionary
    table = min(reach + 4, 24)  # an entry overwrites another with its hash, so there should be few
    params = zstandard.ZstdCompressionParameters(
        window_log=reach, hash_log=table, chain_log=table, search_log=5, min_match=7, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass
class ToxicityModel:
    """Dictionary passages and the calibration ``weights`` (bias, saved bytes, largest saving)."""

    ordinary: list[bytes]
    toxic: list[bytes]
    weights: np.ndarray

    def features(self, texts) -> np.ndarray:
        """For each text: saved bytes per byte and the largest saving of a window, on a log scale."""
        plain, toxic = _compressor(self.ordinary), _compressor(self.toxic)
        rows = []
        for text in texts:
            data = normal_bytes(text)
            found = symbols(data)
            total = most = 0
            for i in range(0, len(found), WINDOW):
                window = found[i:i + WINDOW + OVERLAP].tobytes()
                saved = len(plain.compress(window)) - len(toxic.compress(window)) - 1
                if saved > 0:
                    total, most = total + saved, max(most, saved)
            rows.append((1.0, np.log1p(1000 * total / (len(data) + 50)), np.log1p(most)))
        return np.array(rows, dtype=float).reshape(-1, 3)

    def scores(self, texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, case: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (case * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (case * (y - p)) - 1e-3 * w)
    return w


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``) of documents that are not held out.

    At most ``SAMPLE`` documents of each class are read.  With no toxic or no
    ordinary example every text gets the share of toxic labels as its score.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    total = sum(counts.values())
    texts: dict[int, list[str]] = {}
    for label, bound in SAMPLE.items():
        chosen = known.where(F.col("toxic") == label).orderBy(fixed_order("doc_id")).select("doc_id")
        rows = sample_texts(docs.select("doc_id", "text"), chosen, bound)
        texts[label] = sorted({r["text"] for r in rows if r["text"]})
    if not texts[0] or not texts[1]:
        share = (counts.get(1, 0) + 0.5) / (total + 1)
        return ToxicityModel([], [], np.array([np.log(share / (1 - share)), 0.0, 0.0]))
    # Sorted texts keep copies side by side; a fixed shuffle mixes the rest.
    mixed = {k: [v[i] for i in np.random.default_rng(1).permutation(len(v))] for k, v in texts.items()}
    learn = {k: v[len(v) // 3:] for k, v in mixed.items()}
    check = {k: v[:len(v) // 3] or v for k, v in mixed.items()}

    plain, toxic = ([normal_bytes(t) for t in learn[k]] for k in (0, 1))
    model = ToxicityModel(telling_passages(plain, toxic), telling_passages(toxic, plain), np.zeros(3))
    x = np.vstack([model.features(check[1]), model.features(check[0])])
    y = np.repeat([1.0, 0.0], [len(check[1]), len(check[0])])
    case = np.where(y == 1, counts[1] / len(check[1]), counts[0] / len(check[0])) * len(y) / total
    model.weights = _logistic(x, y, case)
    return model


def _toxicity(model: ToxicityModel):
    @pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return toxicity


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    NULL and empty texts are scored as a text without any toxic wording.
    """
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), _toxicity(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows scored toxic; all columns stay as they are."""
    return docs.where(_toxicity(model)(F.col("text")) < TOXIC_FROM)
