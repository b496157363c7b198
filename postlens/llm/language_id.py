"""Language identification by prediction by partial matching.

For every language the contexts of up to three bytes seen in training form a
tree with the counts of the bytes that followed.  A text's code length in a
language is the sum of -log2 P(byte | context): the longest context that knows
the byte gives its probability, and every longer one on the way adds the price of
an escape.  The language with the shortest code wins.  The statistics are frozen
after training, so a byte's cost depends on its last three neighbours only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.sampling import fixed_order, held_out

TRAIN_DOCS = 500  # documents learnt from per language, at most
UNKNOWN = "und"
START = b"\n\n\n"  # the context before the first byte
CHUNK = 1 << 20  # bytes scored at a time
SLOTS = 21  # bits of the hash table from byte sequences to costs
SPREAD = np.uint32(2654435761)


def four_grams(data: bytes) -> np.ndarray:
    """All sequences of four bytes in ``data``, each as a little-endian integer (latest byte highest)."""
    grams = np.empty(max(0, len(data) - 3), "<u4")
    for shift in range(min(4, len(grams))):
        part = np.frombuffer(data, "<u4", (len(data) - shift) // 4, shift)
        grams[shift::4] = part
    return grams


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, where = np.unique(keys, return_inverse=True)
    total = np.zeros((len(unique), values.shape[1]))
    np.add.at(total, where, values)
    return unique, total


@dataclass
class ByteContexts:
    """Context trees of all languages: counts of four-byte sequences, one column per language."""

    languages: list[str]
    grams: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        self.levels = []
        for order in (3, 2, 1, 0):
            keys, n = _grouped(self.grams >> np.uint32(8 * (3 - order)), self.counts)
            contexts, total = _grouped(keys & np.uint32((1 << 8 * order) - 1), n)
            distinct = _grouped(keys & np.uint32((1 << 8 * order) - 1), (n > 0).astype(float))[1]
            self.levels.append((order, keys, n, contexts, total, distinct))
        # Costs of all known sequences, reached through a hash table; where two
        # sequences want one slot, the other is costed by search.
        self.known = self.costs(self.grams).astype(np.float32)
        self.slot = np.zeros(1 << SLOTS, np.int32)
        by_use = np.argsort(self.counts.sum(1), kind="stable")
        self.slot[self._hash(self.grams[by_use])] = by_use

    def _hash(self, grams: np.ndarray) -> np.ndarray:
        return (grams * SPREAD) >> np.uint32(32 - SLOTS)

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each sequence after the first three, per language."""
        bits = np.zeros((len(grams), len(self.languages)))
        open_ = np.ones_like(bits, dtype=bool)
        for order, keys, n, contexts, total, distinct in self.levels:
            key = grams >> np.uint32(8 * (3 - order))
            at, hit = _find(keys, key)
            seen = n[at] * hit[:, None]
            at, hit = _find(contexts, key & np.uint32((1 << 8 * order) - 1))
            all_, kinds = total[at] * hit[:, None], distinct[at] * hit[:, None]
            found = open_ & (seen > 0)
            bits[found] -= np.log2(seen[found] / (all_ + kinds)[found])
            escaped = open_ & (seen == 0) & (all_ > 0)
            bits[escaped] -= np.log2((kinds / np.maximum(all_ + kinds, 1))[escaped])
            open_ &= ~found
        bits[open_] += 8.0  # a byte no context has seen: one of 256
        return bits

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits each text takes in each language; texts must not be empty."""
        grams = four_grams(b"".join(START + t for t in texts))
        at = self.slot[self._hash(grams)]
        costs = self.known[at]
        missing = np.flatnonzero(self.grams[at] != grams)
        if len(missing):
            new, where = np.unique(grams[missing], return_inverse=True)
            costs[missing] = self.costs(new)[where]
        sizes = np.array([len(t) for t in texts])
        starts = np.concatenate([[0], np.cumsum(sizes + len(START))[:-1]])
        # The last three sequences before the next text lie across the border: leave them out.
        edges = np.column_stack([starts, starts + sizes]).ravel()
        edges = edges[:-1] if edges[-1] >= len(costs) else edges
        return np.add.reduceat(costs, edges, axis=0, dtype=np.float64)[::2]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language of each text and its probability."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        batch, rows, size = [], [], 0
        for i, text in enumerate(texts):
            if self.languages and text and any(map(str.isalpha, text)):
                batch.append(text.lower().encode("utf-8", "replace"))
                rows.append(i)
                size += len(batch[-1])
            if batch and (size > CHUNK or i == len(texts) - 1):
                bits = self.code_lengths(batch)
                odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
                for row, best, p in zip(rows, bits.argmin(1), 1 / odds.sum(1)):
                    names[row], scores[row] = self.languages[best], float(p)
                batch, rows, size = [], [], 0
        return names, scores


def train(docs: DataFrame) -> ByteContexts:
    """Learn from ``text`` and ``lang`` of at most ``TRAIN_DOCS`` documents per language, none of them held out."""
    order = Window.partitionBy("lang").orderBy("order", "doc_id")
    chosen = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "lang", fixed_order("doc_id").alias("order"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= TRAIN_DOCS).select("doc_id").distinct())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate(
                    [four_grams(START + t.lower().encode("utf-8", "replace")) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype("int64"), "n": n})

    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
            .join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
            .mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .toPandas())
    if rows.empty:
        return _nothing()
    table = rows.pivot(index="gram", columns="lang", values="n").fillna(0).sort_index()
    return ByteContexts(list(table.columns), table.index.to_numpy().astype("<u4"), table.to_numpy(float))


def _nothing() -> ByteContexts:
    """A model without languages: every text is ``und``."""
    return ByteContexts([], np.zeros(1, "<u4"), np.zeros((1, 0)))


def identify_languages(docs: DataFrame, model: ByteContexts) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row; ``und`` with score 0 where a text is NULL or has no letter."""
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = model.predict(batch.pop("text").tolist())
            yield batch.assign(lang_pred=names, score=scores)

    return docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text").mapInPandas(
        predict, "doc_id long, held_out boolean, lang_pred string, score double")
