"""Sharding, tokenizer alignment and hard negatives against plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import hard_negatives, sharding, token_alignment

# Made-up texts: white space of all kinds, control strings, a piece sign, copies, NULLs and a long one.
TEXTS = ["Hello there, hello!", "  two  spaces \n  x ", "tab\t y  z", "İstanbul ﬁn ① \U0001f600 日本 語", "▁sign", "", None,
         "<|endoftext|> </s> <0x41>", "a", " ", "a b" * 300, "the cat the cat the cat", "\x1c ! \x1c?", "!　 !"] + ["same copy"] * 30
SCHEMA = "doc_id long, text string, `pos.x` int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def test_shards_are_even_and_slots_have_no_gaps(docs):
    rows = sharding.shard_documents(docs.unionByName(docs), shards=7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert Counter(r["doc_id"] for r in rows) == Counter(2 * list(range(len(TEXTS))))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 7
    assert all(r["size"] == 16 + len((TEXTS[r["doc_id"]] or "").encode()) for r in rows)
    assert sharding.shard_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("slack", [0.0, 0.25])
def test_one_more_shard_moves_few_documents(slack):
    counts = {piece: 3 for piece in range(0, sharding.SLICES, 5)}
    counts[100] = 5000  # one hot text

    def owners(shards: int) -> dict:
        return {(piece, i): shard for piece, start, end, shard, _ in sharding.ring_cuts(counts, shards, slack)
                for i in range(start, end)}

    before, after = owners(20), owners(21)
    assert len(before) == len(after) == sum(counts.values())
    most = max(Counter(after.values()).values())
    assert most <= (1 + slack) * len(after) / 21 + 1
    assert sum(before[k] != after[k] for k in before) / len(before) < 0.2


def test_alignment_equals_whole_texts_cut_by_both_tokenizers(spark, docs, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "SLICE", 5)
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        words = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    a_model, b_model = Tokenizer.from_str(words), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    a_model.encode_special_tokens = True
    aligner = token_alignment.WordAligner(words, pieces)
    links, sizes = [], []
    for text in TEXTS:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        cut_a, cut_b = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
        if not text or not b"".join(cut_a) == b"".join(cut_b) == (" " + text).encode():
            a, b, cut_a, cut_b = [], [], [], []
        ends_a, ends_b = list(accumulate(map(len, cut_a))), list(accumulate(map(len, cut_b)))
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(([x for x, e in zip(a, ends_a) if start < e <= end], [y for y, e in zip(b, ends_b) if start < e <= end]))
            start = end
        links.append([(x, y) for xs, ys in groups for x in xs for y in ys])
        text_form = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        sizes.append((len(a), len(b), len(groups), hashlib.sha256(text_form.encode()).hexdigest() if a else ""))
    counts = Counter(pair for found in links for pair in set(found))
    top = {}
    for (x, _), n in counts.items():
        top[x] = max(n, top.get(x, 0))
    want = {i: (*size[:3], len(found), sum(counts[p] == top[p[0]] for p in found), sum(counts[p] for p in found), size[3])
            for i, (size, found) in enumerate(zip(sizes, links))}
    per_document, pairs = token_alignment.align_tokenizers(docs, words, pieces)
    assert {r[0]: tuple(r)[1:] for r in per_document.collect()} == want
    times = Counter(pair for found in links for pair in found)
    assert {(r["a"], r["b"]): (r["n_docs"], r["n_links"]) for r in pairs.collect()} == {p: (counts[p], times[p]) for p in times}
    assert token_alignment.align_tokenizers(docs.limit(0), words, pieces)[0].count() == 0


def test_dense_document_sets_read_back():
    held = {7: np.arange(0, 3000), 9: np.array([4, 8191]), 12: np.arange(token_alignment.FULL // 2)}
    pairs, positions = np.repeat(list(held), [len(v) for v in held.values()]), np.concatenate(list(held.values()))
    total = np.zeros(token_alignment.BLOCK)
    for pair, sets in token_alignment.document_sets(pairs, positions):
        total += token_alignment.set_sums(sets, pair.astype(float))
    want = np.zeros(token_alignment.BLOCK)
    for pair, where in held.items():
        want[where] += pair
    assert (total == want).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    for name, value in (("LEAF", 8), ("WAYS", 3), ("BLOCK", 150), ("QUERIES", 4)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 5))
    data = [(i, (centres[i % 6] + 0.2 * rng.normal(size=5)).tolist(), int(i * i % 4)) for i in range(400)]
    data += [(i, data[50][1], i % 4) for i in range(400, 430)]  # ties
    odd = [(500, None, 1), (550, [float("nan")] * 5, 1), (600, [1.0] * 5, None), (650, [1.0], 1), (700, [None] * 5, 1)]
    table = spark.createDataFrame(data + odd + data[:50], "vec_id long, embedding array<double>, label long")
    rows = {i: (np.floor(256 * np.array(v)).astype(int), label) for i, v, label in data}
    want = set()
    for q in range(0, 430, 50):
        scores = sorted((-int(v @ rows[q][0]), i) for i, (v, _) in rows.items() if i != q)
        for positive, i in [(-s, i) for s, i in scores if rows[i][1] == rows[q][1]][:5]:
            near = [(-s, j) for s, j in scores if rows[j][1] != rows[q][1] and 50 * positive <= -100 * s <= 95 * positive][:3]
            want |= {(q, i, rank, j, positive, s) for rank, (s, j) in enumerate(near, 1)}
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == want and len(want) > 50
    assert hard_negatives.mine_hard_negatives(table.where("vec_id >= 500 and vec_id != 650"), F.lit(True)).count() == 0
