"""Hashed features against a plain-Python MurmurHash3 of each term (brute force)."""

from __future__ import annotations

from collections import Counter

from postlens.models import labelled as L
from postlens.plans import intents


def murmur3_x86_32(data: bytes, seed: int) -> int:
    """MurmurHash3, x86 32-bit variant, as a signed integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed & mask
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[whole:]
    if tail:
        k = 0
        for i, b in enumerate(tail):
            k |= b << (8 * i)
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_known_vectors():
    # Published MurmurHash3_x86_32 test vectors.
    assert murmur3_x86_32(b"", 0) == 0
    assert murmur3_x86_32(b"", 1) & 0xFFFFFFFF == 0x514E28B7
    assert murmur3_x86_32(b"hello", 0) & 0xFFFFFFFF == 0x248BFA47
    assert murmur3_x86_32(b"The quick brown fox jumps over the lazy dog", 0x9747B28C) & 0xFFFFFFFF == 0x2FA826CD


def test_slots_match_brute_force(spark, small):
    parsed = intents.parse_labelled_lines(spark, small).collect()
    expected = Counter()
    for row in parsed:
        for term in filter(None, row.text.split(" ")):
            expected[(row.line_id, murmur3_x86_32(term.encode("utf-8"), 42) % L.HASH_SLOTS)] += 1
    got = {(r.line_id, r.slot): r.tf for r in intents.hashed_features(spark, small).collect()}
    assert got == dict(expected)


def test_hashed_model_accuracy_matches_brute_force(spark, small, scratch_dir):
    import math
    import os

    examples = intents._examples(spark, small).collect()
    train = [r for r in examples if r.split == "train"]
    test = [r for r in examples if r.split == "test"]

    def slots(text):
        return Counter(murmur3_x86_32(t.encode("utf-8"), 42) % L.HASH_SLOTS for t in filter(None, text.split(" ")))

    labels = sorted({r.label for r in train})
    rows = Counter(r.label for r in train)
    counts = {c: Counter() for c in labels}
    for r in train:
        counts[r.label].update(slots(r.text))
    totals = {c: sum(counts[c].values()) for c in labels}
    prior = {c: math.log((rows[c] + 1) / (len(train) + len(labels))) for c in labels}

    def predict(text):
        tf = slots(text)
        scores = {c: prior[c] + sum(n * math.log((counts[c][s] + 1) / (totals[c] + L.HASH_SLOTS))
                                    for s, n in tf.items()) for c in labels}
        best = max(scores.values())
        return min(c for c in labels if scores[c] == best)

    correct = sum(predict(r.text) == r.label for r in test)
    got = intents.train_intent_model_hashed(spark, small, os.path.join(scratch_dir, "m")).first()
    assert (got.n_train, got.n_test, got.n_correct) == (len(train), len(test), correct)
