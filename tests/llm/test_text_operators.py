"""Plain-Python parts of the text operators against brute force, exact round trips and public libraries."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from postlens.llm import language_id, packing, personal_data, pieces, simhash, toxicity, vector_search

# Texts made up for these tests.
ODD_TEXTS = ["", " ", "a", "Don't stop. e.g., U.S.A. x..,", "ÀÉî ñandú, İstanbul. ΑΣ, é.", "Dİ. SALİ, Aİ", "<|endoftext|>. b", "tab\tnew\n\nline",
             "  two  spaces ", "日本語 \U0001f600 ok", "a" * 300, "1234567 == !!!??? ((", "if (x) {\r\n  return 5;\r\n}"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE four five one two three four"
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) % 2**64 == want
    assert simhash.fingerprint("Two words", 4) % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_some_mask_hides_any_few_bits():
    masks = [m % 2**64 for m in simhash.covering_masks(4)]
    positions = itertools.chain(itertools.combinations(range(12), 4),
                                (random.Random(0).sample(range(64), 4) for _ in range(3000)))
    assert all(any(not m & sum(1 << p for p in bits) for m in masks) for bits in positions)


def test_word_encoder_gives_the_tokenizers_ids():
    encoder = packing.WordEncoder(packing.read_tokenizer(tokenizer_file("word_bpe_49k.json")))
    want = encoder.tokenizer.encode_batch(ODD_TEXTS, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(ODD_TEXTS))] == [w.ids for w in want]


def test_packing_fills_sequences_well():
    sequences, rng = packing.OpenSequences(100), random.Random(3)
    lengths = sorted((rng.randint(1, 60) for _ in range(3000)), reverse=True)
    used = {}
    for n in lengths:
        sequence, offset = sequences.place(n)
        assert offset == used.get(sequence, 0) and offset + n <= 100
        used[sequence] = offset + n
    assert len(used) <= 1.02 * sum(lengths) / 100 + 1


def test_piece_codec_agrees_with_sentencepiece():
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    codec = pieces.PieceCodec(*pieces.read_pieces(path))
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for text in ODD_TEXTS:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == model.encode(text)
        assert codec.decode(ids) == text


def test_pattern_spans_equal_a_plain_search():
    rng = random.Random(5)
    parts = ["ann.lee@mail.example.com", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-2233", "@", "a@b",
             ".", "+", "-", " ", "7", "00012.1.2.3", "x", "\n"]  # made up
    kinds = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def right(kind: int, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return [True, kind == 1 and all(int(p) <= 255 for p in found.split(".")),
                13 <= len(digits) <= 19 and personal_data.luhn(digits), 9 <= len(digits) <= 15][kind]

    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        want = [(k, *m.span()) for k, p in enumerate(kinds) for m in re.finditer(p, text) if right(k, m.group())]
        assert personal_data.pattern_spans(text) == want


def test_span_field_chooses_the_best_segmentation():
    rng = np.random.default_rng(2)
    field = personal_data.SpanField(rng.normal(size=(4, len(personal_data.span_features("", 0, 0)))))
    text = "12 a@b 4.4.4.4 +9 77"
    words = [m.span() for m in re.finditer(r"\S+", text)]

    def value(cuts: tuple[int, ...]) -> float:  # spans or single words outside, whichever scores more
        total = 0.0
        for i, j in zip(cuts, cuts[1:]):
            score = (field.weights @ personal_data.span_features(text, words[i][0], words[j - 1][1])).max()
            total += max(score, 0.0) if j == i + 1 else score
        return total

    n = len(words)
    want = max(value((0, *c, n)) for r in range(n) for c in itertools.combinations(range(1, n), r))
    got = sum((field.weights @ personal_data.span_features(text, s, e))[k] for k, s, e in field.best(text, words))
    assert got == pytest.approx(want)


def test_code_lengths_follow_the_context_counts():
    texts = {"aa": b"abababac", "bb": b"bcbcbc"}
    rows = {}
    for column, text in enumerate(texts.values()):
        for gram in language_id.four_grams(language_id.START + text):
            rows.setdefault(int(gram), [0, 0])[column] += 1
    grams = np.array(sorted(rows), "<u4")
    model = language_id.ByteContexts(list(texts), grams, np.array([rows[int(g)] for g in grams], float))

    def bits(text: bytes, language: bytes) -> float:
        data, learnt, total = language_id.START + text, language_id.START + language, 0.0
        for i in range(3, len(data)):
            for order in (3, 2, 1, 0):
                context = data[i - order:i]
                after = [learnt[j] for j in range(3, len(learnt)) if learnt[j - order:j] == context]
                if data[i] in after:
                    total -= np.log2(after.count(data[i]) / (len(after) + len(set(after))))
                    break
                if after:
                    total -= np.log2(len(set(after)) / (len(after) + len(set(after))))
            else:
                total += 8
        return total

    samples = [b"abac", b"z", b"bcbcab", b"cab"]
    want = [[bits(s, t) for t in texts.values()] for s in samples]
    assert np.allclose(model.code_lengths(samples), want, atol=1e-3)


def test_toxicity_score_rises_with_learnt_wording():
    model = toxicity.ToxicityModel([b" ordinary "], [b" gruff "], np.array([-3.0, 1.0, 1.0]))  # "gruff" plays the toxic word
    plain, toxic, empty = model.scores(["the sun is out and all is well", "the gruff gruff man is gruff", None])
    assert toxic > plain == pytest.approx(empty)


def test_all_toxic_wording_is_learnt():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    marks = ["".join(rng.choices("qrstuvwxyz", k=6)) for _ in range(100)]  # made-up words that play the toxic ones
    plain = [" ".join(rng.choices(words, k=40)).encode() for _ in range(1500)]
    toxic = [" ".join([*rng.choices(words, k=40), *rng.sample(marks, 3)]).encode() for _ in range(600)]
    learnt = b"\n".join(toxicity.telling_passages(toxic, plain))
    assert all(mark.encode() in learnt for mark in marks)
    assert not any(word.encode() in learnt for word in words)


def test_scan_finds_the_nearest_of_a_block():
    rng = np.random.default_rng(4)
    data, query = rng.normal(size=(500, 64)), rng.normal(size=64)
    longest = np.sqrt((data**2).sum(1).max())
    turn = np.linalg.qr(rng.normal(size=(65, 65)))[0]
    rows, scores = vector_search.scan(np.arange(500), data, 7, query, (vector_search.lengthened(data, longest) @ turn).T,
                                      vector_search.lengthened(query[None], None)[0] @ turn, 20)
    want = [i for i in np.argsort(-(data @ query)) if i != 7][:20]
    assert len(set(rows) & set(want)) >= 19 and np.allclose(scores, data[rows] @ query)
