"""Operators over tables: odd rows, ties, repeats and empty tables, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import (
    chat,
    exact_dedup,
    language_id,
    packing,
    personal_data,
    pieces,
    simhash,
    toxicity,
    vector_search,
    warc,
)
from postlens.llm.components import components

# Made-up rows: a column named like an internal one, copies, NULLs and a very long text.
ROWS = [(1, "Same TEXT here now", "en", 1), (2, "same text here now", "en", 1), (3, None, None, None), (4, "", "en", 2),
        (5, "word " * 30_000, "fr", 3), (6, "ÉCOLE", "fr", 3), (7, "école", "fr", 3), (8, "call +1 (555) 010-2233", None, 4)]
SCHEMA = "doc_id long, text string, lang string, digest long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_exact_duplicates_keep_the_largest(docs, nothing):
    found = exact_dedup.exact_duplicates(docs.repartition(5), keep="largest")
    assert rows_of(found, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (6, 6, 1, True),
        (7, 7, 1, True), (8, 8, 1, True)]
    assert found.where("doc_id = 1").first()["text_sha256"] == hashlib.sha256(b"same text here now").hexdigest()
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and rows_of(left, "doc_id") == [(1,), (3,), (5,), (6,), (7,), (8,)]
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)  # several blocks per bucket
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 8)]
    texts += ["", None, "alone", " ".join(base[200:]), " ".join(base)]
    prints = [simhash.fingerprint(t, 4) % 2**64 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert rows_of(found, "doc_id", "fingerprint", "component_id") == [
        (i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))]
    assert len(set(group)) < len(group) / 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert rows_of(components(links), "node", "component") == [(i, 0) for i in range(1, 61)] + [(101, 100)]


def test_archives_read_back(spark, scratch_dir):
    html = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "a\r\n\r\nWARC/1.1\r\n", 5: ""}
    pages = spark.createDataFrame([(k, f"http://h/{k}\n", v, "x") for k, v in html.items()],
                                  "page_id long, url string, html string, original string")
    warc.write_warc(pages, f"{scratch_dir}/a")
    back = warc.read_warc(spark, f"{scratch_dir}/a").withColumns(
        {"page": warc.page_of(F.col("record_id")), "of": warc.page_of(F.col("refers_to"))})
    found = {r["page"]: r for r in back.collect()}
    assert {k: r["record_type"] for k, r in found.items()} == {
        1: "revisit", 2: "revisit", 3: "response", 4: "response", 5: "response"}
    assert (found[1]["of"], found[2]["of"], found[4]["payload"]) == (3, 5, html[4])
    for k, text in html.items():
        data = (text or "").encode()
        assert found[k]["payload_bytes"] == len(data)
        assert found[k]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert back.where("record_type = 'revisit'").count() == 2


def test_best_branch_of_a_reply_tree(spark):
    rows = [("t", 1, None, "user", "a<b\\l", 1.0), ("t", 2, 1, "assistant", "low", 1.0), ("t", 3, 1, "assistant", "\\b<", 5.0),
            ("t", 4, 3, None, None, None), ("u", 1, None, "user", "alone", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    back = {r["tree"]: r for r in chat.read_conversations(chat.format_conversations(messages)).collect()}
    assert [tuple(t) for t in back["t"]["turns"]] == [("user", "a<b\\l"), ("assistant", "\\b<"), ("", "")]
    assert back["t"]["learnt"] == ["\\b<"] and back["u"]["learnt"] == []
    assert chat.format_conversations(messages, branches=9).count() == 3
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_python_operators_take_odd_and_empty_tables(spark, docs, nothing):
    field = personal_data.train_field(docs)
    spans = {r["doc_id"]: r["base"] for r in personal_data.personal_data(docs, field).collect()}
    assert len(spans) == len(ROWS) and spans[8] == "phone:5:22" and spans[3] == ""
    assert personal_data.mask_personal_data(docs, field).where("doc_id = 8").first()["text"] == "call [PHONE]"

    languages = {r["doc_id"]: r["lang_pred"]
                 for r in language_id.identify_languages(docs, language_id.train(docs)).collect()}
    assert languages[3] == languages[4] == "und" and len(languages) == len(ROWS)

    labels = spark.createDataFrame([(1, 0, 1), (5, None, 1)], "doc_id long, toxic int, quality int")
    assert toxicity.score_toxicity(docs, toxicity.train(docs, labels)).where("score between 0 and 1").count() == len(ROWS)

    folder = os.environ["TOKENIZER_DIR"]
    words = packing.read_tokenizer(os.path.join(folder, "word_bpe_49k.json"))
    packed = packing.pack_documents(docs, words).toPandas().sort_values(["sequence_id", "offset"])
    assert set(packed["doc_id"]) == {r[0] for r in ROWS} and packed.groupby("sequence_id")["length"].sum().max() <= 2048
    assert (packed["offset"] == packed.groupby("sequence_id")["length"].cumsum() - packed["length"]).all()

    model = pieces.read_pieces(os.path.join(folder, "piece_bpe_32k.model"))
    ids = pieces.encode_documents(docs, *model).select("doc_id", "ids")
    assert {r["doc_id"]: r["decoded"] for r in pieces.decode_documents(ids, *model).collect()} == {
        r[0]: r[1] or "" for r in ROWS}
    for empty in (personal_data.personal_data(nothing, personal_data.train_field(nothing)),
                  language_id.identify_languages(nothing, language_id.train(nothing)),
                  toxicity.score_toxicity(nothing, toxicity.train(nothing, labels)),
                  packing.pack_documents(nothing, words), pieces.encode_documents(nothing, *model),
                  simhash.near_duplicates(nothing)):
        assert empty.count() == 0


def test_sequences_can_be_built_from_the_packed_table(docs):
    words = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer = packing.WordEncoder(words).tokenizer
    found = {}
    for r in packing.pack_documents(docs, words).orderBy("doc_id", "piece").collect():
        assert len(r["ids"]) == r["length"]
        found.setdefault(r["doc_id"], []).extend(r["ids"])
    assert found == {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, packing.SEPARATOR] for r in ROWS}


def test_encoded_table_holds_the_piece_ids(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r["doc_id"]: r["ids"] for r in pieces.encode_documents(docs, *pieces.read_pieces(path)).collect()}
    assert found == {r[0]: model.encode(r[1] or "") for r in ROWS}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    data = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(60)]
    data += [(i, data[3][1]) for i in range(60, 70)]  # ties
    odd = [(90, None), (91, [0.0] * 8), (92, [float("nan")] + [1.0] * 7), (93, [1.0]), (94, [None] + [1.0] * 7)]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<float>")
    exact = {r["vec_id"]: np.array(r["embedding"]) for r in table.where("vec_id < 90").collect()}
    found = vector_search.nearest(table, F.col("vec_id") % 20 == 0, k=20)
    want = []
    for q in (0, 20, 40, 60):
        scores = sorted((-float((v * exact[q]).sum()), i) for i, v in exact.items() if i != q)[:20]
        want += [(q, rank, i) for rank, (_, i) in enumerate(scores, 1)]
    assert rows_of(found, "query_id", "rank", "vec_id") == want
    assert vector_search.nearest(table.where("vec_id >= 90 and vec_id != 93"), F.lit(True)).count() == 0


def test_enough_lists_are_scanned_for_the_recall(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_SIZE", 16)  # 250 lists
    data = np.random.default_rng(6).normal(size=(4000, 24))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(data.tolist())], "vec_id long, embedding array<double>")
    found = set(rows_of(vector_search.nearest(table, F.col("vec_id") % 20 == 0, k=10), "query_id", "vec_id"))
    scores = data[::20] @ data.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    true = {(20 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:10]}
    assert len(found & true) >= 0.9 * len(true)
