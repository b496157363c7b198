"""Alignment of two tokenizers, with links counted in inverted document bitmaps.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same byte a group
ends, and all tokens of a group are linked with each other.  To tell accidental links
from lasting ones, every pair of token ids gets a bitmap of the documents that hold it linked.
Documents are numbered in blocks, so bitmaps of different tasks lie side by side and their union needs
no work; counting their bits gives document counts.  Further bitmaps ("planes") hold
the binary digits of how often a document has the link, and give link counts.  The counts
then return to the documents along the same bitmaps.

No token of either model crosses from a character into a following space, so each distinct word with the
space before it is aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import stored
from postlens.llm.token_ids import id_lists

BLOCK = 8192  # documents of one bitmap
FULL = BLOCK // 8  # bytes of a bitmap; smaller sets are lists of 16-bit numbers
ENTRIES = 4_000_000  # links of a block held at a time; a block of longer documents ends early
SLICE = 500  # texts aligned at a time
MEMO_BYTES, WORD_COST = 96 << 20, 250  # words remembered, in each of two generations
SHIFT = 15  # bits of the second id in the number of a pair
WHITE = "\t-\r \x85\xa0  -     　"
# A word starts with a space that follows no other white space; the text's own first space was put there.
INNER = re.compile(f"(?:^|[{WHITE}]) ")
BORDER = re.compile(f"(?<=[^{WHITE}]) ")
BYTE = re.compile("<0x([0-9A-F]{2})>")
BROKEN = 1 << 30  # stands for a word that a tokenizer does not give back as it was
DOCS = "block long, pos int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level tokenizers write bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordAligner:
    """Aligns single words, each with the space before it."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        letters = byte_letters()
        vocabulary = sorted((i, token) for token, i in self.a.get_vocab().items())
        self.a_bytes = [bytes(map(letters.__getitem__, t)) if letters.keys() >= set(t) else t.encode() for _, t in vocabulary]
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.space = self.b.piece_to_id("▁")
        self.of_b = 2 * len(self.a_bytes)
        # What a token adds to the written form of its group, by code: twice its id (from ``of_b`` on for b), and 1 if it is the last.
        self.written = pa.array([f"{i}{end}" for ids, last in ((self.a_bytes, "|"), (self.b_bytes, ";"))
                                 for i in range(len(ids)) for end in (",", last)])
        # word -> the codes of its tokens by group, then its pairs as -1 - pair, all as 32-bit integers
        self.memo: dict[str, bytes] = {}
        self.last: dict[str, bytes] = {}
        self.held = 0

    def align(self, words: list[str]) -> list[bytes]:
        """Align new words, all at once: laid end to end, their tokens still end at the same bytes."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        # The piece model puts the space there itself, but for an empty word.
        b = [ids or [self.space] for ids in self.b.encode(words, num_threads=1)]
        data = [b" " + w.encode() for w in words]
        good = np.ones(len(words), bool)
        for tokens, known in ((a, self.a_bytes), (b, self.b_bytes)):
            if b"".join(map(known.__getitem__, chain.from_iterable(tokens))) != b"".join(data):
                good &= [b"".join(map(known.__getitem__, ids)) == d for ids, d in zip(tokens, data)]
        out = np.full(len(words), np.array([BROKEN], "<i4").tobytes(), object)
        if good.any():
            out[good] = self._linked([x for x, g in zip(a, good) if g], [x for x, g in zip(b, good) if g])
        return out.tolist()

    def _linked(self, a: list[list[int]], b: list[list[int]]) -> list[bytes]:
        ids, ends, sizes = [], [], []
        for tokens, known in ((a, self.a_bytes), (b, self.b_bytes)):
            sizes.append(np.fromiter(map(len, tokens), np.int64, len(tokens)))
            ids.append(np.fromiter(chain.from_iterable(tokens), np.int64, sizes[-1].sum()))
            ends.append(np.cumsum(np.fromiter(map(len, known), np.int64, len(known))[ids[-1]]))
        last = [other[np.searchsorted(other, own)] == own for own, other in (ends, ends[::-1])]
        group = [np.cumsum(x) - x for x in last]
        count = [np.bincount(g) for g in group]
        first = [np.cumsum(c) - c for c in count]

        # In the written form the tokens of a come before those of b in each group.
        start = np.cumsum(count[0] + count[1]) - count[0] - count[1]
        codes = np.empty(len(ids[0]) + len(ids[1]), "<i4")
        codes[start[group[0]] + np.arange(len(ids[0])) - first[0][group[0]]] = 2 * ids[0] + last[0]
        codes[(start + count[0])[group[1]] + np.arange(len(ids[1])) - first[1][group[1]]] = self.of_b + 2 * ids[1] + last[1]

        partners = count[1][group[0]]  # of every token of a
        ends_at = np.cumsum(partners)
        partner = np.arange(ends_at[-1]) - np.repeat(ends_at - partners - first[1][group[0]], partners)
        pairs = (-1 - (np.repeat(ids[0], partners) << SHIFT | ids[1][partner])).astype("<i4")

        token_ends, pair_ends = np.cumsum(sizes[0] + sizes[1]), ends_at[np.cumsum(sizes[0]) - 1]
        codes, pairs = codes.tobytes(), pairs.tobytes()
        return [codes[4 * i:4 * j] + pairs[4 * k:4 * m] for i, j, k, m in zip(
            [0, *token_ends.tolist()], token_ends.tolist(), [0, *pair_ends.tolist()], pair_ends.tolist())]

    def aligned(self, words: list[str]) -> list[bytes]:
        """The alignments of different words."""
        if self.held > MEMO_BYTES:
            self.memo, self.last, self.held = {}, self.memo, 0
        new = set(words).difference(self.memo)
        again = new & self.last.keys()
        self.memo.update(zip(again, map(self.last.__getitem__, again)))
        if fresh := list(new - again):
            self.memo.update(zip(fresh, self.align(fresh)))
        self.held += WORD_COST * len(new) + 20 * sum(map(len, new))
        return list(map(self.memo.__getitem__, words))


@cache
def word_aligner(byte_tokenizer: str, piece_model: bytes) -> WordAligner:
    """One aligner per worker process, so that words remembered in one task serve the next."""
    return WordAligner(byte_tokenizer, piece_model)


def align_texts(aligner: WordAligner, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """For every text its counts and groups, and for all links the number of the text and of the pair."""
    words = [(BORDER.split(t) if INNER.search(t) else t.split(" ")) if t else [] for t in texts]
    coded = pa.array(list(chain.from_iterable(words)), pa.string()).dictionary_encode()
    found = aligner.aligned(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    lists = id_lists(found).take(coded.indices)
    numbers = lists.values.to_numpy()
    ends = lists.offsets.to_numpy()[np.cumsum([0, *map(len, words)])]  # of each text's numbers
    text_of = np.repeat(np.arange(len(texts)), np.diff(ends))
    fine = ~(np.bincount(text_of[numbers == BROKEN], minlength=len(texts)) > 0)[text_of]
    is_token, is_pair = fine & (numbers >= 0), fine & (numbers < 0)

    codes, token_text = numbers[is_token], text_of[is_token]
    of_b = codes >= aligner.of_b
    linked, pairs = text_of[is_pair], -1 - numbers[is_pair]
    counts = [np.bincount(t, minlength=len(texts)).tolist()
              for t in (token_text[~of_b], token_text[of_b], token_text[of_b & (codes % 2 == 1)], linked)]
    starts = np.cumsum([0, *np.bincount(token_text, minlength=len(texts))]).astype(np.int32)
    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), aligner.written.take(pa.array(codes))), "")
    return list(zip(*counts, pc.utf8_rtrim(groups, ";").to_pylist())), linked, pairs


def document_sets(pairs: np.ndarray, positions: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The set of ``positions`` of every pair, as compressed bitmaps; both columns are sorted by pair and position."""
    if not len(pairs):
        return
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    sizes = np.diff(starts, append=len(pairs))
    sparse = sizes < FULL // 2
    data = positions[np.repeat(sparse, sizes)].astype("<u2")
    offsets = np.cumsum([0, *(2 * sizes[sparse])], dtype=np.int32)
    yield pairs[starts[sparse]], pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                                       [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    full = []
    for start, size in zip(starts[~sparse], sizes[~sparse]):
        bits = np.zeros(BLOCK, np.uint8)
        bits[positions[start:start + size]] = 1
        full.append(np.packbits(bits).tobytes())
    if full:
        yield pairs[starts[~sparse]], pa.array(full, pa.binary())


def set_sums(sets: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For each position of a block the sum of the ``weights`` of the sets that hold it."""
    is_full = pc.equal(pc.binary_length(sets), FULL).to_numpy(zero_copy_only=False)
    sparse = sets.filter(pa.array(~is_full))
    positions = np.frombuffer(b"".join(sparse.to_pylist()), "<u2")
    sizes = pc.binary_length(sparse).to_numpy(zero_copy_only=False) // 2
    total = np.bincount(positions, np.repeat(weights[~is_full], sizes), BLOCK).astype(float)
    for bits, weight in zip(sets.filter(pa.array(is_full)).to_pylist(), weights[is_full]):
        total += weight * np.unpackbits(np.frombuffer(bits, np.uint8))
    return total


def index_links(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Align all texts: one row per document, and one per pair, block and plane with a set of documents.

    Plane 0 holds the documents with the link at all, plane k those where digit k of the number of further
    links of the same pair is 1 (digit 1 is the lowest).
    """
    schema = f"{DOCS}, pair int, plane int, docs binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(byte_tokenizer, piece_model)
        block, pos, held = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                some = batch.slice(first, SLICE)
                if pos + some.num_rows > BLOCK or sum(len(keys) for keys, _ in held) > ENTRIES:
                    yield from sets_of(block, held)
                    block, pos, held = block + 1, 0, []
                rows, linked, pairs = align_texts(aligner, some.column("text").to_pylist())
                # A text's links of one pair become one entry with their number.
                held.append(np.unique(pairs.astype(np.int64) * BLOCK + linked + pos, return_counts=True))
                columns = list(zip(*rows))
                yield table({"block": np.full(len(rows), block), "pos": np.arange(pos, pos + len(rows), dtype=np.int32),
                             "doc_id": some.column("doc_id"), **dict(zip(("n_a", "n_b", "n_groups", "n_links"), columns)),
                             "groups": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in columns[4]]})
                pos += some.num_rows
        yield from sets_of(block, held)

    def sets_of(block: int, held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if not held:
            return
        keys, times = (np.concatenate(part) for part in zip(*held))
        order = np.argsort(keys, kind="stable")
        pairs, positions, more = (keys[order] // BLOCK).astype(np.int32), keys[order] % BLOCK, times[order] - 1
        plane, chosen = 0, np.ones(len(keys), bool)
        while chosen.any() or more.any():
            for pair, docs in document_sets(pairs[chosen], positions[chosen]):
                yield table({"block": np.full(len(pair), block), "pair": pair,
                             "plane": np.full(len(pair), plane, np.int32), "docs": docs})
            if plane:
                more >>= 1
            plane, chosen = plane + 1, more & 1 == 1

    types = {"pos": pa.int32(), "groups": pa.string(), "pair": pa.int32(), "plane": pa.int32(), "docs": pa.binary()}
    names = [field.split()[0] for field in schema.split(", ")]

    def table(columns: dict) -> pa.RecordBatch:
        n = len(columns["block"])
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c], types.get(c, pa.int64())) if c in columns and not isinstance(columns[c], pa.Array)
             else columns.get(c, pa.nulls(n, types.get(c, pa.int64()))) for c in names], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def count_links(index: DataFrame) -> DataFrame:
    """``pair, n_docs, n_links``: how many documents hold each pair of ids linked, and how many links there are."""
    size = F.when(F.octet_length("docs") == FULL, F.bitmap_count("docs")).otherwise(F.octet_length("docs") / 2).cast("long")
    times = F.pow(F.lit(2), F.greatest(F.col("plane") - 1, F.lit(0))).cast("long")
    return (index.where("pair is not null").groupBy("pair")
            .agg(F.sum(F.when(F.col("plane") == 0, size)).alias("n_docs"), F.sum(size * times).alias("n_links")))


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level tokenizer (a) and a piece model (b) over all ``docs`` (``doc_id, text``).

    Returns two tables.  Per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``, where a
    link counts in ``n_best`` if no other partner of its id of a is linked in more documents, and ``count_sum``
    adds up the document counts of all links.  Per pair: ``a, b, n_docs, n_links``.  NULL and empty texts, and texts that
    either tokenizer does not give back as they were, have no tokens.  Repeated rows are documents of their own.
    """
    index = stored(index_links(docs, byte_tokenizer, piece_model), "links")
    counts = stored(count_links(index).withColumn("a", F.shiftright("pair", SHIFT)), "link_counts")
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("highest"))
    scores = counts.join(highest, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))

    def give_back(links: pa.Table) -> pa.Table:
        links = links.combine_chunks()
        sets = links.column("docs").combine_chunks()
        times = 2.0 ** np.maximum(links.column("plane").to_numpy() - 1, 0)
        best = set_sums(sets, times * links.column("best").to_numpy())
        total = set_sums(sets, times * links.column("n_docs").to_numpy())
        pos = np.flatnonzero(total)
        return pa.table({"block": np.full(len(pos), links.column("block")[0].as_py()), "pos": pos.astype(np.int32),
                         "n_best": best[pos].astype(np.int64), "count_sum": total[pos].astype(np.int64)})

    returned = (index.where("pair is not null").select("block", "pair", "plane", "docs").join(scores, "pair")
                .select("block", "plane", "docs", "n_docs", "best").groupBy("block")
                .applyInArrow(give_back, "block long, pos int, n_best long, count_sum long"))
    zero = F.lit(0).cast("long")
    per_document = index.where("pair is null").join(returned, ["block", "pos"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), F.col("groups").alias("groups_sha256"))
    return per_document, counts.select("a", F.col("pair").bitwiseAND((1 << SHIFT) - 1).alias("b"), "n_docs", "n_links")
