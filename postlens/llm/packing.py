"""Packing of tokenised documents into training sequences of a fixed length.

Each document goes where it keeps the open sequences most varied: to the place
that makes the sum, over all residual gaps, of the squared number of open
sequences with that gap smallest.  Varied gaps leave a fitting place for
whatever comes next.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import stored
from postlens.llm.token_ids import id_lists

SEQUENCE = 2048
SEPARATOR = 0
# Pieces packed by one task; each task leaves a few sequences partly filled.
PIECES_PER_TASK = 50_000
# Bytes of words and ids in each of a worker's two memories, the present and the last one, with what Python adds to each word.
MEMO_BYTES, WORD_COST = 128 << 20, 200
# Letters below this one are lower-cased and composed the same way everywhere.
LATIN_END = "\u012c"
# Byte-level tokenizers write the bytes 80-A0 and AD as the letters from U+0122 on.
BYTE_LETTERS = {b: 0x122 + i for i, b in enumerate((*range(0x80, 0xA1), 0xAD))}


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit integers.

    The tokenizer treats white space as a border that no token crosses, so each
    distinct word is encoded once and remembered.
    """

    def __init__(self, tokenizer_json: str, memo_bytes: int = MEMO_BYTES):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.memo: dict[str, bytes] = {"": b""}
        self.last: dict[str, bytes] = {}
        self.memo_bytes, self.held = memo_bytes, 0

    def _encode_stems(self, stems: list[str]) -> None:
        """Remember the ids of ``stems``; plain Latin letters go straight to the merge model."""
        merge, memo, other = self.tokenizer.model.tokenize, self.memo, []
        for stem in stems:
            if stem.isalpha() and (stem.isascii() or max(stem) < LATIN_END):
                text = stem.lower()
                if not text.isascii():
                    text = text.encode().decode("latin-1").translate(BYTE_LETTERS)
                memo[stem] = array("i", [t.id for t in merge(text)]).tobytes()
            else:
                other.append(stem)
        for stem, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            memo[stem] = array("i", found.ids).tobytes()

    def ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of different words."""
        if self.held > self.memo_bytes:
            self.memo, self.last, self.held = {"": b""}, self.memo, 0
        new = set(words).difference(self.memo)
        # At most an id, of four bytes, for each byte of a word.
        self.held += WORD_COST * len(new) + 10 * sum(map(len, new))
        again = new & self.last.keys()
        self.memo.update(zip(again, map(self.last.__getitem__, again)))
        # A full stop or comma after a letter is a token of its own, so words share their stems.
        parts = {}
        for word in new - again:
            stem = word[:-1]
            # Lower-casing may end a word in a combining mark, which takes the full stop to itself.
            split = word[-1] in ".," and stem[-1:].isalpha() and stem[-1].lower()[-1].isalpha()
            parts[word] = (stem, word[-1]) if split else (word, "")
        self._encode_stems(list({p for pair in parts.values() for p in pair}.difference(self.memo)))
        for word, (stem, mark) in parts.items():
            if mark:
                self.memo[word] = self.memo[stem] + self.memo[mark]
        return list(map(self.memo.__getitem__, words))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; NULL has none."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids = id_lists(self.ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())).take(coded.indices)
        data, ends = ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return (data[start:end].tobytes() for start, end in zip(ends, ends[1:]))


@cache
def word_encoder(tokenizer_json: str, memo_bytes: int) -> WordEncoder:
    """One encoder per worker process, so that words remembered in one task serve the next."""
    return WordEncoder(tokenizer_json, memo_bytes)


def token_pieces(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE, memo_bytes: int = MEMO_BYTES) -> DataFrame:
    """Each document's ids and a separator, cut only where longer than ``size``.

    Returns ``key`` (one per piece), ``doc_id, piece, start, length, ids`` and ``ids_crc32``, the
    CRC-32 of the ids as little-endian 32-bit integers.
    """
    end = struct.pack("<I", SEPARATOR)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, key = word_encoder(tokenizer_json, memo_bytes), TaskContext.get().partitionId() << 36
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                rows, parts = [], []
                for row, ids in enumerate(encoder.encode(some.column("text"))):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        parts.append(ids[at:at + 4 * size])
                        rows.append((row, piece, at // 4, len(parts[-1]) // 4))
                row, piece, start, length = np.array(rows).T
                yield pa.RecordBatch.from_pydict({
                    "key": np.arange(key, key + len(parts)), "doc_id": some.column("doc_id").take(pa.array(row)),
                    "piece": piece.astype(np.int32), "start": start, "length": length, "ids": id_lists(parts),
                    "ids_crc32": np.array([zlib.crc32(part) for part in parts], np.int64)})
                key += len(parts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "key long, doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long")


class OpenSequences:
    """The partly filled sequences of one task, by residual gap."""

    def __init__(self, size: int):
        self.size, self.made = size, 0
        # Counts by gap; a full sequence (gap 0) is closed and adds no square.
        self.count = np.zeros(size + 1)
        self.count[0] = -0.5
        self.by_gap: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``length`` tokens."""
        count, size = self.count, self.size
        # Moving a sequence from gap g to g - length changes the sum of squares by 2 (N[g - length] - N[g]) + 2.
        before, after = count[length:size], count[:size - length]
        change = np.where(before > 0, after - before, np.inf)
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] < np.inf and 2 * change[best] + 2 <= 2 * count[size - length] + 1:
            gap = best + length
            sequence = self.by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, sequence = size, self.made
            self.made += 1
        if gap > length:
            self.by_gap[gap - length].append(sequence)
            count[gap - length] += 1
        return sequence, size - gap


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Replace the ``key`` of ``pieces`` by ``sequence_id`` and ``offset``; sequences are filled without gaps from 0.

    Pieces are dealt out at random and packed longest first within a task.  Only keys and
    lengths take part in that; the places then join the stored pieces.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, base = OpenSequences(size), TaskContext.get().partitionId() << 36
        for batch in batches:
            places = [sequences.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "sequence_id": pa.array([base + s for s, _ in places], pa.int64()),
                "offset": pa.array([o for _, o in places], pa.int64())})

    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))
    places = (pieces.select("key", "length").repartition(tasks, F.xxhash64("key"))
              .sortWithinPartitions(F.desc("length"), "key")
              .mapInArrow(pack, "key long, sequence_id long, offset long"))
    return pieces.join(places, "key").drop("key")


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE, memo_bytes: int = MEMO_BYTES) -> DataFrame:
    """Tokenise and pack every document: one row per piece with its ``ids``, their checksum and its place.

    NULL and empty texts are a lone separator.  Rows that repeat an identifier are packed like any other.
    ``memo_bytes`` bounds the words that a worker remembers: fewer cost time, never results.
    """
    return pack_pieces(stored(token_pieces(docs, tokenizer_json, size, memo_bytes), "pieces"), size)
