"""SentencePiece encoding and decoding for byte-pair piece models.

An Aho-Corasick automaton over all pieces passes a text once.  Wherever pieces
end, its output links list them longest first, and dynamic programming keeps for
each position the piece that ends the best segmentation up to there.  For a
byte-pair model the best segmentation is the one its merges would build: a
piece may follow another only if merging the two pieces' characters by score
would leave exactly these two.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postlens.llm.token_ids import id_bytes, id_lists

SPACE = "▁"
CHUNKS = re.compile(f"{SPACE}+[^{SPACE}]*")
BYTE = re.compile(r"<0x([0-9A-F]{2})>")
# Bytes of words, ids and pairs of pieces remembered by a worker, with what Python adds to each.
MEMO_BYTES, ENTRY_COST = 64 << 20, 200
ROWS = 100  # texts encoded at a time


class PieceCodec:
    """Encodes and decodes texts with ``pieces``, the ``(piece, score)`` of every id."""

    def __init__(self, pieces: tuple[tuple[str, float], ...], control: frozenset[int]):
        import ahocorasick

        self.scores, self.bytes_of = {}, []
        self.byte_ids = [0] * 256
        self.automaton = ahocorasick.Automaton()
        for i, (piece, score) in enumerate(pieces):
            byte = BYTE.fullmatch(piece)
            if i in control:
                self.bytes_of.append(b"")
            elif byte:
                self.byte_ids[int(byte[1], 16)] = i
                self.bytes_of.append(bytes([int(byte[1], 16)]))
            else:
                self.scores[piece] = score
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
                self.automaton.add_word(piece, (i, piece))
        self.automaton.make_automaton()
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.held = 0

    def merges(self, text: str) -> list[str]:
        """``text`` merged character by character, the best-scored neighbours (leftmost if equal) first."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -float("inf")), -i)
                            for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -float("inf"):
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _follows(self, left: str, right: str) -> bool:
        pair = left, right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) * ENTRY_COST > MEMO_BYTES:
                self.pairs.clear()
            known = self.pairs[pair] = self.merges(left + right) == [left, right]
        return known

    def segment(self, text: str) -> list[int]:
        """The piece ids of one word with its leading spaces; characters without a piece become byte pieces."""
        last: list[tuple[int, str] | None] = [None] * (len(text) + 1)
        for end, (i, piece) in self.automaton.iter(text):
            start = end + 1 - len(piece)
            if last[end + 1] is None:
                before = last[start] if start else None
                if before is None or self._follows(before[1], piece):
                    last[end + 1] = i, piece
        ids, end = [], len(text)
        while end:
            if last[end] is None:
                ids.extend(self.byte_ids[b] for b in reversed(text[end - 1].encode("utf-8", "replace")))
                end -= 1
            else:
                ids.append(last[end][0])
                end -= len(last[end][1])
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if not text:
            return b""
        words = text.split(" ")
        if "" in words or SPACE in text:
            # Runs of spaces belong to the word after them; one space is implied.
            words = [w[1:] for w in CHUNKS.findall(SPACE + text.replace(" ", SPACE))]
        if self.held > MEMO_BYTES:
            self.words.clear()
            self.held = 0
        known = self.words
        for word in set(words).difference(known):
            ids = self.segment(SPACE + word)
            known[word] = struct.pack(f"<{len(ids)}I", *ids)
            self.held += ENTRY_COST + len(word) + 4 * len(ids)
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, without the space put before its first word."""
        data = b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I")))
        return data.decode("utf-8", "replace").removeprefix(" ")


@cache
def codec_of(pieces: tuple[tuple[str, float], ...], control: frozenset[int]) -> PieceCodec:
    """One codec per worker process, so that words remembered in one task serve the next."""
    return PieceCodec(pieces, control)


def read_pieces(path: str) -> tuple[tuple[tuple[str, float], ...], frozenset[int]]:
    """Pieces with their scores, and the ids of control and unknown pieces, of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return (tuple((model.id_to_piece(i), model.get_score(i)) for i in ids),
            frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))


def encode_documents(docs: DataFrame, pieces: tuple[tuple[str, float], ...], control: frozenset[int],
                     verify: bool = False) -> DataFrame:
    """Encode every text: ``doc_id, ids``.  NULL and empty texts have no ids.

    With ``verify`` the same step decodes the ids again and adds ``ids_crc32``, the CRC-32 of
    the ids as little-endian 32-bit integers, and ``restored``: whether the text came back.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(pieces, control)
        for some in slices(batches):
            texts = [t or "" for t in some.column("text").to_pylist()]
            found = [codec.encode(t) for t in texts]
            out = {"doc_id": some.column("doc_id"), "ids": id_lists(found)}
            if verify:
                out["ids_crc32"] = pa.array(map(zlib.crc32, found), pa.int64())
                out["restored"] = pa.array([codec.decode(ids) == t for ids, t in zip(found, texts)])
            yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id long, ids array<int>" + (", ids_crc32 long, restored boolean" if verify else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, pieces: tuple[tuple[str, float], ...], control: frozenset[int]) -> DataFrame:
    """Add the text that the column ``ids`` stands for, as ``decoded``.

    It is the text that was encoded, but for U+2581, which the model cannot tell from a space.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(pieces, control)
        for some in slices(batches):
            yield some.append_column("decoded", pa.array(map(codec.decode, id_bytes(some.column("ids"))), pa.string()))

    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])
    return encoded.withColumn("ids", F.col("ids").cast("array<int>")).mapInArrow(decode, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """``batches`` in smaller parts, to hold few texts at a time."""
    return (batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows))
