"""The placement rule of packing against trying every place, and the whole corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import corpus_pipeline
from postlens.llm.packing import SEQUENCE, OpenSequences


def _squares(gaps: Counter) -> int:
    """Squared counts of open sequences by gap; full sequences are closed."""
    return sum(n * n for gap, n in gaps.items() if gap)


def test_each_piece_goes_where_the_squares_become_smallest():
    size, draw = 12, random.Random(5)
    sequences, used = OpenSequences(size), defaultdict(int)
    for _ in range(2000):
        length = draw.randint(1, size)
        gaps = Counter(size - n for n in used.values())
        choices = [_squares(gaps + Counter([size - length]))]
        choices += [_squares(gaps - Counter([gap]) + Counter([gap - length])) for gap in gaps if gap >= length]
        sequence, offset = sequences.place(length)
        assert offset == used[sequence]
        used[sequence] += length
        assert used[sequence] <= size
        assert _squares(Counter(size - n for n in used.values())) == min(choices)


def test_pipeline_packs_each_kept_text_once(spark, medium):
    texts = {r.doc_id: (r.text or "").lower() for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    toxic = {r.doc_id for r in spark.read.parquet(f"{medium}/labels.parquet").where("toxic = 1").collect()}
    pieces = corpus_pipeline.run(spark, medium).collect()
    kept = {r.doc_id for r in pieces}
    assert len({texts[d] for d in kept}) == len(kept)
    assert len(kept & toxic) < len(toxic) / 2 < len(kept)

    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in pieces:
        assert len(r.ids) == r.length
        by_document[r.doc_id].append((r.piece, r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_document.values():
        assert [(i, i * SEQUENCE) for i in range(len(parts))] == [(piece, start) for piece, start, _ in sorted(parts)]
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= SEQUENCE
