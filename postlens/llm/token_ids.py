"""Columns of token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def id_lists(texts: list[bytes]) -> pa.ListArray:
    """One list of ids per text, from its ids as little-endian 32-bit integers."""
    ends = np.cumsum([0, *(len(ids) // 4 for ids in texts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(texts), "<i4")))


def id_bytes(lists: pa.ListArray) -> list[bytes]:
    """The reverse of ``id_lists``; NULL has no ids."""
    ids = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
    ends = lists.offsets.to_numpy()
    return [ids[start:end].tobytes() for start, end in zip(ends, ends[1:])]
