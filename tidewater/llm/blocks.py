"""Arrow arrays of many texts at once, for work that runs on whole blocks of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20


def whole_texts(batches: Iterator[pa.RecordBatch], beside: str = "doc_id",
                size: int = BLOCK_BYTES) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The column ``beside`` and the texts, in runs of about ``size`` bytes of text."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            after = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch[beside][first:after], texts[first:after]
            pa.default_memory_pool().release_unused()
            first = after


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` with the given ``lengths``."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    ends = np.append(0, np.cumsum(lengths, dtype=np.int64))
    return np.diff(total[ends])


def lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)
