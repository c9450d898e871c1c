"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut a batch into runs of whole texts, so that working memory does not follow its size.

    A run holds at most ``max_bytes`` plus one text.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    runs = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(runs, prepend=-1)).tolist()
    yield from (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))
    # Workers outlive their tasks, and an idle one would otherwise keep its peak for good.
    pa.default_memory_pool().release_unused()


def text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches as ``text_slices`` does, by their column ``text``."""
    for batch in batches:
        for part in slice_by_bytes(batch["text"], max_bytes):
            yield batch[part]


def list_offsets(lengths: np.ndarray) -> pa.Array:
    """Return the Arrow offsets of consecutive lists with the given lengths."""
    return pa.array(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64), pa.int32()
    )
