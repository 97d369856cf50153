"""Arrow batches of documents, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once inside a task; one longer document forms its own slice.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into slices of about ``SLICE_BYTES`` of text each.

    Yields each slice with its texts as Python strings; a null text is empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text)
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            piece = batch.slice(start, stop - start)
            yield piece, [t or "" for t in piece.column(text).to_pylist()]


def binary_array(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())
