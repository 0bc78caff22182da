"""Text columns of Arrow batches as flat UTF-8 byte arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that numpy code looks at together; its temporary arrays are a
# small multiple of this, whatever the length of a document.
PIECE_BYTES = 2 << 20


def flat(column, kind: pa.DataType = pa.large_string()) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column, or of a binary one with that kind; a null is an empty text."""
    column = pc.fill_null(column, "").cast(kind)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = 16 << 20):
    """Cut a batch into runs of rows whose text is about ``limit`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
