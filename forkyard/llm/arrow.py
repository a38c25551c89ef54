"""Small helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Bytes handled at a time, about.  A whole batch of long texts may not fit in a worker.
BYTES_AT_ONCE = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``size`` bytes."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(size, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(column: pa.Array) -> list[str]:
    """The column's texts; a null is an empty text."""
    return [text or "" for text in column.to_pylist()]
