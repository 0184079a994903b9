"""Walking through Arrow batches of long texts with bounded memory.

Spark hands a Python task record batches of many rows.  A few very long texts
can make one batch large, and the Python objects made from it several times
larger, so operators work through a batch in slices of bounded text size (one
row at least; a row is never cut).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of the batches with about ``limit`` bytes in column ``text``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text becomes an empty one."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def strings(column: pa.Array) -> list[str]:
    """The texts as strings; a null text becomes an empty one."""
    return [value or "" for value in column.to_pylist()]
