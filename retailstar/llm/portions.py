"""Arrow columns of texts, handled in portions and by their different words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, those with about ``size`` bytes of text
    in ``column`` at a time."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    portion = np.cumsum(sizes, dtype=np.int64) // size
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def joined_ids(packed: list[bytes], words: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``words`` (positions in ``packed``) one after another, and
    where each word begins, with the end of the last."""
    ends = np.cumsum([0, *map(len, packed)]) // np.dtype(kind).itemsize
    ids = pa.LargeListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(packed), kind))).take(words)
    return ids.values.to_numpy(), ids.offsets.to_numpy()
