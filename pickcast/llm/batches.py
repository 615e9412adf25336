"""Utilities for processing Arrow batches with NumPy in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

_CHUNK_BYTES = 1 << 20


def runs(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    return np.flatnonzero(
        np.concatenate(([True], values[1:] != values[:-1], [len(values) > 0]))
    )


def iter_chunk_slices(*text_columns: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices that each hold about 1 MB of text, or a single oversized row."""
    cumulative_bytes = np.cumsum(
        sum(
            pc.binary_length(column).to_numpy().astype(np.int64)
            for column in text_columns
        )
    )
    return (
        slice(start, end)
        for start, end in pairwise(runs(cumulative_bytes // _CHUNK_BYTES).tolist())
    )


def iter_texts(texts: pa.Array) -> Iterator[bytes | str]:
    """Yield a text column's values, converting them to Python one chunk at a time. The column must have no nulls."""
    for chunk_slice in iter_chunk_slices(texts):
        yield from texts[chunk_slice].to_pylist()


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's contiguous data buffer and the zero-based offsets of its values."""
    _, offsets_buffer, data_buffer = (
        large_array := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and value offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_groups(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to Arrow tables of one or more complete groups, sorted by the integer ``key`` and then ``order``.

    This avoids the per-group call overhead of a grouped map. The caller must ensure that group sizes are bounded.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, key):
            yield from func(groups).to_batches()

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(process_partition, schema)
    )


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        last_group_start = runs(table[key].to_numpy())[-2]
        if last_group_start:
            yield table[:last_group_start]
        pending_batches = table[last_group_start:].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
