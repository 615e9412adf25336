"""Rank records across blocks with a distributed sample sort, for orderings that Spark columns cannot express.

A block is a row whose binary columns hold ``packed`` arrays. Each block is sorted locally, and its distinct records are
range-partitioned by the splitters. Each range is then sorted, adjacent records are compared, and the ranks are shuffled
back to their blocks. Deduplicating first limits skew: a range receives any record at most once per block. Records are
shuffled as one row per block and range, since one row per record would cost far more than the sort itself.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pickcast.llm.batches import get_binary_buffers, build_binary_array

# Maps a block's arrays, passed by column name, to its records: non-negative longs, with one row per field.
RecordsFn = Callable[..., np.ndarray]
# Maps records to order-preserving ranks that do not exceed the record count.
OrderFn = Callable[[np.ndarray], np.ndarray]

_MESSAGE_SCHEMA = pa.schema(
    [
        ("range", pa.int64()),
        ("block", pa.int64()),
        ("count", pa.int64()),
        ("values", pa.binary()),
    ]
)
_SAMPLES_PER_RANGE = 16
_RANGE_SHIFT = 32


def packed(values: np.ndarray) -> bytes:
    """Serialize and compress an array of non-negative integers for storage in a binary column."""
    np.save(
        buffer := io.BytesIO(), values.astype(np.min_scalar_type(values.max(initial=0)))
    )
    return zstandard.compress(buffer.getvalue(), 1)


def unpack_array(value: pa.BinaryScalar) -> np.ndarray:
    """Deserialize a ``packed`` array. The result has the narrowest dtype that fits its values."""
    return np.load(io.BytesIO(zstandard.decompress(value.as_py())))


def rank_records(
    blocks_df: DataFrame, records_of: RecordsFn, order: OrderFn, range_rows: int
) -> DataFrame:
    """Return each ``block`` with the packed global ``ranks`` of its records.

    Ranks are positive, have gaps, and preserve record order. A rank is odd if its record occurs more than once.
    ``blocks_df`` is scanned twice and must identify each row by a non-negative ``block`` ID. A range holds about
    ``range_rows`` records, of which 16 are collected to the driver to choose the splitters.
    """
    splitters = _sample_splitters(blocks_df, records_of, order, range_rows)
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    messages_df = blocks_df.mapInArrow(
        partial(
            _partition_by_range, records_of=records_of, order=order, splitters=splitters
        ),
        schema,
    )
    replies_df = messages_df.groupBy("range").applyInArrow(
        lambda messages: _rank_within_range(messages, order), schema
    )
    return replies_df.groupBy("block").applyInArrow(
        _gather_block_ranks, "block long, ranks binary"
    )


def tuple_order(records: np.ndarray) -> np.ndarray:
    """Return the dense rank of each record in lexicographic order.

    Uses a radix sort that packs each position into the low bits of its digit, since ``sort`` is faster than ``argsort``.
    """
    order = positions = np.arange(records.shape[1])
    position_bits = len(positions).bit_length()
    digits = list(_iter_radix_digits(records, 63 - position_bits))
    for digit in digits:
        keys = digit.take(order)
        keys <<= position_bits
        keys |= positions
        keys.sort()
        keys &= (1 << position_bits) - 1
        order = order.take(keys)
    is_new = np.zeros(len(order), bool)
    for digit in digits:
        keys = digit.take(order)
        is_new[1:] |= keys[1:] != keys[:-1]
    ranks = np.empty_like(order)
    ranks[order] = is_new.cumsum()
    return ranks


def _iter_radix_digits(records: np.ndarray, digit_bits: int) -> Iterator[np.ndarray]:
    """Concatenate the used bits of all fields and yield digits of ``digit_bits`` bits, least significant first."""
    digit, filled_bits = 0, 0
    for field in records[::-1]:
        remaining_bits = int(field.max(initial=0)).bit_length()
        while filled_bits + remaining_bits >= digit_bits:
            free_bits = digit_bits - filled_bits
            yield digit | (field & (1 << free_bits) - 1) << filled_bits
            field = field >> free_bits
            remaining_bits = remaining_bits - free_bits
            digit = 0
            filled_bits = 0
        digit = digit | field << filled_bits
        filled_bits = filled_bits + remaining_bits
    if filled_bits:
        yield digit


def _to_byte_planes(records: np.ndarray) -> np.ndarray:
    """Split records into byte planes indexed by (field, byte, record), which compress far better in a shuffle."""
    planes = np.zeros((len(records), 8, records.shape[1]), np.uint8)
    for field, values in zip(planes, records):
        for byte in range((int(values.max(initial=0)).bit_length() + 7) // 8):
            field[byte] = values.view(np.uint8)[byte::8]
    return planes


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    records = np.zeros(planes.shape[::2], np.int64)
    for field, byte in np.argwhere(planes.any(axis=2)):
        records[field].view(np.uint8)[byte::8] = planes[field, byte]
    return records


def _iter_block_records(
    batches: Iterable[pa.RecordBatch], records_of: RecordsFn
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row_idx, block_id in enumerate(batch["block"].to_pylist()):
            arrays = {
                name: unpack_array(batch[name][row_idx])
                for name in batch.column_names
                if name != "block"
            }
            yield block_id, records_of(**arrays)


def _sample_splitters(
    blocks_df: DataFrame, records_of: RecordsFn, order: OrderFn, range_rows: int
) -> np.ndarray:
    def sample_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, records in _iter_block_records(batches, records_of):
            is_sampled = (
                np.random.default_rng(block_id).random(records.shape[1])
                < _SAMPLES_PER_RANGE / range_rows
            )
            yield pa.record_batch(
                {
                    "record": pa.array(
                        records[:, is_sampled].T.tolist(), pa.list_(pa.int64())
                    )
                }
            )

    sample = np.array(
        [
            row.record
            for row in blocks_df.mapInArrow(
                sample_records, "record array<long>"
            ).collect()
        ],
        np.int64,
    )
    return (
        sample[np.argsort(order(sample.T))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]].T
        if len(sample)
        else sample
    )


def _partition_by_range(
    batches: Iterable[pa.RecordBatch],
    records_of: RecordsFn,
    order: OrderFn,
    splitters: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each block's records and emit one message per non-empty range.

    An extra message with a negative range ID holds the inverse indices, which map each record to its distinct record.
    """
    for block_id, records in _iter_block_records(batches, records_of):
        combined_ranks = order(
            np.hstack((records, splitters.reshape(len(records), -1)))
        )
        ranks, splitter_ranks = np.split(combined_ranks, [records.shape[1]])
        index_by_rank = np.full(len(combined_ranks) + 1, -1)
        index_by_rank[ranks] = np.arange(len(ranks))
        distinct_ranks = np.flatnonzero(index_by_rank >= 0)
        inverse_indices = np.cumsum(index_by_rank >= 0).take(ranks) - 1
        yield pa.record_batch(
            [[-1 - block_id], [block_id], [len(ranks)], [packed(inverse_indices)]],
            schema=_MESSAGE_SCHEMA,
        )

        range_ends = np.append(
            distinct_ranks.searchsorted(splitter_ranks), len(distinct_ranks)
        )
        range_ids = np.flatnonzero(np.diff(range_ends, prepend=0))
        planes, bounds = _to_byte_planes(
            records.take(index_by_rank[distinct_ranks], axis=1)
        ), np.append(0, range_ends[range_ids])
        values = [
            planes[:, :, start:end].copy().tobytes() for start, end in pairwise(bounds)
        ]
        yield pa.record_batch(
            [range_ids, np.full(len(range_ids), block_id), np.diff(bounds), values],
            schema=_MESSAGE_SCHEMA,
        )


def _rank_within_range(messages: pa.Table, order: OrderFn) -> pa.Table:
    range_id = messages["range"][0].as_py()
    if range_id < 0:
        return messages
    counts = messages["count"].to_numpy()
    values = (
        np.frombuffer(value, np.uint8) for value in messages["values"].to_pylist()
    )
    local_ranks = order(
        _from_byte_planes(
            np.dstack(
                [value.reshape(-1, 8, count) for value, count in zip(values, counts)]
            )
        )
    )
    ranks = (
        (range_id << _RANGE_SHIFT)
        + 2 * (local_ranks + 1)
        + (np.bincount(local_ranks) > 1).take(local_ranks)
    )
    replies = build_binary_array(ranks, np.append(0, counts.cumsum()) * ranks.itemsize)
    return pa.table(
        [messages["range"], messages["block"], counts, replies], schema=_MESSAGE_SCHEMA
    )


def _gather_block_ranks(replies: pa.Table) -> pa.Table:
    values = replies.sort_by("range")["values"].combine_chunks()
    inverse_indices = unpack_array(values[0])
    ranks = get_binary_buffers(values[1:])[0].view(np.int64)
    ranks = ranks | (np.bincount(inverse_indices) > 1)
    return pa.table(
        {"block": replies["block"][:1], "ranks": [packed(ranks[inverse_indices])]}
    )
