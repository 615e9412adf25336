"""Pack examples into training sequences by vector bin packing (the dot-product heuristic: Panigrahy et al., 2011).

A sequence has a capacity in three dimensions: tokens, segments and loss tokens. It is filled greedily: each step adds
the piece that fits and whose demand vector has the largest dot product with the remaining capacity.
"""

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pickcast.llm.batches import map_groups, runs
from pickcast.llm.rows import (
    all_columns,
    find_hot_keys,
    row_key,
    utf8,
    with_salted_hash,
)
from pickcast.llm.token_ids import ID_TYPE, TextEncoder
from pickcast.workspace import checkpointed

_PIECE_INT_COLUMNS = ("doc_id", "start", "length", "loss_tokens", "doc_tokens")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _PIECE_INT_COLUMNS), ("ids", pa.binary())]
)
_PIECE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def tokenize_and_split(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    tokenizer: str | os.PathLike | None = None,
    prompt: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row, splitting it into pieces only if it would not fit into an empty sequence.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``, then ``end_id``.
    All tokens except the prompt contribute to the loss. Null or empty text yields only the end id, and duplicate rows
    yield duplicate pieces. Empty input produces no pieces, and extra columns are ignored.

    Each piece has ``doc_id``, ``start`` (its token offset in the example), ``length``, ``loss_tokens`` (the number of
    trailing tokens that contribute to the loss), ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    encoder = TextEncoder(tokenizer)
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.load()
        for batch in batches:
            examples = zip(
                batch["doc_id"].to_pylist(),
                encoder.encode(batch["prompt"]),
                encoder.encode(batch["text"]),
            )
            pieces = chain.from_iterable(
                _split_example(doc_id, prompt_ids, text_ids + eos_bytes, limits)
                for doc_id, prompt_ids, text_ids in examples
            )
            while rows := list(islice(pieces, _PIECE_BATCH_SIZE)):
                yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    text_cols = {"prompt": prompt or F.lit(""), "text": "text"}
    utf8_cols = (
        utf8(F.make_valid_utf8(column)).alias(name)
        for name, column in text_cols.items()
    )
    return docs.select("doc_id", *utf8_cols).mapInArrow(
        tokenize_batches, from_arrow_schema(_PIECE_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    seed: int = 0,
    pool_size: int = 4096,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a token ``offset`` within that sequence. Sequence ids may have gaps.

    ``pieces`` needs ``length`` and ``loss_tokens`` within the limits, as produced by ``tokenize_and_split``; other
    columns are passed through. Pieces are hash-partitioned into pools of about ``pool_size``, each packed independently.
    The result is deterministic for the same pieces and arguments: ties between equal demands are broken by row hash.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed_pieces = checkpointed(
        pieces.select(
            F.struct(*all_columns(pieces)).alias("piece"), row_key(pieces).alias("key")
        )
    )
    pools = max(1, math.ceil(keyed_pieces.count() / pool_size))
    pooled = with_salted_hash(
        keyed_pieces,
        "key",
        "scatter",
        seed,
        find_hot_keys(keyed_pieces, "key", pool_size),
    )
    pooled = pooled.select(
        "piece", "scatter", F.pmod("scatter", F.lit(pools)).alias("pool")
    )
    schema = (
        StructType([keyed_pieces.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = map_groups(
        pooled,
        "pool",
        ["scatter"],
        partial(_pack_pools, pools=pools, limits=limits),
        schema,
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``sequence_id``, unpadded ``ids`` and ``segments`` metadata."""
    segment_fields = ["offset", "doc_id", "start", "length", "loss_tokens"]
    pieces = F.sort_array(
        F.collect_list(F.struct(F.struct(*segment_fields).alias("segment"), "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.segment").alias("segments")
    )


def pack_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Yield the row indices of ``demands`` assigned to each bin, in selection order.

    Each dimension is normalized by its capacity. Identical rows are selected in input order.
    """
    if not ((demands >= 0) & (demands <= capacity)).all():
        raise ValueError("a piece does not fit into an empty sequence")
    unique_demands, row_to_group = np.unique(demands, axis=0, return_inverse=True)
    pending_rows: list[list[int]] = [[] for _ in unique_demands]
    for row in reversed(range(len(demands))):
        pending_rows[row_to_group[row]].append(row)
    scaled_demands = unique_demands / capacity**2
    demands_by_dim = np.ascontiguousarray(unique_demands.T)
    num_pending = len(demands)
    while num_pending:
        remaining_capacity, bin_rows = capacity, []
        while (
            fits := (demands_by_dim <= remaining_capacity[:, None]).all(axis=0)
        ).any():
            best_group = np.where(
                fits, scaled_demands @ remaining_capacity, -1
            ).argmax()
            bin_rows.append(pending_rows[best_group].pop())
            remaining_capacity = remaining_capacity - demands_by_dim[:, best_group]
            if not pending_rows[best_group]:
                demands_by_dim[:, best_group] = capacity + 1
        num_pending -= len(bin_rows)
        yield bin_rows


def _split_example(
    doc_id: int | None, prompt: bytes, completion: bytes, limits: SequenceLimits
) -> Iterator[tuple]:
    ids = prompt + completion
    prompt_tokens = len(prompt) // ID_TYPE.itemsize
    start = 0
    total_tokens = len(ids) // ID_TYPE.itemsize
    while start < total_tokens:
        loss_start = max(start, prompt_tokens)
        end = min(total_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        piece_ids = ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        yield doc_id, start, end - start, max(
            0, end - loss_start
        ), total_tokens, piece_ids
        start = end


def _pack_pools(pooled: pa.Table, pools: int, limits: SequenceLimits) -> pa.Table:
    lengths, loss_tokens = (
        pc.struct_field(pooled["piece"], name).to_numpy()
        for name in ("length", "loss_tokens")
    )
    demands = np.column_stack((lengths, np.ones_like(lengths), loss_tokens))
    pool_ids = pooled["pool"].to_numpy()
    sequence_ids, offsets = np.zeros((2, len(pooled)), np.int64)
    for start, end in pairwise(runs(pool_ids)):
        for bin_idx, bin_rows in enumerate(
            pack_by_dot_product(demands[start:end], np.array(astuple(limits)))
        ):
            rows = start + np.array(bin_rows)
            sequence_ids[rows] = bin_idx * pools + pool_ids[start]
            offsets[rows] = lengths[rows].cumsum() - lengths[rows]
    return pa.table(
        {"piece": pooled["piece"], "sequence_id": sequence_ids, "offset": offsets}
    )
