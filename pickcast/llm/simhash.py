"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Charikar, 2002; Manku et al., 2007).

The 64 bits are split into ``b`` blocks. Two fingerprints that differ in at most ``d`` bits agree on at least ``b - d``
whole blocks, so they share a blocking key for at least one combination of that many blocks. Candidate pairs that share
a key are then verified by Hamming distance.
"""

import math
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickcast.llm.batches import iter_texts, map_groups
from pickcast.llm.components import find_connected_components
from pickcast.llm.rows import repeat_rows, row_key, aggregate_for_skew_join, utf8
from pickcast.workspace import broadcast_if_few_rows, checkpointed

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# More blocks give longer blocking keys but more copies of each fingerprint; these two limits control the trade-off.
_MAX_EXPECTED_COLLISIONS = 64
_MAX_BLOCKING_KEYS = 256


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than half
    of the word shingles. A text shorter than a shingle is one shingle, and a text without words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_texts(texts)], pa.int64()
        )

    return simhash(utf8(text))


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2048,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint``, ``component_id``, ``row_key`` and ``is_first``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    minimum ``doc_id`` in the connected component, and is null only if all its IDs are null. ``is_first`` flags that
    document and its exact duplicates, with ties on ``doc_id`` broken by row key. Empty and null texts form one group,
    and empty input gives no groups. Additional columns, regardless of name, only affect the row key.
    """
    fingerprint_expr = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints_df = checkpointed(
        docs_df.select("doc_id", fingerprint_expr, row_key(docs_df).alias("row_key"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    distinct_df = checkpointed(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots_df = find_connected_components(
        find_near_duplicate_edges(
            distinct_df.select("fingerprint"), max_distance, tile_size
        )
    )
    components_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components_df = components_df.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_df = components_df.drop("first").join(
        aggregate_for_skew_join(components_df, "root", F.min("first").alias("first")),
        "root",
    )
    return fingerprints_df.join(canonical_df, "fingerprint").select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "row_key",
        (F.col("row_key") == F.col("first.row_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the minimum ``doc_id``, preserving all columns."""
    canonical_df = find_near_duplicate_groups(
        docs_df, shingle_words, max_distance
    ).where("is_first")
    return repeat_rows(
        docs_df, canonical_df.select("row_key", F.lit(1).alias("copies")).distinct()
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int = 2048
) -> DataFrame:
    """Return ``(high, low)`` edges that connect distinct near-duplicate fingerprints.

    Each task emits a spanning forest rather than every pair within ``max_distance``, which gives the same connected
    components. Buckets with more than ``tile_size`` fingerprints are split into slices, and each pair of slices is
    compared in its own tile.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS // 2 - 1}")
    masks = block_masks(
        _choose_block_count(fingerprints_df.count(), max_distance), max_distance
    )
    keyed_df = fingerprints_df.withColumn(
        "mask", F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks)))
    )
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    keyed_df = keyed_df.select("fingerprint", bucket.alias("bucket"))

    slice_counts_df = keyed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("slices")
    )
    sliced_df = keyed_df.join(
        broadcast_if_few_rows(checkpointed(slice_counts_df.where("slices > 1"))),
        "bucket",
        "left",
    ).fillna(1, "slices")
    paired_df = sliced_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    slice_id = F.pmod(F.xxhash64("fingerprint"), "slices")
    tile_id = F.xxhash64(
        "bucket", F.least(slice_id, "partner"), F.greatest(slice_id, "partner")
    )
    tiled_df = paired_df.select(tile_id.alias("tile"), "fingerprint")
    return map_groups(
        tiled_df,
        "tile",
        [],
        partial(_spanning_forest, max_distance=max_distance),
        "high long, low long",
    )


def block_masks(num_blocks: int, max_distance: int) -> list[int]:
    """Return a bitmask for every combination of ``num_blocks - max_distance`` blocks, as signed longs."""
    block_bits = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_bits, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _choose_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose the fewest blocks for which unrelated fingerprints rarely collide. This only affects performance."""
    num_blocks = max_distance + 2
    while (
        num_fingerprints
        > _MAX_EXPECTED_COLLISIONS
        * 2 ** (_FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks)
        and math.comb(num_blocks + 1, max_distance) <= _MAX_BLOCKING_KEYS
    ):
        num_blocks += 1
    return num_blocks


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _spanning_forest(tiles: pa.Table, max_distance: int) -> pa.Table:
    """Compare all pairs in each tile by increasing row offset, and link each fingerprint to its component's minimum."""
    tile_ids = tiles["tile"].to_numpy()
    fingerprints = tiles["fingerprint"].to_numpy()
    nodes, node_by_row = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(nodes))
    rows = np.arange(len(tile_ids))
    for offset in count(1):
        rows = rows[: np.searchsorted(rows, len(tile_ids) - offset)]
        rows = rows[tile_ids[rows] == tile_ids[rows + offset]]
        if not len(rows):
            break
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = _merge_trees(
            roots, node_by_row[matched_rows], node_by_row[matched_rows + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"high": nodes[has_parent], "low": nodes[roots[has_parent]]})


def _merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run a vectorized union-find. On input and output, ``roots`` maps each node to the minimum node of its tree."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
