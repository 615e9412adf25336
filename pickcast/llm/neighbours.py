"""Approximate maximum inner product search using multi-probe LSH and exact reranking.

The buckets of each hash table are hash-partitioned into cells small enough for one task. Each vector is routed to the
cell of its bucket, and each query to the cells of the buckets it probes. Candidates in those buckets are scored exactly,
and the top-k results from all cells and tables are merged per query. Cells skewed by a frequent vector are split into
slices.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pickcast.llm.batches import map_groups, runs
from pickcast.llm.stable_hashing import StableHashes
from pickcast.workspace import broadcast_if_few_rows, checkpointed, release_checkpoints

_TOP_K_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("vec_id", pa.list_(pa.int64())),
        ("score", pa.list_(pa.float64())),
    ]
)
# Candidate slot widths, ranging from far below to far above the distances on the unit sphere.
_CANDIDATE_WIDTHS = np.geomspace(0.05, 500, 1024)
_QUERY_BATCH_SIZE = 1024
_MERGE_FAN_IN = 4096


@dataclass(frozen=True)
class SearchSettings:
    """Index size and recall tuning settings.

    The slot width is the only fitted parameter: the smallest width that achieves ``target_recall`` on a sample of at
    most ``tuning_queries`` queries. The ground truth for that sample is computed by brute-force search.
    """

    tables: int = 12
    hashes_per_table: int = 20
    probes_per_table: int = 128
    target_recall: float = 0.97
    tuning_queries: int = 128
    cell_rows: int = 1 << 14
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the double-precision inner product, with ties broken by
    the smaller id. A query never matches its own id. Queries whose probes find fewer than ``k`` results fall back to
    brute-force search, so they return fewer only if no more vectors exist.

    Rows are dropped if their id is null, or if their embedding is null, zero, non-finite, contains a null or does not
    have the most common vector dimension. Rows sharing an id are deduplicated, keeping the highest score. Empty inputs
    produce no rows, and extra columns are ignored.
    """
    valid_vectors, valid_queries, (dimension, num_vectors, max_norm) = (
        _prepare_search_inputs(vectors, queries)
    )
    query_sample = valid_queries.orderBy(
        F.xxhash64("vec_id", F.lit(settings.seed)), "embedding"
    ).limit(settings.tuning_queries)
    index_params = settings.tables, settings.hashes_per_table, settings.probes_per_table
    hashes = StableHashes.draw(dimension, max_norm, *index_params, settings.seed)
    hashes = _tune_width(hashes, valid_vectors, query_sample, num_vectors, k, settings)

    top_k = checkpointed(
        _probe_buckets(
            hashes, valid_vectors, valid_queries, num_vectors, k, settings.cell_rows
        )
    ).where(F.size("vec_id") == k)
    fallback_queries = valid_queries.join(
        top_k.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti"
    )
    return _explode_with_rank(
        top_k.unionByName(
            _scan(valid_vectors, fallback_queries, num_vectors, k, settings.cell_rows)
        )
        if fallback_queries.count()
        else top_k
    )


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = 1 << 14
) -> DataFrame:
    """Return the exact top ``k`` by blockwise brute-force search, for measuring the recall of ``nearest_neighbours``."""
    valid_vectors, valid_queries, (_, num_vectors, _) = _prepare_search_inputs(
        vectors, queries
    )
    return _explode_with_rank(
        _scan(valid_vectors, valid_queries, num_vectors, k, block_rows)
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    joined = exact.select("query_id", "vec_id").join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        F.coalesce(F.try_divide(F.count("rank"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _prepare_search_inputs(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame, tuple[int, int, float]]:
    """Return the distinct valid rows of both inputs, and the vectors' dimension, count and maximum norm."""
    valid_vectors, valid_queries = checkpointed(
        _filter_valid_vectors(vectors)
    ), checkpointed(_filter_valid_vectors(queries))
    stats_by_dim = valid_vectors.groupBy(F.size("embedding").alias("dimension")).agg(
        F.count("*").alias("rows"), F.max("norm")
    )
    stats = tuple(
        stats_by_dim.orderBy(F.desc("rows"), "dimension").first() or (0, 0, 1.0)
    )
    valid_vectors, valid_queries = (
        df.where(F.size("embedding") == stats[0]).drop("norm")
        for df in (valid_vectors, valid_queries)
    )
    return valid_vectors, valid_queries, stats


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm = df.select(
        F.col("vec_id").cast("long"), "embedding", F.sqrt(squared_norm).alias("norm")
    )
    return with_norm.where(
        F.isnotnull("vec_id") & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    ).distinct()


def _tune_width(
    hashes: StableHashes,
    vectors: DataFrame,
    queries: DataFrame,
    num_vectors: int,
    k: int,
    settings: SearchSettings,
) -> StableHashes:
    sample = checkpointed(queries)
    ground_truth = checkpointed(
        _explode_with_rank(_scan(vectors, sample, num_vectors, k, settings.cell_rows))
    )
    targets = vectors.join(broadcast_if_few_rows(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    targets = targets.agg(F.max("embedding").alias("target"))
    pairs = targets.join(sample.toDF("query_id", "query"), "query_id").toArrow()
    release_checkpoints(sample, ground_truth)
    if not len(pairs):
        return hashes
    unique_queries, query_idx = np.unique(
        _to_matrix(pairs["query"]), axis=0, return_inverse=True
    )
    neighbours = _to_matrix(pairs["target"])

    def estimate_recall(width: float) -> float:
        trial = replace(hashes, width=width)
        hits = [
            trial.probes(table, unique_queries)[query_idx].T
            == trial.buckets(table, neighbours)
            for table in trial.tables
        ]
        return np.any(hits, axis=(0, 1)).mean()

    return replace(
        hashes,
        width=_CANDIDATE_WIDTHS[
            bisect_left(
                _CANDIDATE_WIDTHS[:-1], settings.target_recall, key=estimate_recall
            )
        ],
    )


def _probe_buckets(
    hashes: StableHashes,
    vectors: DataFrame,
    queries: DataFrame,
    num_vectors: int,
    k: int,
    cell_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` from its probed buckets. Cells are sized to be half full so few need splitting."""
    cells = 2 * num_vectors // cell_rows + 1
    entries = vectors.mapInArrow(
        partial(_assign_vectors_to_cells, hashes=hashes, cells=cells),
        f"{vectors.schema.toDDL()}, cell long, bucket long",
    )
    probes = queries.mapInArrow(
        partial(_assign_queries_to_cells, hashes=hashes, cells=cells),
        f"{queries.schema.toDDL()}, cell long, buckets array<long>",
    )
    slice_counts = entries.groupBy("cell").agg(
        F.ceil(F.count("*") / cell_rows).alias("slices")
    )
    skewed_cells = broadcast_if_few_rows(checkpointed(slice_counts.where("slices > 1")))
    entries, probes = (
        df.join(skewed_cells, "cell", "left").fillna(1, "slices")
        for df in (entries, probes)
    )
    max_slices = skewed_cells.agg(F.max("slices")).first()[0] or 1
    return _search_cells(entries, probes, k, max_slices)


def _scan(
    vectors: DataFrame, queries: DataFrame, num_vectors: int, k: int, block_rows: int
) -> DataFrame:
    """Run a brute-force top-k search by treating all vectors as a hash table with a single bucket."""
    zero = F.lit(0).cast("long")
    num_blocks = num_vectors // block_rows + 1
    cell_cols = {"cell": zero, "slices": F.lit(num_blocks).cast("long")}
    entries = vectors.withColumns(cell_cols | {"bucket": zero})
    return _search_cells(
        entries,
        queries.withColumns(cell_cols | {"buckets": F.array(zero)}),
        k,
        num_blocks,
    )


def _search_cells(
    entries: DataFrame, probes: DataFrame, k: int, max_slices: int
) -> DataFrame:
    """Search each cell slice and merge the top ``k`` results per query.

    A task keeps the vectors of one slice in memory and streams the queries, so there can be any number of them.
    """
    entries = entries.withColumn(
        "slice", F.pmod(F.xxhash64("vec_id", "embedding"), "slices")
    )
    probes = probes.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    combined = entries.unionByName(probes, allowMissingColumns=True)
    partition_key = F.shiftleft("slice", 40) + F.col("cell")
    combined = combined.select(
        partition_key.alias("unit"), "vec_id", "embedding", "bucket", "buckets"
    )
    combined = combined.repartition("unit").sortWithinPartitions(
        "unit", F.asc_nulls_last("bucket")
    )
    partial_top_k = combined.mapInArrow(
        partial(_score_probes, k=k), from_arrow_schema(_TOP_K_SCHEMA)
    )
    if max_slices > _MERGE_FAN_IN:
        salt = F.pmod(F.xxhash64("vec_id"), F.lit(max_slices // _MERGE_FAN_IN + 1))
        partial_top_k = _merge_top_k(partial_top_k, F.xxhash64("query_id", salt), k)
    return _merge_top_k(partial_top_k, F.col("query_id"), k)


def _merge_top_k(partial_top_k: DataFrame, group_key: Column, k: int) -> DataFrame:
    def merge(candidates: pa.Table) -> pa.Table:
        merged = []
        for start, end in pairwise(runs(candidates["query_id"].to_numpy())):
            ids, scores = (
                candidates[name][start:end].combine_chunks().flatten().to_numpy()
                for name in ("vec_id", "score")
            )
            merged.append(
                (candidates["query_id"][start].as_py(), *_select_top_k(ids, scores, k))
            )
        return pa.table(list(zip(*merged)), schema=_TOP_K_SCHEMA)

    return map_groups(
        partial_top_k.withColumn("group", group_key),
        "group",
        ["query_id"],
        merge,
        from_arrow_schema(_TOP_K_SCHEMA),
    )


def _explode_with_rank(top_k: DataFrame) -> DataFrame:
    exploded = top_k.select("query_id", F.posexplode(F.arrays_zip("vec_id", "score")))
    return exploded.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def _assign_vectors_to_cells(
    batches: Iterable[pa.RecordBatch], hashes: StableHashes, cells: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["embedding"])
        for table in hashes.tables:
            buckets = hashes.buckets(table, vectors)
            with_cell = batch.append_column(
                "cell", pa.array(_get_cell_ids(table, buckets, cells))
            )
            yield with_cell.append_column("bucket", pa.array(buckets))


def _assign_queries_to_cells(
    batches: Iterable[pa.RecordBatch], hashes: StableHashes, cells: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed cell, listing the buckets to probe in that cell in probe order."""
    query_batches = (
        batch.slice(i, _QUERY_BATCH_SIZE)
        for batch in batches
        for i in range(0, len(batch), _QUERY_BATCH_SIZE)
    )
    for queries in query_batches:
        for table in hashes.tables:
            buckets = hashes.probes(table, _to_matrix(queries["embedding"]))
            query_idx = np.indices(buckets.shape)[0].ravel()
            cell_ids = _get_cell_ids(table, buckets.ravel(), cells)
            order = np.lexsort((cell_ids, query_idx))
            bounds = runs((query_idx * cells + cell_ids)[order])
            first_idx = order[bounds[:-1]]
            probes = queries.take(query_idx[first_idx]).append_column(
                "cell", pa.array(cell_ids[first_idx])
            )
            yield probes.append_column(
                "buckets", pa.ListArray.from_arrays(bounds, buckets.ravel()[order])
            )


def _get_cell_ids(table: int, buckets: np.ndarray, cells: int) -> np.ndarray:
    return table * cells + (buckets >> 16) % cells


def _score_probes(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches for each probe row.

    Input must be grouped by ``unit``, with each unit's vectors first, sorted by bucket, followed by its probe rows.
    """
    current_unit, entries, cell_index = None, [], None
    for batch in batches:
        is_probe = batch["bucket"].is_null().to_numpy(zero_copy_only=False)
        for start, end in pairwise(runs(2 * batch["unit"].to_numpy() + is_probe)):
            if batch["unit"][start].as_py() != current_unit:
                current_unit = batch["unit"][start].as_py()
                entries = []
                cell_index = None
            if not is_probe[start]:
                entries.append(batch[start:end])
            elif entries:
                cell_index = cell_index or _CellIndex(pa.Table.from_batches(entries))
                if matches := list(cell_index.search(batch[start:end], k)):
                    yield pa.record_batch(list(zip(*matches)), schema=_TOP_K_SCHEMA)


class _CellIndex:
    def __init__(self, entries: pa.Table):
        self.ids = entries["vec_id"].to_numpy()
        self.buckets = entries["bucket"].to_numpy()
        self.vectors = _to_matrix(entries["embedding"])

    def search(
        self, probes: pa.RecordBatch, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        queries = zip(probes["vec_id"].to_pylist(), _to_matrix(probes["embedding"]))
        for (query_id, query), buckets in zip(
            queries, probes["buckets"].to_numpy(zero_copy_only=False)
        ):
            bucket_ends = self.buckets.searchsorted(buckets, "right")
            bucket_sizes = bucket_ends - self.buckets.searchsorted(buckets)
            candidate_idx = np.repeat(
                bucket_ends - bucket_sizes.cumsum(), bucket_sizes
            ) + np.arange(bucket_sizes.sum())
            candidate_idx = candidate_idx[self.ids[candidate_idx] != query_id]
            if len(candidate_idx):
                # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
                scores = np.einsum(
                    "vd,d->v", self.vectors.take(candidate_idx, axis=0), query
                )
                yield query_id, *_select_top_k(self.ids[candidate_idx], scores, k)


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores, highest score first.

    Additional candidates are sorted only if the highest-scoring rows contain duplicate ids.
    """
    num_candidates = k
    while True:
        cutoff = max(0, len(scores) - num_candidates)
        indices = np.flatnonzero(scores >= np.partition(scores, cutoff)[cutoff])
        indices = indices[np.lexsort((ids[indices], -scores[indices]))]
        indices = indices[np.sort(np.unique(ids[indices], return_index=True)[1])[:k]]
        if len(indices) == k or not cutoff:
            return ids[indices], scores[indices]
        num_candidates *= 8


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy()
    return values.astype(np.float64).reshape(len(embeddings), -1)
