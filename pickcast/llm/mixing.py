"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

Every document in a source starts with the same fractional copy count. Each step randomly redistributes the fractional
parts of two documents until one count is an integer. A step preserves each document's expected copies and the pair's
total word count, so a source deviates from its target only by the rounding error of its last document.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickcast.llm.batches import map_groups, runs
from pickcast.llm.rows import (
    find_hot_keys,
    repeat_rows,
    row_key,
    with_running_total,
    with_salted_hash,
)
from pickcast.workspace import broadcast_if_few_rows, checkpointed, release_checkpoints

# A weight per source, or a sequence of weights cycled over the sources in code point order, with the null source last.
Weights = Mapping[str | None, float] | Sequence[float]
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, with all its columns, repeated according to ``plan_mix``."""
    return repeat_rows(docs, plan_mix(docs, weights, share, max_copies, seed))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute how many copies of each document to sample.

    Returns one row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``row_key``.

    Sizes are in words. A budget of ``share`` times the total word count is split across sources by weight. Each target
    is capped at ``max_copies`` times its source's size, and the excess is redistributed to the other sources by weight.
    A source's sampled word count differs from its target by at most half the size of its longest document.

    Null is treated as a regular source, and sources missing from a weight mapping get zero weight. Documents without
    words are never sampled. Duplicate rows count as separate documents. The plan is deterministic for the same rows and
    seed. Each node of the reduction tree processes about ``fan_in`` documents, regardless of source size. Empty input
    produces an empty plan, and extra columns, whatever their names, affect only the row key.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_sizes = checkpointed(
        docs.select(
            "doc_id", "source", word_count.alias("size"), row_key(docs).alias("row_key")
        )
    )
    targets = _compute_source_targets(
        doc_sizes, weights, share, max_copies
    ).withColumnRenamed("source", "listed_source")
    plan = with_salted_hash(
        doc_sizes,
        "row_key",
        "scatter",
        seed,
        find_hot_keys(doc_sizes, "row_key", fan_in),
    )
    plan = plan.join(
        broadcast_if_few_rows(targets),
        F.col("source").eqNullSafe(F.col("listed_source")),
    )

    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    leaf_id = F.pmod("scatter", F.ceil(F.col("documents") / fan_in))
    output_cols = ["doc_id", "source", "size", "source_size", "target"]
    plan = plan.select(
        *output_cols,
        "row_key",
        "source_no",
        "scatter",
        leaf_id.alias("branch"),
        expected_copies.alias("copies")
    )
    rounded = _round_copies_hierarchically(
        plan, fan_in, widest=targets.agg(F.max("documents")).first()[0] or 0
    )
    release_checkpoints(doc_sizes)
    return rounded.select(
        *output_cols, F.round("copies").cast("long").alias("copies"), "row_key"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the excess from the capped ones.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = checkpointed(
        with_running_total(sources, [F.asc_nulls_last("source")], F.lit(1), "source_no")
    )
    weight = _source_weight(weights)
    cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = next_words_per_weight


def _source_weight(weights: Weights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        )
        return F.coalesce(*weight_exprs, F.lit(0.0))
    return F.lit(values)[F.col("source_no") % len(values)]


def _round_copies_hierarchically(df: DataFrame, fan_in: int, widest: int) -> DataFrame:
    """Round copy counts with a tree reduction.

    Each node rounds all but one of its documents and passes that one to its parent. Only the document remaining at
    each root keeps a fractional count.
    """
    rounded_dfs = []
    for height in count(1):
        node_id = F.xxhash64("source_no", "branch")
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64("scatter", F.lit(height)), 11) / 2**53
        )
        df = df.withColumns({"node": node_id, "draw": uniform_draw})
        # Process long documents first so the fractional remainder tends to end up on a short one.
        df = checkpointed(
            map_groups(
                df, "node", [F.desc("size"), "scatter"], _round_node_copies, df.schema
            )
        )
        if fan_in**height >= widest:
            return reduce(DataFrame.unionByName, rounded_dfs, df)
        is_integer = F.col("copies") == F.floor("copies")
        rounded_dfs.append(df.where(is_integer))
        df = df.where(~is_integer).withColumn(
            "branch", F.floor(F.col("branch") / fan_in)
        )


def _round_node_copies(nodes: pa.Table) -> pa.Table:
    copies, sizes, draws = (
        nodes[name].to_numpy().tolist() for name in ("copies", "size", "draw")
    )
    for start, end in pairwise(runs(nodes["node"].to_numpy()).tolist()):
        copies[start:end] = pivotal_round(
            copies[start:end], sizes[start:end], draws[start:end]
        )
    return nodes.set_column(
        nodes.schema.get_field_index("copies"), nodes.field("copies"), pa.array(copies)
    )


def pivotal_round(
    copies: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one of ``copies`` up or down, given a uniform random draw for each.

    Preserves both the size-weighted sum of the copy counts and the expected value of each count.
    """
    fractions = [copy_count % 1 for copy_count in copies]
    pivot = None
    for i, fraction in enumerate(fractions):
        if not fraction:
            continue
        if pivot is None or not fractions[pivot] % 1:
            pivot = i
            continue
        pivot_mass = fractions[pivot] * sizes[pivot]
        pair_mass = pivot_mass + fraction * sizes[i]
        min_mass = max(0.0, pair_mass - sizes[i])
        max_mass = min(pair_mass, sizes[pivot])
        recipient, donor = (
            (pivot, i)
            if draws[i] * (max_mass - min_mass) < pivot_mass - min_mass
            else (i, pivot)
        )
        fractions[recipient] = min(1.0, pair_mass / sizes[recipient])
        fractions[donor] = min(
            1.0, max(0.0, pair_mass - sizes[recipient]) / sizes[donor]
        )
        pivot = donor if fractions[recipient] == 1 else recipient
    return [
        copy_count // 1 + fraction for copy_count, fraction in zip(copies, fractions)
    ]
