"""Deterministic train/holdout splits and cross-validation folds.

Randomness comes from hashing the seed with a row's ID columns. Sampling is therefore independent of row order,
partitioning and other series, and is stable across task retries. ``randomSplit`` and ``sampleBy`` guarantee none of
this, nor exact sample sizes.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickcast.operators.boxplot import QUARTILES, approx_quartiles
from pickcast.workspace import repartition_by_keys

TRAIN_FRACTION = 0.75
NUM_FOLDS = 5


def assign_quartile_strata(
    df: DataFrame, keys: Sequence[str], label_col: str = "line_count"
) -> DataFrame:
    """Add ``stratum``: the label's 1-based, right-closed quartile bin within its series, ignoring duplicate edges."""
    edges = [F.col("cuts")[index] for index in range(1 + len(QUARTILES))]
    above_edge = [
        ((edge > prev_edge) & (F.col(label_col) > edge)).cast("int")
        for prev_edge, edge in pairwise(edges)
    ]
    return (
        repartition_by_keys(df, keys)
        .withColumn(
            "cuts",
            F.percentile(label_col, [0.0, *QUARTILES]).over(Window.partitionBy(*keys)),
        )
        .withColumn("stratum", sum(above_edge, F.lit(1)))
        .drop("cuts")
    )


def split_within_strata(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_cols: Sequence[str],
    seed: int | Column,
    train_fraction: float = TRAIN_FRACTION,
    rounding: float | Column = 0.0,
) -> DataFrame:
    """Set ``is_train`` on exactly ``train_rows`` of the ``stratum_rows`` rows in each stratum.

    ``train_rows`` is ``ceil(stratum_rows * train_fraction - rounding)``, with a minimum of one.
    """
    if not 0 < train_fraction <= 1:
        raise ValueError("the training share must lie in (0, 1]")
    rank_window = Window.partitionBy(*strata_cols).orderBy("draw", *id_cols)
    stratum_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.withColumn("draw", _seeded_hash("split", seed, id_cols))
        .withColumns(
            {
                "stratum_rows": F.count("*").over(stratum_window),
                "draw_rank": F.row_number().over(rank_window),
            }
        )
        .withColumn(
            "train_rows",
            F.greatest(
                F.ceil(F.col("stratum_rows") * train_fraction - rounding), F.lit(1)
            ),
        )
        .withColumn("is_train", F.col("draw_rank") <= F.col("train_rows"))
        .drop("draw", "draw_rank")
    )


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    seed: int,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Split each series into training and holdout rows, stratified by volume quartile."""
    return split_within_strata(
        assign_quartile_strata(df, keys),
        [*keys, "stratum"],
        id_cols,
        seed,
        train_fraction,
    )


def pooled_split(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_cols: Sequence[str],
    seed: int,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Set ``is_train`` on about ``train_fraction`` of the rows across all groups, even when the groups are small.

    Each group's training size is stochastically rounded. It keeps at least one training row, so that it is represented.
    """
    split_df = split_within_strata(
        df,
        strata_cols,
        id_cols,
        seed,
        train_fraction,
        rounding=_hash_to_uniform(_seeded_hash("rounding", seed, strata_cols)),
    )
    return split_df.drop("stratum_rows", "train_rows")


def seed_ensemble(
    df: DataFrame, keys: Sequence[str], seeds: Iterable[int]
) -> DataFrame:
    """Create one stratified split of each daily series per seed, identified by ``member_no``."""
    members_df = assign_quartile_strata(df, keys).withColumn(
        "member_no", F.explode(F.lit(sorted(set(seeds))))
    )
    return split_within_strata(
        members_df,
        [*keys, "member_no", "stratum"],
        [*keys, "work_date"],
        F.col("member_no"),
    )


def assign_folds(
    split_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    seed: int | Column,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Assign each series' training rows to folds round-robin; holdout rows get a null ``fold_no``.

    Numbering continues across strata, so the folds are balanced both within each stratum and overall.
    """
    window = Window.partitionBy(*keys, "is_train").orderBy(
        "stratum", _seeded_hash("fold", seed, id_cols), *id_cols
    )
    return split_df.withColumn(
        "fold_no",
        F.when(F.col("is_train"), (F.row_number().over(window) - 1) % num_folds + 1),
    )


def approx_stratified_split(
    df: DataFrame,
    id_cols: Sequence[str],
    seed: int,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Split pooled rows within approximate quartiles. Rows are sampled independently, so no stratum is sorted."""
    above_edge = [
        (F.col("line_count") > F.col("cuts")[index]).cast("int")
        for index in range(len(QUARTILES))
    ]
    return (
        df.withColumn("cuts", df.agg(approx_quartiles()).scalar())
        .withColumn("stratum", sum(above_edge, F.lit(1)))
        .withColumn(
            "is_train",
            _hash_to_uniform(_seeded_hash("split", seed, id_cols)) < train_fraction,
        )
        .drop("cuts")
    )


def _seeded_hash(salt: str, seed: int | Column, id_cols: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(salt), F.lit(seed).cast("bigint"), *id_cols)


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.pmod(hash_value, F.lit(1 << 32)) / (1 << 32)
