"""Box-plot statistics and outliers (Tukey 1977).

The exact operators sort each group in a window, so they expect one row per group and workday. For groups that pool
many series, ``approx_box_stats`` uses a mergeable quantile sketch instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FENCE_COLUMNS = ("lower_fence", "upper_fence")
QUARTILES = (0.25, 0.5, 0.75)
_SKETCH_ACCURACY = 1000


def box_stats(df: DataFrame, keys: Sequence[str], coef: float = 1.5) -> DataFrame:
    """Compute the hinges, median, fences, whiskers and outlier count of ``line_count`` per group."""
    inlier = F.when(~is_outside_fences(), F.col("line_count"))
    stat_cols = ("lower_hinge", "median_lines", "upper_hinge", *FENCE_COLUMNS)
    grouped = with_fences(df, keys, coef).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("day_count"),
        *(F.first(name).alias(name) for name in stat_cols),
        F.min(inlier).alias("lower_whisker"),
        F.max(inlier).alias("upper_whisker"),
        F.count_if(is_outside_fences()).alias("outlier_count"),
    )


def box_outliers(df: DataFrame, keys: Sequence[str], coef: float = 1.5) -> DataFrame:
    """Return the rows strictly outside their group's fences, with the fence columns added."""
    return (
        with_fences(df, keys, coef)
        .where(is_outside_fences())
        .select(*df.columns, *FENCE_COLUMNS)
    )


def with_fences(df: DataFrame, keys: Sequence[str], coef: float = 1.5) -> DataFrame:
    """Add the group's hinges, median and fences to each row, dropping rows with a null ``line_count``.

    Hinges are the medians of the two halves of the sorted values. For an odd count, both halves include the middle
    value. For an even count, hinges differ from interpolated quartiles.
    """
    rank_window = Window.partitionBy(*keys).orderBy("line_count")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = df.where(F.col("line_count").isNotNull()).withColumns(
        {
            "value_rank": F.row_number().over(rank_window),
            "value_count": F.count("*").over(group_window),
        }
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.avg(
            F.when(F.abs(F.col("value_rank") - rank) < 1, F.col("line_count"))
        ).over(group_window)

    median_rank = (F.col("value_count") + 1) / 2
    hinge_rank = (F.floor(median_rank) + 1) / 2
    ranks = {
        "lower_hinge": hinge_rank,
        "median_lines": median_rank,
        "upper_hinge": 2 * median_rank - hinge_rank,
    }
    stats = {name: get_value_at_rank(rank) for name, rank in ranks.items()}
    fences = _fences(F.col("lower_hinge"), F.col("upper_hinge"), coef)
    return (
        ranked_df.withColumns(stats)
        .withColumns(fences)
        .drop("value_rank", "value_count")
    )


def is_outside_fences() -> Column:
    """Return whether ``line_count`` is an outlier. A value exactly on a fence is not an outlier."""
    return ~F.col("line_count").between(F.col("lower_fence"), F.col("upper_fence"))


def approx_quartiles(value_col: str = "line_count") -> Column:
    """Return an aggregate of the three approximate quartiles: observed values with a rank error of at most 0.1%."""
    return F.percentile_approx(value_col, list(QUARTILES), _SKETCH_ACCURACY)


def approx_box_stats(
    df: DataFrame, keys: Sequence[str], coef: float = 1.5
) -> DataFrame:
    """Compute approximate quartiles and their fences for groups of any size."""
    stats_df = df.groupBy(*keys).agg(
        F.count("line_count").alias("slot_count"), approx_quartiles().alias("cuts")
    )
    lower, median, upper = (F.col("cuts")[index] for index in range(len(QUARTILES)))
    quartiles = {
        "lower_quartile": lower,
        "median_lines": median,
        "upper_quartile": upper,
    }
    return stats_df.withColumns(
        quartiles | _fences(lower.cast("double"), upper.cast("double"), coef)
    ).drop("cuts")


def _fences(lower: Column, upper: Column, coef: float) -> dict[str, Column]:
    scaled_iqr = coef * (upper - lower)
    return {"lower_fence": lower - scaled_iqr, "upper_fence": upper + scaled_iqr}
