"""Summary statistics over ensemble members: forecasts for the same day from differently seeded models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickcast.columns import ALL, FORECAST_TIERS, TIER_DAY_KEYS
from pickcast.functions.errors import sigma_band
from pickcast.functions.scalars import is_finite
from pickcast.operators.workdays import filter_to_workdays


def filter_finite_members(members_df: DataFrame) -> DataFrame:
    """Keep the ensemble members with a finite forecast and uppercase their tier."""
    return members_df.where(is_finite(F.col("forecast"))).withColumn(
        "tier", F.upper("tier")
    )


def select_band_members(members_df: DataFrame, workdays_df: DataFrame) -> DataFrame:
    """Keep the finite member forecasts for the forecast tiers and their total on the given workdays."""
    return filter_to_workdays(
        filter_finite_members(members_df).where(
            F.col("tier").isin(ALL, *FORECAST_TIERS)
        ),
        workdays_df,
    )


def ensemble_stats(
    members_df: DataFrame, keys: Sequence[str] = TIER_DAY_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Compute the forecast count, mean, sample standard deviation, min and max per key, plus any extra aggregates.

    The standard deviation is null for a single member. Identical forecasts return their exact value as the mean and 0
    as the standard deviation, with no floating-point error.
    """
    count = F.count("forecast")
    min_forecast = F.min("forecast")
    max_forecast = F.max("forecast")
    return members_df.groupBy(*keys).agg(
        count.alias("member_count"),
        *extra_aggs,
        F.when(min_forecast < max_forecast, F.avg("forecast"))
        .otherwise(min_forecast)
        .alias("mean_forecast"),
        F.when(min_forecast < max_forecast, F.stddev_samp("forecast"))
        .when(count > 1, 0.0)
        .alias("sd_forecast"),
        min_forecast.alias("min_forecast"),
        max_forecast.alias("max_forecast"),
    )


def merge_ensemble_stats(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = TIER_DAY_KEYS
) -> DataFrame:
    """Merge the count, mean and standard deviation of two sets of members (Chan, Golub and LeVeque 1979)."""

    def select_moments(stats_df: DataFrame, alias: str) -> DataFrame:
        m2 = F.col("sd_forecast") ** 2 * (F.col("member_count") - 1)
        return stats_df.select(
            *keys,
            F.struct("member_count", "mean_forecast", m2.alias("squares")).alias(alias),
        )

    old_count = F.zeroifnull("old.member_count")
    new_count = F.zeroifnull("new.member_count")
    count = old_count + new_count
    delta = F.zeroifnull(F.col("new.mean_forecast") - F.col("old.mean_forecast"))
    m2 = (
        F.zeroifnull("old.squares")
        + F.zeroifnull("new.squares")
        + delta * delta * old_count * new_count / count
    )
    joined_df = select_moments(old_df, "old").join(
        select_moments(new_df, "new"), list(keys), "full"
    )
    return joined_df.select(
        *keys,
        count.alias("member_count"),
        (
            F.coalesce("old.mean_forecast", "new.mean_forecast")
            + delta * new_count / count
        ).alias("mean_forecast"),
        F.sqrt(F.try_divide(m2, count - 1)).alias("sd_forecast"),
    )


def with_band(stats_df: DataFrame, k: float = 3) -> DataFrame:
    """Add a band of ``k`` standard deviations around the mean. It measures ensemble spread, not forecast error."""
    return stats_df.withColumns(
        sigma_band(F.col("mean_forecast"), F.col("sd_forecast"), k)
    )
