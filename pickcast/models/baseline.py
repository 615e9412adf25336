"""Weekday-mean baseline forecast, used as a benchmark for trained models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weekday_means(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series with its mean and row count, both ``overall`` and in a ``by_weekday`` map."""

    def build_mean_struct(total_lines: Column, row_count: Column) -> Column:
        return F.struct(
            (total_lines / row_count).alias("forecast"), row_count.alias("history_rows")
        )

    weekday_totals_df = history_df.groupBy(
        *keys, F.dayofweek("work_date").alias("weekday")
    ).agg(
        F.sum(F.col("line_count").cast("double")).alias("lines"),
        F.count("*").alias("rows"),
    )
    entries = F.collect_list(
        F.struct("weekday", build_mean_struct(F.col("lines"), F.col("rows")))
    )
    return weekday_totals_df.groupBy(*keys).agg(
        F.map_from_entries(entries).alias("by_weekday"),
        build_mean_struct(F.sum("lines"), F.sum("rows")).alias("overall"),
    )


def weekday_forecast() -> dict[str, Column]:
    """Build forecast columns for dated ``weekday_means`` rows, using the overall mean for unseen weekdays."""
    weekday_stats = F.col("by_weekday")[F.dayofweek("work_date")]
    stats = F.coalesce(weekday_stats, "overall")
    basis = F.when(weekday_stats.isNull(), "overall").otherwise("weekday")
    return {
        "forecast": stats["forecast"],
        "basis": basis,
        "history_rows": stats["history_rows"],
    }
