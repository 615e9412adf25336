"""Drop the days and slots that planners have listed as abnormal.

Each exclusion is an anti-join, so duplicate entries have no extra effect and entries with a null key match nothing.
Per-warehouse lists grow with the warehouse network; Spark broadcasts a list while its measured size allows and shuffles
it otherwise. The lists are deduplicated before that shuffle, so that a heavily repeated entry does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickcast.columns import SLOT, WAREHOUSE_DAY_KEYS
from pickcast.operators.filters import select_complete_rows, with_constant_columns
from pickcast.workspace import broadcast_if_small, is_broadcastable


def normalize_day_exclusions(exclusions_df: DataFrame) -> DataFrame:
    """Deduplicate a per-warehouse exclusion list and rename its columns to match the history schema."""
    return exclusions_df.select(
        "warehouse_id", F.col("excluded_date").alias("work_date")
    ).distinct()


def normalize_slot_exclusions(exclusions_df: DataFrame) -> DataFrame:
    """Align a slot exclusion list with the history's column names and casing, dropping null keys and duplicates."""
    renamed_df = exclusions_df.withColumnsRenamed(
        {"excluded_date": "work_date", "excluded_hour": "work_hour"}
    )
    return (
        select_complete_rows(renamed_df, SLOT)
        .withColumn("equipment", F.upper("equipment"))
        .distinct()
    )


def as_slot_exclusions(slots_df: DataFrame) -> DataFrame:
    """Rename the history's slot columns to match the exclusion list schema."""
    return slots_df.withColumnsRenamed(
        {"work_date": "excluded_date", "work_hour": "excluded_hour"}
    )


def exclude_days(df: DataFrame, exclusions_df: DataFrame) -> DataFrame:
    """Drop the excluded dates from every series."""
    dates_df = exclusions_df.select(F.col("excluded_date").alias("work_date"))
    return df.join(broadcast_if_small(dates_df), "work_date", "left_anti")


def exclude_series_days(df: DataFrame, exclusions_df: DataFrame) -> DataFrame:
    """Drop the rows that match an excluded warehouse and date pair."""
    return df.join(
        normalize_day_exclusions(exclusions_df), list(WAREHOUSE_DAY_KEYS), "left_anti"
    )


def exclude_slots(slots_df: DataFrame, exclusions_df: DataFrame) -> DataFrame:
    """Drop the excluded slots. Apply this to slot totals, so that the join reuses their shuffle and has no hot keys.

    Spark estimates a list's size from its compressed files, so it could broadcast millions of entries. It also pushes
    an anti-join down to the raw lines regardless of hints. A large list therefore uses a left join and a null filter.
    """
    keys_df = normalize_slot_exclusions(exclusions_df)
    if is_broadcastable(keys_df):
        return slots_df.join(keys_df, list(SLOT), "left_anti")
    flagged_df = slots_df.join(
        with_constant_columns(keys_df, is_listed=True).hint("merge"), list(SLOT), "left"
    )
    return flagged_df.where(F.col("is_listed").isNull()).drop("is_listed")
