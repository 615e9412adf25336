"""Streaming jobs that incrementally update history, totals and alert tables from incoming volumes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.columns import (
    CALENDAR_COLUMNS,
    EQUIPMENT_HOUR_KEYS,
    ITEM_KEYS,
    ITEM_DAY_KEYS,
    SLOT,
    WAREHOUSE_DAY_KEYS,
)
from pickcast.dates import as_date
from pickcast.functions.scalars import is_late
from pickcast.operators.boxplot import FENCE_COLUMNS, is_outside_fences
from pickcast.operators.filters import filter_operating_hours, with_constant_columns
from pickcast.operators.totals import hourly_totals, item_day_counts, slot_lines
from pickcast.operators.workdays import count_workdays, filter_to_workdays
from pickcast.plans.history import Inputs
from pickcast.plans.outliers import hourly_box_stats
from pickcast.plans.outputs import Outputs
from pickcast.plans.presets import RUN_DATE
from pickcast.sources.inputs import read_table
from pickcast.sources.schemas import DATE, DOUBLE, LONG, TEXT
from pickcast.sources.tables import Batch
from pickcast.streaming.runner import AVAILABLE_NOW, Pace
from pickcast.workspace import cached


def stream_daily_history(
    spark: SparkSession,
    folder: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming daily volumes for ordinary days to the training history, with their calendar features."""
    inputs = Inputs(spark, folder)
    path = Outputs(spark, output_dir).path("live_daily_history")
    daily_df = inputs.with_features(
        inputs.ordinary_days(pace.read(spark, folder, "daily_lines"))
    )
    history_df = daily_df.select(*WAREHOUSE_DAY_KEYS, *CALENDAR_COLUMNS, "line_count")
    pace.run(history_df.writeStream.format("parquet").option("path", path), path)
    return spark.read.schema(history_df.schema).parquet(path)


def stream_hourly_totals(
    spark: SparkSession,
    folder: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running total and a count of late-arriving rows for each operating slot."""
    outputs = Outputs(spark, output_dir)
    totals_table = outputs.keyed(
        "live_hourly_totals", SLOT, line_count=LONG, row_count=LONG, late_rows=LONG
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        count_exprs = F.count("*").alias("row_count"), F.count_if(is_late()).alias(
            "late_rows"
        )
        totals_table.add(hourly_totals(batch_df, *count_exprs), batch)

    lines_df = filter_operating_hours(
        slot_lines(pace.read(spark, folder, "hourly_lines"), "loaded_at")
    )
    return pace.feed(lines_df, totals_table, process_batch)


def stream_outlier_alerts(
    spark: SparkSession,
    folder: str,
    *,
    run_date: date | str = RUN_DATE,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain alerts for slots on or after the run date whose total is outside the box plot fences of earlier days.

    A partially loaded slot often looks like a low outlier. Its alert is retracted once the total is within the fences.
    Late rows can also shift the fences, so each startup recomputes them and re-evaluates all stored slots.
    """
    outputs = Outputs(spark, output_dir)
    box_stats_df = hourly_box_stats(spark, folder, run_date=run_date)
    fences_df = outputs.table("alert_fences").replace(
        box_stats_df.select(*EQUIPMENT_HOUR_KEYS, *FENCE_COLUMNS)
    )
    totals_table = outputs.keyed("alert_totals", SLOT, line_count=LONG)
    alerts_table = outputs.keyed(
        "outlier_alerts",
        SLOT,
        line_count=LONG,
        **dict.fromkeys(FENCE_COLUMNS, DOUBLE),
        direction=TEXT,
    )
    direction = F.when(F.col("line_count") < F.col("lower_fence"), "low").otherwise(
        "high"
    )

    def detect_outliers(slots_df: DataFrame) -> DataFrame:
        return (
            slots_df.join(fences_df, list(EQUIPMENT_HOUR_KEYS))
            .where(is_outside_fences())
            .withColumn("direction", direction)
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(hourly_totals(batch_df)) as increments_df:
            totals_table.add(increments_df, batch)
            alerts_table.put(
                detect_outliers(totals_table.read_keys_of(increments_df)),
                batch,
                withdrawn=alerts_table.read_keys_of(increments_df),
            )

    if totals_table.current().parts:
        alerts_table.put(
            detect_outliers(totals_table.read()), withdrawn=alerts_table.read()
        )
    lines_df = filter_operating_hours(
        slot_lines(pace.read(spark, folder, "hourly_lines"))
    )
    monitored_df = lines_df.where(F.col("work_date") >= as_date(run_date))
    return pace.feed(
        filter_to_workdays(monitored_df, read_table(spark, folder, "work_calendar")),
        alerts_table,
        process_batch,
        totals_table,
    )


def stream_item_demand(
    spark: SparkSession,
    folder: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each item's line count, demand days and demand rate over the workdays from its first to its latest order.

    A state table records the item days seen so far, so a date that spans several micro-batches is counted once.
    """
    calendar_df = read_table(spark, folder, "work_calendar")
    outputs = Outputs(spark, output_dir)
    item_days_table = outputs.keyed("live_item_days", ITEM_DAY_KEYS, line_count=LONG)
    demand_table = outputs.keyed(
        "live_item_demand",
        ITEM_KEYS,
        line_count=LONG,
        demand_days=LONG,
        first_date=DATE,
        last_date=DATE,
        demand_rate=DOUBLE,
    )

    def merge_demand(existing_df: DataFrame, item_days_df: DataFrame) -> DataFrame:
        known_days_df = with_constant_columns(
            item_days_table.read_keys_of(item_days_df).select(*ITEM_DAY_KEYS),
            is_known=True,
        )
        increments_df = item_days_df.join(
            known_days_df, list(ITEM_DAY_KEYS), "left"
        ).select(
            *ITEM_KEYS,
            "line_count",
            F.isnull("is_known").cast(LONG).alias("demand_days"),
            *(F.col("work_date").alias(name) for name in ("first_date", "last_date")),
        )
        grouped = increments_df.unionByName(existing_df.drop("demand_rate")).groupBy(
            *ITEM_KEYS
        )
        totals_df = grouped.agg(
            F.sum("line_count").alias("line_count"),
            F.sum("demand_days").alias("demand_days"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        return count_workdays(totals_df, calendar_df).withColumn(
            "demand_rate", F.col("demand_days") / F.col("workdays")
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Commit demand first. Otherwise, a replay after a failure between the commits would treat every day as seen.
        with cached(item_day_counts(batch_df)) as item_days_df:
            demand_table.merge(item_days_df, merge_demand, batch)
            item_days_table.add(item_days_df, batch)

    lines_df = filter_to_workdays(
        pace.read(spark, folder, "item_lines").select(*ITEM_DAY_KEYS), calendar_df
    )
    return pace.feed(lines_df, demand_table, process_batch, item_days_table)
