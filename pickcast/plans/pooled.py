"""Forecast all series with one pooled model, so that short series benefit from longer ones.

Each series is represented by a few quantized features computed from its training rows, never by its ID, so model size
does not grow with the warehouse network.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.columns import (
    CALENDAR_FEATURES,
    EQUIPMENT_KEYS,
    HOURLY_FEATURES,
    ITEM_KEYS,
    ITEM_DAY_KEYS,
    SLOT,
)
from pickcast.dates import DateRange
from pickcast.models.pooled import PooledBoostingSettings, fit_classifier, fit_regressor
from pickcast.models.profiles import Profile, quantize
from pickcast.operators.sampling import pooled_split
from pickcast.operators.workdays import get_horizon_days
from pickcast.plans.history import Inputs
from pickcast.plans.outputs import Outputs
from pickcast.plans.presets import (
    ITEM_HISTORY,
    ITEM_HORIZON,
    POOLED_HOURLY_MODEL,
    POOLED_ITEM_MODEL,
    RUN_DATE,
)
from pickcast.sources.inputs import Source
from pickcast.workspace import (
    broadcast_if_small,
    checkpointed,
    release_checkpoints,
    repartition_by_keys,
)

_HOUR_OF_WEEK = ["weekday", "work_hour"]
_MONTH_START_DAYS = 5
_RECENT_WINDOW = timedelta(days=60)


def pooled_regressor(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | str = RUN_DATE,
    boosting: PooledBoostingSettings = POOLED_HOURLY_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the coming week's operating hours for all series with one model, and publish its error metrics.

    Volume is scaled by each series' level so that the largest warehouses do not dominate the fit.
    Hours and weekdays with too little history in a series fall back to the network-wide seasonality.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    level = F.col("level")
    derived = {
        "level": F.greatest(F.abs("mean"), F.lit(1.0)),
        "weekday": F.dayofweek("work_date"),
    }
    profile = Profile(
        EQUIPMENT_KEYS,
        "line_count",
        {"hour_mean": F.col("work_hour"), "weekday_mean": derived["weekday"]},
    )
    split = pooled_split(
        repartition_by_keys(inputs.hourly_history(run_date), EQUIPMENT_KEYS),
        EQUIPMENT_KEYS,
        SLOT,
        boosting.seed,
    )
    slots = checkpointed(
        profile.of_history(split.select(*SLOT, "line_count", "is_train"))
    ).withColumns(derived)
    if slots.isEmpty():
        return slots.select(*SLOT, level.alias("forecast"))

    network_factor = F.avg(
        F.when(F.col("is_train"), F.col("line_count") / level)
    ).alias("network_factor")
    seasonality = outputs.table("network_hourly_shape").replace(
        slots.groupBy(_HOUR_OF_WEEK).agg(network_factor)
    )
    series_factor = F.col("hour_mean") / level * F.col("weekday_mean") / level
    binned_features = {
        "size_grade": quantize(level, step=2),
        "usual_grade": quantize(
            F.coalesce(series_factor, "network_factor", F.lit(1.0)), step=0.07
        ),
    }
    history, horizon = (
        df.withColumns(derived)
        .join(broadcast_if_small(seasonality), _HOUR_OF_WEEK, "left")
        .withColumns(binned_features)
        for df in (
            inputs.with_features(slots),
            profile.of_horizon(slots, inputs.coming_hours(run_date)),
        )
    )
    model = fit_regressor(
        history,
        [*HOURLY_FEATURES, *binned_features],
        "line_count",
        boosting,
        scale="level",
    )
    outputs.table("pooled_hourly_errors").replace(model.errors())
    release_checkpoints(model.cells)
    return model.score(horizon).select(*SLOT, "forecast")


def pooled_item_classifier(
    spark: SparkSession,
    source: Source,
    *,
    history: DateRange = ITEM_HISTORY,
    horizon: DateRange = ITEM_HORIZON,
    boosting: PooledBoostingSettings = POOLED_ITEM_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict every item's daily demand probability with one classifier, and publish its error metrics."""
    inputs = Inputs(spark, source)
    groupings = {
        "weekday_mean": F.dayofweek("work_date"),
        "month_part_mean": F.dayofmonth("work_date") <= _MONTH_START_DAYS,
        "period_mean": F.col("work_date") > history.end - _RECENT_WINDOW,
    }
    profile = Profile(ITEM_KEYS, "demanded", groupings)
    split = pooled_split(
        inputs.item_history(history),
        [*ITEM_KEYS, "demanded"],
        ITEM_DAY_KEYS,
        boosting.seed,
    )
    item_days = checkpointed(
        profile.of_history(split.select(*ITEM_DAY_KEYS, "demanded", "is_train"))
    )
    if item_days.isEmpty():
        return item_days.select(*ITEM_DAY_KEYS, F.col("mean").alias("probability"))

    binned_features = {
        f"{name}_grade": quantize(F.coalesce(name, "mean"), step=0.08)
        for name in ("mean", *groupings)
    }
    labelled = inputs.with_features(item_days).withColumns(binned_features)
    model = fit_classifier(
        labelled, [*CALENDAR_FEATURES, *binned_features], "demanded", boosting
    )
    Outputs(spark, output_dir).table("pooled_item_errors").replace(model.errors())
    release_checkpoints(model.cells)
    horizon_days = profile.of_horizon(
        item_days, get_horizon_days(inputs.calendar, horizon)
    )
    return model.score(horizon_days.withColumns(binned_features)).select(
        *ITEM_DAY_KEYS, F.col("forecast").alias("probability")
    )
