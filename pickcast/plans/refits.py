"""Update a run's daily forecasts for late-arriving data, refitting only the affected warehouses."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.columns import WAREHOUSE_KEYS, WAREHOUSE_DAY_KEYS
from pickcast.dates import as_date, horizon_bounds
from pickcast.models.per_series import fit_per_series
from pickcast.models.settings import BoostingSettings
from pickcast.operators.filters import filter_history, with_constant_columns
from pickcast.operators.sampling import stratified_split
from pickcast.operators.workdays import get_horizon_days
from pickcast.plans.history import Inputs
from pickcast.plans.outputs import DAILY_REPORTS, Outputs
from pickcast.plans.presets import DAILY_MODEL, NIGHTLY_RUN, RUN_DATE
from pickcast.sources.csv_files import write_holdout_csv
from pickcast.sources.inputs import Source, is_in_subset
from pickcast.sources.schemas import DOUBLE, INT, LONG, TIME
from pickcast.sources.tables import KeyedTable
from pickcast.workspace import checkpointed, release_checkpoints


def refit_warehouses(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    run_date: date | str,
    *,
    loaded_before: datetime | None = None,
    boosting: BoostingSettings = DAILY_MODEL,
) -> int:
    """Refit warehouses whose history has changed, publish their forecasts, and return the number refitted.

    Each forecast stores a digest of its input dates, counts and model settings, so the table is the only state.
    Corrected and newly excluded days also count as changes. A warehouse with no history left has its forecasts deleted.
    ``late_rows`` is the net number of history rows added since the run date's first run.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    keys = list(WAREHOUSE_KEYS)
    table = _get_forecast_table(outputs, run_date)
    lines = inputs.table("daily_lines")
    if loaded_before:
        lines = lines.where(
            F.col("loaded_at") < F.lit(loaded_before.isoformat()).cast(TIME)
        )
    history = filter_history(inputs.ordinary_days(lines), run_date)
    run_no = table.current().version + 1
    published = table.read().where(is_in_subset(source, history))

    digest = F.bit_xor(
        F.xxhash64("work_date", "line_count", F.xxhash64(F.lit(repr(boosting))))
    ).alias("digest")
    current_state = history.groupBy(keys).agg(
        F.count("*").alias("history_rows"), digest
    )
    initial_row_count = F.max(F.col("history_rows") - F.col("late_rows")).alias(
        "first_rows"
    )
    published_state = published.groupBy(keys).agg(
        initial_row_count, F.max("digest").alias("published_digest")
    )
    changed = checkpointed(
        current_state.join(published_state, keys, "full").where(
            ~F.col("digest").eqNullSafe(F.col("published_digest"))
        )
    )
    if run_no > 1 and changed.isEmpty():
        release_checkpoints(changed)
        return 0

    split = stratified_split(
        history.join(changed, keys, "left_semi"),
        WAREHOUSE_KEYS,
        WAREHOUSE_DAY_KEYS,
        boosting.seed,
    )
    horizon_days = get_horizon_days(inputs.calendar, horizon_bounds(run_date))
    fits = fit_per_series(
        split,
        keys,
        boosting,
        calendar=inputs.calendar,
        horizon=horizon_days,
        keep=["holdout"],
    )
    fits = fits.checkpointed()
    write_holdout_csv(
        fits.holdout_report(), outputs.path(DAILY_REPORTS), WAREHOUSE_KEYS, run_date
    )
    late_rows = (
        F.col("history_rows") - F.zeroifnull("first_rows") if run_no > 1 else F.lit(0)
    )
    forecasts = (
        fits.forecasts()
        .join(changed.drop("history_rows"), keys)
        .withColumn("late_rows", late_rows)
    )
    table.put(
        with_constant_columns(forecasts, run_no=run_no),
        withdrawn=published.join(changed, keys, "left_semi"),
    )
    release_checkpoints(changed, fits.models)
    return fits.series.count


def refit_changed_warehouses(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date | str = RUN_DATE,
    first_run_at: time = NIGHTLY_RUN,
    boosting: BoostingSettings = DAILY_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the nightly fit if it is missing for the run date, refit warehouses changed since, and return the table.

    The forecasts match those of a single run on all the data. ``run_no`` identifies the run that last wrote each row.
    """
    outputs = Outputs(spark, output_dir)
    table = _get_forecast_table(outputs, run_date)
    if table.current().version == 0:
        nightly_cutoff = datetime.combine(as_date(run_date), first_run_at)
        refit_warehouses(
            spark,
            source,
            outputs.folder,
            run_date,
            loaded_before=nightly_cutoff,
            boosting=boosting,
        )
    refit_warehouses(spark, source, outputs.folder, run_date, boosting=boosting)
    return table.read().drop("digest")


def _get_forecast_table(outputs: Outputs, run_date: date | str) -> KeyedTable:
    value_types = {
        "history_rows": LONG,
        "late_rows": LONG,
        "run_no": INT,
        "forecast": DOUBLE,
        "digest": LONG,
    }
    return outputs.keyed(
        f"refitted_forecasts/{as_date(run_date)}", WAREHOUSE_DAY_KEYS, **value_types
    )
