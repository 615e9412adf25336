"""Tests that forecast jobs learn a synthetic signal, beat the baselines, and publish the results they return."""

import csv
import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pickcast.columns import CALENDAR_FEATURES, ERROR_COLUMNS, WAREHOUSE_DAY_KEYS
from pickcast.dates import DateRange, horizon_bounds
from pickcast.functions.errors import rmse
from pickcast.models.pooled import PooledBoostingSettings, fit_regressor
from pickcast.plans import archive, daily, items, pooled, refits
from pickcast.plans.item_volumes import item_volume_forecast
from pickcast.plans.outputs import Outputs
from pickcast.plans.presets import TRACED_MODEL, TUNING_GRID
from pickcast.sources.inputs import read_table
from tests import slow_trees
from tests.planted_tables import (
    DAILY_ITEM,
    NEW_WAREHOUSE,
    ONE_OFF_ITEM,
    PEAK_HOUR,
    TUESDAY_ITEM,
    make_synthetic_tables,
)
from tests.support import (
    LOADED_AT,
    query_rows,
    assert_close,
    make_calendar_rows,
    day,
    create_df,
    collect_sorted,
    weekdays,
    write_inputs,
)

FEATURE_LIST = (
    "[" + ", ".join(f"coalesce({name}, 0)" for name in CALENDAR_FEATURES) + "]"
)


def relative_error(
    input_dir: str,
    result,
    actuals_table: str,
    join_keys,
    forecast_col: str = "forecast",
) -> float:
    query = f"SELECT avg(abs({forecast_col} / a.line_count - 1)) FROM result JOIN {actuals_table} a USING ({', '.join(join_keys)})"
    return query_rows(input_dir, query, result=result)[0][0]


def read_report_rows(output_dir, pattern: str) -> list[dict]:
    files = sorted(output_dir.glob(f"{pattern}/*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


@pytest.fixture(scope="module")
def daily_run(spark, planted, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("daily")
    return (
        daily.daily_forecast(spark, planted, output_dir=output_dir).toArrow(),
        output_dir,
    )


def test_daily_forecast_is_accurate_and_handles_single_day_history(planted, daily_run):
    result, _ = daily_run
    assert result.num_rows == 4 * 6
    assert relative_error(planted, result, "daily_lines", WAREHOUSE_DAY_KEYS) < 0.06
    assert {
        forecast
        for warehouse, _, forecast in collect_sorted(result)
        if warehouse == NEW_WAREHOUSE
    } == {500.0}


def test_daily_rerun_is_idempotent(spark, planted, daily_run):
    result, output_dir = daily_run
    reports = read_report_rows(
        output_dir, "daily_holdout/run_date=2019-01-18/warehouse_id=*"
    )
    assert list(reports[0]) == [
        "work_date",
        *CALENDAR_FEATURES,
        "line_count",
        "forecast",
        *ERROR_COLUMNS,
    ]
    dates = [
        row["work_date"]
        for row in read_report_rows(output_dir, "daily_holdout/*/warehouse_id=1")
    ]
    assert dates == sorted(dates)
    daily.daily_forecast(spark, planted, output_dir=output_dir)
    unchanged_rows = [(1, day("2018-06-01"), 1.0), (77, day("2019-01-18"), None)]
    assert collect_sorted(Outputs(spark, output_dir).daily_forecasts.read()) == sorted(
        collect_sorted(result) + unchanged_rows
    )
    assert (
        read_report_rows(output_dir, "daily_holdout/run_date=2019-01-18/warehouse_id=*")
        == reports
    )


def test_forecast_is_independent_of_row_order_other_warehouses_and_future_data(
    spark, daily_run, tmp_path
):
    tables = make_synthetic_tables()
    lines = [
        row
        for row in tables["daily_lines"]
        if row[0] == 2 and row[1] < day("2019-01-18")
    ]
    lines += [
        (2, day("2019-01-18"), 10**9, LOADED_AT),
        (2, day("2019-01-13"), 10**9, LOADED_AT),
        (8, lines[0][1], 1, LOADED_AT),
    ]
    random.Random(1).shuffle(lines)
    result_df = daily.daily_forecast(
        spark, write_inputs(tmp_path, **tables | {"daily_lines": lines})
    )
    assert collect_sorted(result_df.where("warehouse_id = 2")) == [
        row for row in collect_sorted(daily_run[0]) if row[0] == 2
    ]


def test_saved_models_reproduce_forecast_without_history(
    spark, planted, daily_run, tmp_path
):
    scored_df = daily.score_saved_models(spark, planted, output_dir=tmp_path / "models")
    assert collect_sorted(
        scored_df.select("history_rows", "trained_through").distinct()
    ) == [
        (1, day("2019-01-16")),
        (795, day("2019-01-17")),
    ]
    calendar_only_dir = write_inputs(
        tmp_path / "input", work_calendar=make_synthetic_tables()["work_calendar"]
    )
    forecast_df = daily.score_daily_models(
        spark, calendar_only_dir, tmp_path / "models", horizon_bounds("2019-01-18")
    )
    assert collect_sorted(
        forecast_df.select(*WAREHOUSE_DAY_KEYS, "forecast")
    ) == collect_sorted(daily_run[0])


def test_latest_rerun_takes_precedence_and_matches_standalone_run(
    spark, planted, daily_run, tmp_path
):
    result_df = daily.daily_forecast_reruns(spark, planted, output_dir=tmp_path)
    latest_df = result_df.where("run_date = '2019-01-18'").select(
        *WAREHOUSE_DAY_KEYS, "forecast"
    )
    assert collect_sorted(latest_df) == collect_sorted(daily_run[0])
    earlier_df = result_df.where("run_date < '2019-01-18' AND warehouse_id > 2").drop(
        "forecast"
    )
    first = day("2019-01-16")
    second = day("2019-01-17")
    assert collect_sorted(earlier_df) == [
        (3, first, first, 793),
        (3, second, second, 794),
        (NEW_WAREHOUSE, second, second, 1),
    ]
    assert (
        len(list(tmp_path.glob("daily_holdout/run_date=*/warehouse_id=*/*.csv")))
        == 3 * 3
    )


def test_accuracy_is_tracked_across_runs_from_holdout_reports(spark, planted, tmp_path):
    runs_df = archive.rerun_report_accuracy(spark, planted, output_dir=tmp_path)
    latest_df = runs_df.where("run_date = '2019-01-18'").drop(
        "run_date", "previous_mape"
    )
    assert_close(
        collect_sorted(latest_df),
        collect_sorted(daily.daily_holdout_accuracy(spark, planted)),
    )
    mapes, previous_mapes = zip(
        *(row[-2:] for row in collect_sorted(runs_df.where("warehouse_id = 1"))),
        strict=True,
    )
    assert len(mapes) == 3 and previous_mapes == (None, *mapes[:2])


def test_incremental_refit_skips_unchanged_warehouses_and_matches_full_run(
    spark, daily_run, tmp_path
):
    tables = make_synthetic_tables()
    output_dir = tmp_path / "output"
    late_keys = {
        (2, day("2018-12-20")),
        (2, day("2019-01-17")),
        (NEW_WAREHOUSE, day("2019-01-16")),
        (3, day("2019-01-21")),
    }
    lines = [
        (*row[:3], datetime(2019, 1, 18, 3) if row[:2] in late_keys else row[3])
        for row in tables["daily_lines"]
    ]
    input_dir = write_inputs(tmp_path / "input", **tables | {"daily_lines": lines})
    result_df = refits.refit_changed_warehouses(spark, input_dir, output_dir=output_dir)
    assert collect_sorted(
        result_df.select(*WAREHOUSE_DAY_KEYS, "forecast")
    ) == collect_sorted(daily_run[0])
    expected_lineage = [
        (1, 795, 0, 1),
        (2, 795, 2, 2),
        (3, 795, 0, 1),
        (NEW_WAREHOUSE, 1, 1, 2),
    ]
    assert (
        collect_sorted(result_df.drop("work_date", "forecast").distinct())
        == expected_lineage
    )
    assert read_report_rows(output_dir, "daily_holdout/*/*") == read_report_rows(
        daily_run[1], "daily_holdout/*/*"
    )

    files = set(output_dir.rglob("*"))
    assert (
        refits.refit_warehouses(spark, input_dir, output_dir, "2019-01-18") == 0
        and set(output_dir.rglob("*")) == files
    )
    corrected_lines = [
        (*lines[0][:2], 1, LOADED_AT),
        *(row for row in lines[1:] if row[0] != 3),
    ]
    input_dir = write_inputs(
        tmp_path / "corrected", **tables | {"daily_lines": corrected_lines}
    )
    result_df = refits.refit_changed_warehouses(spark, input_dir, output_dir=output_dir)
    assert collect_sorted(result_df.select("warehouse_id", "run_no").distinct()) == [
        (1, 3),
        (2, 2),
        (NEW_WAREHOUSE, 2),
    ]


def test_models_split_on_informative_features_and_not_on_flags(spark, planted):
    usage = collect_sorted(daily.feature_usage(spark, planted))
    shares = {
        feature: share for warehouse, feature, _, share in usage if warehouse == 1
    }
    assert sum(shares.values()) == pytest.approx(1) and set(shares) == set(
        CALENDAR_FEATURES
    )
    assert (
        shares["day_of_week"] + shares["workday_of_month"] > 0.4
        and shares["before_holiday"] == 0
    )
    assert {row[2:] for row in usage if row[0] == NEW_WAREHOUSE} == {(0, None)}


def test_early_stopping_summary_matches_error_curves(spark, planted, tmp_path):
    *with_holdout, without_holdout = collect_sorted(
        daily.early_stopping(spark, planted, output_dir=tmp_path)
    )
    expected_sql = """SELECT warehouse_id, 795, arg_min(round_no, holdout_rmse), max(round_no),
                            arg_min(train_rmse, holdout_rmse), min(holdout_rmse), arg_min(holdout_rmse, round_no)
                     FROM curves WHERE holdout_rmse IS NOT NULL GROUP BY warehouse_id"""
    curves = Outputs(spark, tmp_path).table("daily_error_curves").read().toArrow()
    assert with_holdout == query_rows(planted, expected_sql, curves=curves)
    assert all(
        1 < best_round == rounds_run - 100
        for _, _, best_round, rounds_run, *_ in with_holdout
    )
    assert without_holdout == (NEW_WAREHOUSE, 1, None, None, None, None, None)


def test_boosting_rounds_match_reference_implementation(spark, odd):
    history_sql = f"""SELECT warehouse_id, list({FEATURE_LIST} ORDER BY work_date), list(line_count ORDER BY work_date)
                    FROM daily_history JOIN calendar_days USING (work_date) GROUP BY ALL"""
    expected = [
        (warehouse, round_no, slow_trees.rmse(predictions, labels))
        for warehouse, features, labels in query_rows(odd, history_sql)
        for round_no, predictions in enumerate(
            slow_trees.predictions_by_round(features, labels, TRACED_MODEL), start=1
        )
    ]
    assert_close(collect_sorted(daily.boosting_rounds(spark, odd)), expected)


def test_backtest_beats_baseline(spark, planted):
    result = daily.rolling_backtest(spark, planted).toArrow()
    expected_sql = """SELECT d.warehouse_id, run_date, d.work_date, d.line_count, count(*),
                         avg(h.line_count) FILTER (dayofweek(h.work_date) = dayofweek(d.work_date))
                  FROM (SELECT unnest(['2018-10-01', '2018-11-01', '2018-12-03', '2019-01-07'])::DATE AS run_date)
                  JOIN ordinary_days d ON d.work_date - run_date BETWEEN 0 AND 7
                  JOIN ordinary_days h ON h.warehouse_id = d.warehouse_id AND h.work_date < run_date GROUP BY ALL"""
    assert_close(
        collect_sorted(result.drop_columns("forecast")),
        query_rows(planted, expected_sql),
    )
    beats_baseline_sql = "SELECT sum(abs(forecast - line_count)) < sum(abs(baseline - line_count)) FROM result"
    assert query_rows(planted, beats_baseline_sql, result=result) == [(True,)]


def test_short_series_uses_pooled_hourly_profile_without_future_leakage(
    spark, tmp_path
):
    tables = make_synthetic_tables()
    lines = [
        *tables["hourly_lines"],
        (NEW_WAREHOUSE, "TOTE", day("2019-01-16"), 12, 100, LOADED_AT),
    ]
    past_lines = [row for row in lines if row[2] < day("2019-01-18")][::-1]
    with_future, without_future = (
        collect_sorted(
            pooled.pooled_regressor(
                spark, write_inputs(tmp_path / name, **tables | {"hourly_lines": rows})
            )
        )
        for name, rows in (("all", lines), ("past", past_lines))
    )
    assert_close(with_future, without_future)
    by_hour = {
        hour: forecast
        for warehouse, _, _, hour, forecast in without_future
        if warehouse == NEW_WAREHOUSE
    }
    assert by_hour[PEAK_HOUR] > 2 * max(by_hour[6], by_hour[16])


def test_pooled_model_preserves_peaks_of_series_with_equal_means(spark, tmp_path):
    days = weekdays("2018-11-01", "2019-01-25")
    profiles = {1: (400, 70), 2: (1000, 10)}
    lines = [
        (
            warehouse,
            "TOTE",
            work_date,
            hour,
            peak if hour == PEAK_HOUR else off_peak,
            LOADED_AT,
        )
        for warehouse, (peak, off_peak) in profiles.items()
        for work_date in days
        for hour in range(6, 17)
    ]
    input_dir = write_inputs(
        tmp_path, work_calendar=make_calendar_rows(days), hourly_lines=lines
    )
    result_df = pooled.pooled_regressor(spark, input_dir)
    peaks = collect_sorted(
        result_df.where(F.col("work_hour") == PEAK_HOUR).select(
            "warehouse_id", "forecast"
        )
    )
    assert [forecast for _, forecast in peaks] == pytest.approx(
        [400] * 6 + [1000] * 6, rel=0.1
    )


def test_pooled_short_series_have_holdout_for_early_stopping(spark, tmp_path):
    days = weekdays("2019-01-14", "2019-01-25")
    lines = [
        (warehouse, "TOTE", days[warehouse % 4], hour, hour, LOADED_AT)
        for warehouse in range(200)
        for hour in (6, 9, 16)
    ]
    input_dir = write_inputs(
        tmp_path / "input", work_calendar=make_calendar_rows(days), hourly_lines=lines
    )
    pooled.pooled_regressor(spark, input_dir, output_dir=tmp_path)
    errors_df = Outputs(spark, tmp_path).table("pooled_hourly_errors").read()
    assert dict(collect_sorted(errors_df.select("role", "row_count"))) == pytest.approx(
        {"holdout": 150, "train": 450}, abs=20
    )


def test_item_volume_forecast_tracks_level_and_end_of_life_without_future_leakage(
    spark, tmp_path
):
    days = weekdays("2016-10-01", "2018-01-31")
    end_dates = {
        item: days[-1] if item % 2 else days[60 + 6 * item] for item in range(40)
    }
    demand = [
        (item, work_date)
        for item, end_date in end_dates.items()
        for work_date in days
        if work_date <= end_date
    ]
    lines = [
        (item, work_date, warehouse)
        for item, work_date in demand
        for warehouse in (1, 2, 2)
    ]
    lines += [
        (99, day("2017-12-31"), 1),
        (None, days[50], 1),
        (1, days[50], None),
        *[(0, days[-1], 1)] * 500,
    ]
    input_dir = write_inputs(
        tmp_path / "input", item_lines=[(*line, None, LOADED_AT) for line in lines]
    )
    rows = {
        row[:2]: row[2:]
        for row in collect_sorted(
            item_volume_forecast(spark, input_dir, output_dir=tmp_path)
        )
    }
    assert (
        len(rows)
        == 81
        == len(read_report_rows(tmp_path, "item_volume_forecasts/run_date=2018-01-01"))
    )
    assert rows[1, 2] == (
        2 * len(weekdays("2016-11-01", "2017-12-31")),
        2 * 21,
        pytest.approx(2 * 23, rel=0.15),
    )
    assert rows[0, 1][1:] == (0, pytest.approx(0, abs=1)) and rows[99, 1][:2] == (1, 1)
    assert Outputs(spark, tmp_path).table("item_volume_errors").read().count() == 2
    with pytest.raises(ValueError, match="whole months"):
        item_volume_forecast(
            spark, input_dir, history=DateRange("2017-01-01", "2017-12-30")
        )


def test_pooled_errors_from_aggregated_cells_match_row_level_errors(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, 1, 2, 3]), rng.uniform(1, 9), rng.random() < 0.75)
        for _ in range(200)
    ]
    rows = [(*row, round(row[1] * rng.gauss(10 * (row[0] or 0), 3))) for row in rows]
    split_df = create_df(
        spark, "shift int, level double, is_train boolean, line_count bigint", rows
    )
    model = fit_regressor(
        split_df,
        ["shift"],
        "line_count",
        PooledBoostingSettings(0.3, 2, min_leaf_cells=1),
        scale="level",
    )
    expected_df = model.score(split_df).groupBy("is_train").agg(F.count("*"), rmse())
    assert model.cells.count() == 8
    assert_close(
        collect_sorted(
            model.errors().selectExpr("role = 'train'", "row_count", "rmse")
        ),
        collect_sorted(expected_df),
    )


def test_default_grid_is_ordered_by_learning_rate_depth_and_column_fraction():
    assert [
        tuple(candidate.values()) for candidate in TUNING_GRID[:3] + TUNING_GRID[-1:]
    ] == [
        (1, 0.01, 2, 0.5),
        (2, 0.01, 2, 1.0),
        (3, 0.01, 3, 0.5),
        (18, 0.1, 4, 1.0),
    ]


@pytest.mark.parametrize("job", [items.item_demand, pooled.pooled_item_classifier])
def test_item_demand_learns_order_weekday(spark, planted, tmp_path, job):
    result = job(spark, planted, output_dir=tmp_path).toArrow()
    assert result.num_rows == 3 * 80 and all(
        0 <= probability <= 1 for *_, probability in collect_sorted(result)
    )
    query = "SELECT item_id, dayofweek(work_date) = 2, avg(probability) FROM result GROUP BY ALL"
    mean_prob = {
        (item, is_tuesday): value
        for item, is_tuesday, value in query_rows(planted, query, result=result)
    }
    assert mean_prob[TUESDAY_ITEM, True] - mean_prob[TUESDAY_ITEM, False] > 0.5
    assert mean_prob[DAILY_ITEM, False] > 0.9 and mean_prob[ONE_OFF_ITEM, False] < 0.1
    if job is items.item_demand:
        assert (
            len(read_report_rows(tmp_path, "item_forecasts/run_date=2018-01-01"))
            == result.num_rows
        )
        holdout = read_report_rows(tmp_path, "item_holdout/run_date=2018-01-01")
        assert {(row["demanded"], row["error_rate"] == "") for row in holdout} == {
            ("0", True),
            ("1", False),
        }
    else:
        errors_df = Outputs(spark, tmp_path).table("pooled_item_errors").read()
        assert collect_sorted(errors_df.selectExpr("role", "rmse < 0.3")) == [
            ("holdout", True),
            ("train", True),
        ]
