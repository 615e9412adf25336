"""Tests that the CLI validates inputs before writing and reports run status to a scheduler via its exit code."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from pickcast.cli import main, parse_arguments
from pickcast.dates import DateRange
from pickcast.plans.outputs import Outputs
from pickcast.plans.schedule import RunConfig, scheduled_run
from pickcast.plans.training_sets import daily_training_set
from pickcast.sources.inputs import Subset
from tests.planted_tables import make_synthetic_tables
from tests.support import create_arrow_table, query_rows, collect_sorted, write_inputs


def test_default_jobs_publish_every_series(spark, odd, tmp_path, capsys):
    assert (
        main(["--input", odd, "--output", str(tmp_path), "--run-date", "2019-01-18"])
        == 0
    )
    [(warehouse_count,)] = query_rows(
        odd, "SELECT count(DISTINCT warehouse_id) FROM daily_history"
    )
    [(series_count,)] = query_rows(
        odd, "SELECT count(DISTINCT (warehouse_id, equipment)) FROM hourly_history"
    )
    common_fields = {
        "first_date": "2019-01-18",
        "last_date": "2019-01-25",
        "bad_forecasts": 0,
    }
    assert [json.loads(line) for line in capsys.readouterr().out.splitlines()] == [
        {
            "job_name": "daily",
            "series_count": warehouse_count,
            "row_count": warehouse_count * 5,
            **common_fields,
        },
        {
            "job_name": "hourly",
            "series_count": series_count,
            "row_count": series_count * 5 * 11,
            **common_fields,
        },
    ]
    assert list(tmp_path.glob("daily_holdout/run_date=2019-01-18/warehouse_id=*/*.csv"))


def test_non_default_jobs_derive_dates_from_run_date(spark, odd):
    jobs = ["refit", "equipment", "outliers", "tiers", "bands"]
    summaries = scheduled_run(spark, odd, run_date="2019-10-08", jobs=jobs).collect()
    assert all(
        summary.row_count > 0 and summary.bad_forecasts == 0 for summary in summaries
    )
    assert (summaries[-1].first_date, summaries[-1].last_date) == (
        date(2019, 10, 8),
        date(2019, 10, 31),
    )


def test_run_date_defaults_to_today_and_database_options_load_from_file(tmp_path):
    (tmp_path / "options.json").write_text('{"url": "jdbc:derby:memory:unused"}')
    args = parse_arguments(
        ["--input-database", str(tmp_path / "options.json"), "--output", "out"]
    )
    assert (args.run_date, args.source.options) == (
        date.today(),
        {"url": "jdbc:derby:memory:unused"},
    )


def test_item_subset_writes_separate_output_with_one_month_of_history(
    spark, odd, tmp_path
):
    source = Subset(odd, items=[7])
    jobs = ["item_volumes"]
    [summary] = scheduled_run(
        spark, source, run_date="2016-11-15", jobs=jobs, output_dir=tmp_path
    ).collect()
    october_filter = "item_id = 7 AND work_date BETWEEN '2016-10-01' AND '2016-10-31'"
    [(series_count,)] = query_rows(
        odd,
        f"SELECT count(DISTINCT warehouse_id) FROM item_lines WHERE {october_filter}",
    )
    assert series_count > 0 and summary == (
        "item_volumes",
        series_count,
        series_count,
        date(2016, 11, 1),
        date(2016, 11, 1),
        0,
    )
    assert [path.name for path in tmp_path.iterdir()] == [
        "chosen_item_volume_forecasts"
    ]


def test_warns_when_falling_back_to_preset_run_date(spark, odd):
    with pytest.warns(UserWarning, match="no run date was given.*2019-01-18"):
        daily_training_set(spark, odd)


def test_uses_full_history_when_no_range_is_given(spark, odd):
    config = RunConfig(
        spark, Subset(odd, items=[404]), date(2031, 2, 10), None, None, ["BIN"], ()
    )
    assert config.for_tiers()["history"] == DateRange("2016-10-24", "2031-02-09")
    assert config.for_items()["history"] == DateRange("2016-10-28", "2031-02-09")
    assert config.for_item_volumes()["history"] == DateRange("2016-10-01", "2031-01-31")


def test_cli_applies_date_ranges_series_filters_and_grid(spark, odd, tmp_path):
    grid = '{"learning_rate": [0.1], "max_depth": [2], "column_fraction": [1], "max_rounds": [3, 9], "min_gain": [0]}'
    range_args = [
        "--history",
        "2019-05-01..2019-06-30",
        "--horizon",
        "2019-08-01..2019-08-02",
    ]
    job_args = [
        "--warehouses",
        "2",
        "--tiers",
        "flow",
        "b%",
        "--grid",
        grid,
        *range_args,
    ]
    assert (
        main(
            [
                "--input",
                odd,
                "--output",
                str(tmp_path),
                "--jobs",
                "tuned_tiers",
                *job_args,
            ]
        )
        == 0
    )
    outputs = Outputs(spark, tmp_path)
    member_counts_df = (
        outputs.tier_members.read().groupBy("warehouse_id", "tier").count()
    )
    assert collect_sorted(member_counts_df) == [(2, "B%", 12 * 2), (2, "FLOW", 12 * 2)]
    scores_df = outputs.table("tier_tuning_scores").read()
    assert collect_sorted(
        scores_df.selectExpr("max_rounds", "history_rows <= 8").distinct()
    ) == [(3, True), (9, True)]


@pytest.mark.parametrize(
    "wrong",
    [
        ["--jobs", "weekly"],
        ["--run-date", "2019-06-31"],
        ["--mirror", "no-such-file"],
        ["--history", "2019-02-01..2019-01-01"],
        ["--horizon", "2019-09-01..2019-09-31"],
        ["--grid", '{"learning_rate": [0], "max_depth": [2], "column_fraction": [1]}'],
    ],
)
def test_invalid_arguments_exit_with_usage_error(wrong):
    with pytest.raises(SystemExit, match="2"):
        main(["--input", "in", "--output", "out", *wrong])


def test_scheduled_run_rejects_unknown_jobs(spark, odd):
    with pytest.raises(ValueError, match="weekly"):
        scheduled_run(spark, odd, jobs=["daily", "weekly"])


def test_missing_column_for_last_job_fails_before_writing_output(
    spark, tmp_path, caplog
):
    input_dir = write_inputs(tmp_path / "input", **make_synthetic_tables())
    pq.write_table(
        create_arrow_table("hourly_lines", []).drop_columns("work_hour"),
        f"{input_dir}/hourly_lines.parquet",
    )
    assert (
        main(
            [
                "--input",
                input_dir,
                "--output",
                str(tmp_path / "output"),
                "--run-date",
                "2019-01-18",
            ]
        )
        == 1
    )
    assert "column work_hour is missing" in caplog.text
    assert not (tmp_path / "output").exists()
