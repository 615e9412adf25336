"""Streams give the same tables for any batching and arrival order, and survive a stop at the worst moment."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pickcast.sources.tables import Table
from pickcast.streaming.forecasts import (
    stream_forecast_accuracy,
    stream_forecast_band,
    stream_forecast_upsert,
)
from pickcast.streaming.runner import Pace
from pickcast.streaming.volumes import (
    stream_daily_history,
    stream_hourly_totals,
    stream_item_demand,
    stream_outlier_alerts,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    LOADED_AT,
    create_arrow_table,
    assert_matches_definition,
    make_calendar_rows,
    day,
    collect_sorted,
    weekdays,
)

STREAMED_TABLE = {
    stream_daily_history: "daily_lines",
    stream_hourly_totals: "hourly_lines",
    stream_outlier_alerts: "hourly_lines",
    stream_item_demand: "item_lines",
    stream_forecast_upsert: "forecast_updates",
    stream_forecast_band: "tier_members",
    stream_forecast_accuracy: "daily_lines",
}


class StreamingInputFolder:
    """An input folder in which one table grows file by file."""

    def __init__(self, folder, streamed: str, static: dict[str, list[tuple]]):
        self.folder = str(folder)
        self.streamed = streamed
        self.files = folder / f"{streamed}.parquet"
        self.files.mkdir(parents=True)
        for name, rows in static.items():
            pq.write_table(create_arrow_table(name, rows), folder / f"{name}.parquet")

    def deliver(self, rows: list[tuple]) -> None:
        draft = self.files / "_draft"
        pq.write_table(create_arrow_table(self.streamed, rows), draft)
        draft.rename(self.files / f"{len(list(self.files.iterdir()))}.parquet")


@pytest.mark.parametrize("job", STREAMED_TABLE, ids=lambda job: job.__name__)
def test_shuffled_batches_with_a_crash_between_give_the_defined_result(
    spark, tmp_path, monkeypatch, job
):
    tables = make_edge_case_tables()
    rows = tables.pop(STREAMED_TABLE[job])
    random.Random(5).shuffle(rows)
    arrivals = StreamingInputFolder(tmp_path / "input", STREAMED_TABLE[job], tables)

    def run():
        return job(
            spark,
            arrivals.folder,
            output_dir=tmp_path / "output",
            pace=Pace(files_per_batch=1),
        )

    def commit_and_crash(table, staged, commit=Table.commit):
        """Stop with a batch applied to the table, but not yet recorded in the stream's checkpoint."""
        commit(table, staged)
        if spark.streams.active and not table.path.endswith("rejected_writes"):
            raise ConnectionError("crash made up for the test")

    arrivals.deliver(rows[0::3])
    run()
    arrivals.deliver(rows[1::3])
    arrivals.deliver(rows[2::3])
    os.utime(
        arrivals.files / "2.parquet", (LOADED_AT.timestamp(), LOADED_AT.timestamp())
    )
    if (
        job is stream_daily_history
    ):  # Spark's file sink commits by itself; take back the checkpoint's record instead.
        for record_or_checksum in (
            tmp_path / "output/live_daily_history/_checkpoint/commits"
        ).iterdir():
            record_or_checksum.unlink()
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash made up"
        ):
            patch.setattr(Table, "commit", commit_and_crash)
            run()
    assert_matches_definition(run(), job.__name__, arrivals.folder)
    assert not spark.streams.active


@pytest.mark.parametrize(
    "job", [stream_hourly_totals, stream_item_demand, stream_forecast_upsert]
)
def test_a_micro_batch_writes_no_more_rows_to_a_table_than_it_holds(
    spark, tmp_path, job
):
    tables = make_edge_case_tables()
    rows = tables.pop(STREAMED_TABLE[job])
    arrivals = StreamingInputFolder(tmp_path / "input", STREAMED_TABLE[job], tables)
    output = tmp_path / "output"
    for batch in (rows[:-2], rows[-2:]):
        earlier = set(output.rglob("*.parquet"))
        arrivals.deliver(batch)
        job(spark, arrivals.folder, output_dir=output)
    new_files = [set(table.rglob("*.parquet")) - earlier for table in output.iterdir()]
    written = [
        sum(pq.read_metadata(file).num_rows for file in files) for files in new_files
    ]
    assert 0 < max(written) <= 2


def test_a_long_stream_folds_its_layers_and_deletes_its_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pickcast.sources.tables._MOST_LAYERS", 2)
    arrivals = StreamingInputFolder(tmp_path / "input", "hourly_lines", {})
    pace = Pace(files_per_batch=1, versions_kept=1)
    for line_count in range(6):
        arrivals.deliver([(1, "TOTE", day("2019-01-07"), 9, line_count, LOADED_AT)])
    totals = stream_hourly_totals(
        spark, arrivals.folder, output_dir=tmp_path / "output", pace=pace
    )
    assert collect_sorted(totals.select("line_count", "row_count")) == [(15, 6)]
    assert len(list((tmp_path / "output").rglob("*.parquet"))) == 2


def test_a_stream_with_an_interval_runs_until_it_is_stopped(spark, tmp_path):
    arrivals = StreamingInputFolder(tmp_path / "input", "hourly_lines", {})
    with ThreadPoolExecutor(1) as background:
        totals = background.submit(
            stream_hourly_totals,
            spark,
            arrivals.folder,
            pace=Pace(interval="200 milliseconds"),
        )
        while not (spark.streams.active or totals.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            for line_count in (3, 4):
                arrivals.deliver(
                    [(1, "TOTE", day("2019-01-07"), 9, line_count, LOADED_AT)]
                )
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted(totals.result().select("line_count", "row_count")) == [(7, 2)]


def test_an_alert_is_withdrawn_when_further_rows_arrive(spark, tmp_path):
    past = weekdays("2019-01-07", "2019-01-17")
    today = day("2019-01-18")
    arrivals = StreamingInputFolder(
        tmp_path / "input",
        "hourly_lines",
        {"work_calendar": make_calendar_rows([*past, today])},
    )
    arrivals.deliver(
        [
            (1, "TOTE", when, 9, 96 + number, LOADED_AT)
            for number, when in enumerate(past)
        ]
    )

    def alerts_after(line_count):
        arrivals.deliver([(1, "TOTE", today, 9, line_count, LOADED_AT)])
        alerts = stream_outlier_alerts(
            spark, arrivals.folder, output_dir=tmp_path / "output"
        )
        return collect_sorted(alerts.select("line_count", "direction"))

    assert [alerts_after(count) for count in (10, 90, 50)] == [
        [(10, "low")],
        [],
        [(150, "high")],
    ]
