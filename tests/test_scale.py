"""Tests for query plan properties that determine whether the jobs scale on a cluster."""

import random
import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from pickcast import workspace
from pickcast.operators.filters import filter_to_batch_date_ranges
from pickcast.plans import accuracy, daily, outliers, quality, training_sets
from pickcast.sources.inputs import Subset, read_table
from pickcast.workspace import checkpointed, release_checkpoints, get_shared_folder
from tests.planted_tables import make_synthetic_tables
from tests.support import (
    LOADED_AT,
    create_arrow_table,
    assert_matches_definition,
    list_checkpoints,
    day,
    create_df,
    get_query_plan,
    collect_sorted,
    weekdays,
    write_inputs,
)


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_physical_operators(df) -> list[str]:
    """Return the physical operator names in order, from the first scan to the result."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize("job", [outliers.hourly_outliers])
def test_raw_lines_are_aggregated_before_first_shuffle(without_broadcasts, sample, job):
    operators = get_physical_operators(job(without_broadcasts, sample))
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


@pytest.mark.parametrize(
    ("job", "table", "pushed", "unread"),
    [
        (
            training_sets.daily_training_set,
            "daily_lines",
            "LessThan(work_date,2019-01-18)",
            "loaded_at",
        ),
        (
            training_sets.hourly_training_set,
            "hourly_lines",
            "LessThanOrEqual(work_hour,16)",
            "loaded_at",
        ),
        (
            training_sets.tier_training_set,
            "tier_lines",
            "LessThanOrEqual(work_date,2019-05-31)",
            "loaded_at",
        ),
        (
            training_sets.item_training_set,
            "item_lines",
            "LessThanOrEqual(work_date,2017-12-31)",
            "order_id",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample, job, table, pushed, unread
):
    [scan] = [
        block
        for block in get_query_plan(job(spark, sample)).split("\n\n")
        if f"{table}.parquet" in block
    ]
    assert pushed in scan and unread not in scan


def test_subset_and_batch_date_filters_are_pushed_down(spark, sample):
    subset_df = training_sets.tier_training_set(
        spark, Subset(sample, warehouses=[2, 7])
    )
    assert "In(warehouse_id, [2,7])" in get_query_plan(subset_df)
    assert "EqualTo(item_id,5)" in get_query_plan(
        training_sets.item_training_set(spark, Subset(sample, items=[5]))
    )
    batch_df = create_df(
        spark,
        "work_date date",
        [(day("2018-11-05"),), (day("2018-11-09"),), (day("2099-12-31"),), (None,)],
    )
    forecast_df = filter_to_batch_date_ranges(
        read_table(spark, sample, "stored_forecasts"), batch_df
    )
    assert "GreaterThanOrEqual(work_date,2018-11-05)" in get_query_plan(forecast_df)
    assert sorted(
        {work_date for _, work_date, _ in collect_sorted(forecast_df)}
    ) == weekdays("2018-11-05", "2018-11-09")


@pytest.mark.parametrize(
    "job",
    [
        training_sets.item_training_set,
        quality.history_attrition,
        daily.weekday_baseline,
    ],
)
def test_calendar_above_broadcast_threshold_is_shuffled(
    without_broadcasts, odd, monkeypatch, job
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 100)
    result_df = job(without_broadcasts, odd)
    assert "Broadcast" not in get_query_plan(result_df)
    assert_matches_definition(result_df, job.__name__, odd)


@pytest.mark.parametrize(
    "job", [training_sets.daily_training_set, training_sets.hourly_training_set]
)
def test_exclusion_deduplication_reuses_join_shuffle(without_broadcasts, sample, job):
    operators = get_physical_operators(job(without_broadcasts, sample))
    join_index = operators.index("SortMergeJoin")
    assert operators[join_index - 4 : join_index] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Sort",
    ]


def test_member_accuracy_join_splits_skewed_partition(without_broadcasts, tmp_path):
    days = weekdays("2019-10-01", "2019-10-31")
    rng = random.Random(4)
    members = [
        (i, 1, days[i % 23 * (i % 9 == 0)], i % 12, "ALL", rng.random(), LOADED_AT)
        for i in range(9000)
    ]
    input_dir = write_inputs(
        tmp_path, tier_lines=[(1, "BIN", work_date, 5, LOADED_AT) for work_date in days]
    )
    pq.write_table(
        create_arrow_table("tier_members", members),
        tmp_path / "tier_members.parquet",
        row_group_size=1000,
    )
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        without_broadcasts.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    without_broadcasts.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    result_df = accuracy.member_accuracy(without_broadcasts, input_dir)
    assert_matches_definition(result_df, "member_accuracy", input_dir)
    assert "skew=true" in get_query_plan(result_df)


def test_spark_job_count_is_independent_of_series_count(spark, tmp_path):
    tables = make_synthetic_tables()

    def count_spark_jobs(num_warehouses: int) -> int:
        lines = [
            (warehouse, *row[1:])
            for warehouse in range(num_warehouses)
            for row in tables["daily_lines"][:20]
        ]
        input_dir = write_inputs(
            tmp_path / str(num_warehouses), **tables | {"daily_lines": lines}
        )
        spark.sparkContext.setJobGroup(input_dir, "counted by a test")
        assert (
            len(daily.boosting_rounds(spark, input_dir).collect())
            == num_warehouses * 50
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(input_dir))

    assert count_spark_jobs(400) == count_spark_jobs(10)


def test_checkpoints_are_stored_in_configured_dir_until_released(spark):
    initial_checkpoints = list_checkpoints(spark)
    checkpointed_df = checkpointed(spark.range(3))
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert len(list_checkpoints(spark) - initial_checkpoints) == 1
    release_checkpoints(checkpointed_df)
    assert list_checkpoints(spark) == initial_checkpoints


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
