"""Tests that larger tables use more partitions rather than larger ones, without changing the results."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pickcast import workspace
from pickcast.models.pooled import PooledBoostingSettings
from pickcast.plans import item_volumes, volumes
from tests.support import (
    LOADED_AT,
    assert_matches_definition,
    make_calendar_rows,
    get_query_plan,
    collect_sorted,
    weekdays,
    write_inputs,
)

SMALL_TASK_BYTES = 2000


@pytest.fixture(scope="module")
def hourly_folders(tmp_path_factory):
    """Write comparable hourly inputs for 4 and 16 warehouses, including duplicate and excluded slots."""
    days = weekdays("2018-01-01", "2018-12-31")
    rng = random.Random(1)
    input_dirs = []
    for count in (4, 16):
        slots = [
            (warehouse, "tote", work_date, hour)
            for warehouse in range(count)
            for work_date in days
            for hour in range(4, 14)
        ]
        lines = [(*slot, rng.randrange(200), LOADED_AT) for slot in slots + slots[::7]]
        rng.shuffle(lines)
        tables = {
            "hourly_lines": lines,
            "excluded_slots": slots[::13],
            "work_calendar": make_calendar_rows(days),
        }
        input_dirs.append(write_inputs(tmp_path_factory.mktemp("hourly"), **tables))
    return input_dirs


def test_partition_size_does_not_grow_with_table_size(
    spark, hourly_folders, monkeypatch
):
    monkeypatch.setattr(workspace, "TASK_BYTES", SMALL_TASK_BYTES)
    max_partition_sizes = []
    for input_dir in hourly_folders:
        totals_df = volumes.clamped_hourly_totals(spark, input_dir)
        assert_matches_definition(totals_df, "clamped_hourly_totals", input_dir)
        max_partition_sizes.append(
            max(
                row["count"]
                for row in totals_df.groupBy(F.spark_partition_id()).count().collect()
            )
        )
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]


def test_hourly_profile_exclusion_join_partitions_scale_with_input(
    spark, hourly_folders, monkeypatch
):
    monkeypatch.setattr(workspace, "TASK_BYTES", SMALL_TASK_BYTES)
    session, partition_counts = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for input_dir in hourly_folders:
        profile_df = volumes.hourly_profile(session, input_dir)
        [count] = re.findall(
            r"line_count#\w+\]\nArguments: hashpartitioning\(.*work_date.*, (\d+)\)",
            get_query_plan(profile_df),
        )
        partition_counts.append(int(count))
        assert_matches_definition(profile_df, "hourly_profile", input_dir)
    assert partition_counts[1] > 3 * partition_counts[0]


def test_large_exclusion_list_is_not_broadcast(spark, hourly_folders, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_BYTES", SMALL_TASK_BYTES)
    profile_df = volumes.hourly_profile(spark, hourly_folders[1])
    plan = get_query_plan(profile_df)
    assert "SortMergeJoin" in plan
    line_partitions, _, exclusion_partitions = re.findall(
        r"hashpartitioning\(.*work_date.*, (\d+)\)", plan
    )
    assert int(line_partitions) == int(exclusion_partitions) > 8
    assert_matches_definition(profile_df, "hourly_profile", hourly_folders[1])


def test_item_months_are_gap_filled_in_small_partitions_without_sort_merge_join(
    spark, tmp_path, monkeypatch
):
    days = weekdays("2016-11-01", "2017-12-31")
    rng = random.Random(2)
    plans = []
    lines = [
        (rng.randrange(30), rng.choice(days), rng.randrange(30), order_id, LOADED_AT)
        for order_id in range(2000)
    ]
    input_dir = write_inputs(tmp_path, item_lines=lines)
    boosting = PooledBoostingSettings(0.3, 3, max_rounds=2)
    expected = collect_sorted(
        item_volumes.item_volume_forecast(spark, input_dir, boosting=boosting)
    )

    def record_plan_and_checkpoint(df):
        plans.append(get_query_plan(df))
        return workspace.checkpointed(df)

    monkeypatch.setattr(workspace, "TASK_BYTES", SMALL_TASK_BYTES)
    monkeypatch.setattr(item_volumes, "checkpointed", record_plan_and_checkpoint)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        collect_sorted(
            item_volumes.item_volume_forecast(session, input_dir, boosting=boosting)
        )
        == expected
    )
    [num_partitions] = re.findall(
        r"hashpartitioning\(item_id#\w+, warehouse_id#\w+, (\d+)\)", plans[0]
    )
    assert (
        int(num_partitions)
        > (tmp_path / "item_lines.parquet").stat().st_size / SMALL_TASK_BYTES
        > 8
    )
    assert "SortMergeJoin" not in plans[1]
