"""Tests for duplicate line detection: candidate filtering, shuffle volume and edge cases."""

import random
from datetime import datetime

import pytest

from spendcast.operators import joins
from spendcast.plans.audits import repeated_lines
from spendcast.plans.audits_sql import DUPLICATE_LINES_SQL
from spendcast.schema import PURCHASE_LINES
from tests import support

FIRST = datetime(2024, 2, 1)
SECOND = datetime(2024, 2, 2)
NAMES, NAME_BYTES = 500, 400


@pytest.fixture(params=["10m", "128"], ids=["broadcast", "shuffled"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    return session


def pairs(count):
    return [
        support.make_purchase_line("2024-01-01", amount, "tea")
        for amount in range(count)
    ] * 2


def test_unique_lines_are_not_shuffled(session, tmp_path):
    """The long random names are synthetic test data."""
    rng = random.Random(0)
    unique_lines = [
        support.make_purchase_line(
            "2024-01-01", item=rng.randbytes(NAME_BYTES // 2).hex()
        )
        for _ in range(NAMES)
    ]
    data_dir = support.write_purchases(tmp_path, unique_lines + pairs(20))
    with support.shuffled_bytes(session) as shuffle_sizes:
        assert [row.copies for row in repeated_lines(session, data_dir).collect()] == [
            2
        ] * 20
    assert 0 < sum(shuffle_sizes) < NAMES * NAME_BYTES / 2


def test_nulls_compare_equal_and_hash_collisions_are_not_duplicates(session, tmp_path):
    export_times = {"rice": FIRST, " Rice": FIRST, "RICE\t": SECOND, "rice ": None}
    variants = [
        support.make_purchase_line("2024-01-01", 3, item, exported_at=ts)
        for item, ts in export_times.items()
    ]
    # The hash skips nulls, so the same value in different columns produces a collision.
    collisions = [
        {"category": "a"},
        {"stand_name": "a"},
        {"stand_name": "a"},
        {"cost_center": "a"},
    ]
    data_dir = support.write_purchases(
        tmp_path, [*variants, *collisions, {}, {}, {"item_name": ""}, *pairs(20)]
    )
    result = repeated_lines(session, data_dir).toArrow()
    support.assert_same_table(result, support.run_sql(DUPLICATE_LINES_SQL, data_dir))
    rows = result.select(
        ["item_name", "stand_name", "copies", "export_count", "extra_amount"]
    ).to_pylist()
    assert {tuple(row.values()) for row in rows if row["item_name"] != "tea"} == {
        ("rice", None, 4, 2, 9),
        (None, "a", 2, 0, 0),
        (None, None, 2, 0, 0),
    }


@pytest.mark.parametrize("name", ["spark", "shuffling_spark"])
@pytest.mark.parametrize(
    "lines", [[], [{}, {"item_name": ""}]], ids=["no lines", "no copies"]
)
def test_returns_empty_result_without_duplicates(request, tmp_path, name, lines):
    assert (
        repeated_lines(
            request.getfixturevalue(name), support.write_purchases(tmp_path, lines)
        ).collect()
        == []
    )


def test_duplicates_of_hot_key_are_spread_across_partitions(session):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(0, 8000, 1, 16).selectExpr(
        "IF(id % 5 = 0, -1, IF(id < 200, id % 100, id)) AS value"
    )
    candidates = (
        joins.filter_duplicate_candidates(df, ["value"])
        .selectExpr("value", "spark_partition_id() AS task")
        .collect()
    )
    partition_ids = [row.task for row in candidates if row.value == -1]
    assert (len(candidates), len(partition_ids)) == (1760, 1600)
    assert max(map(partition_ids.count, set(partition_ids))) <= len(partition_ids) / 2


def test_count_stage_scales_with_input_size_and_restores_session_conf(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    data_dir = support.write_purchases(tmp_path, pairs(5000))
    min_tasks = 3 * spark.sparkContext.defaultParallelism
    input_bytes = (tmp_path / f"{PURCHASE_LINES.name}.parquet").stat().st_size
    monkeypatch.setattr(joins, "_STORED_BYTES_PER_COUNT", input_bytes // min_tasks)
    conf_keys = (
        "shuffle.partitions",
        "files.maxPartitionBytes",
        "adaptive.coalescePartitions.enabled",
    )
    original_conf = [session.conf.get(f"spark.sql.{key}") for key in conf_keys]
    with support.spark_jobs(session) as job_ids:
        repeated_lines(session, data_dir)
    tracker = spark.sparkContext.statusTracker()
    assert (
        tracker.getStageInfo(max(tracker.getJobInfo(max(job_ids)).stageIds)).numTasks
        >= min_tasks
    )
    assert [session.conf.get(f"spark.sql.{key}") for key in conf_keys] == original_conf
