"""Tests for sorting, shuffling and staging when the input exceeds the session's split size and partition count."""

from datetime import date, timedelta

import pytest

from spendcast.catalog import JOBS
from spendcast.operators import series
from spendcast.plans.inputs import Purchases
from spendcast.schema import PURCHASE_LINES
from spendcast.session import splits_of_at_most
from tests import support
from tests.workbook_files import build_inline_rows_xml, build_workbook

HOTELS, DAYS, FILES = 40, 300, 20
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def many_files_dir(tmp_path_factory):
    """Daily rice purchases per hotel. Spark counts each file as 4 MB, so the input fills most of one default split."""
    base_dir = tmp_path_factory.mktemp("many_files")
    days = [date(2023, 1, 20) + timedelta(offset) for offset in range(DAYS)]
    for part in range(FILES):
        lines = [
            support.make_purchase_line(day, hotel=f"Inn {i}")
            for day in days[part::FILES]
            for i in range(HOTELS)
        ]
        support.write_parquet(
            base_dir / "purchase_lines.parquet" / f"{part}.parquet",
            PURCHASE_LINES,
            lines,
        )
    category_workbook = build_workbook(
        {"category": build_inline_rows_xml(["CategoryID", "Category"], ["1", "Food"])}
    )
    return support.write_purchases(
        base_dir,
        None,
        name_fixes=[{"wrong_name": "rcie", "right_name": "rice"}],
        category_workbooks=[support.make_file_row("list.xlsx", category_workbook)],
        model_routes=[
            {"unique_id": "Inn 0__Kitchen__Food__rice", "model_name": "weekly_additive"}
        ],
    )


@pytest.fixture
def full_splits_spark(spark):
    """A session that disables broadcast joins and packs input splits to full size regardless of idle cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


def get_job_stages(spark, job_ids):
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in job_ids
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in sorted(stage_ids)]


@pytest.mark.parametrize(
    "name",
    [
        "forecast_weekly_intervals",
        "forecast_actuals",
        "forecast_year_ago_monthly",
        "week_of_month_totals",
        "repair_negative_weeks",
        "forecast_coverage",
        "forecast_by_route",
        "top_items_by_cost_center",
        "daily_panel",
        "forecast_zero_inflated",
        "check_model_routes",
        "series_id_lists",
        "series_profile",
        "forecast_from_deliveries",
    ],
)
def test_sort_stage_uses_smaller_input_splits(full_splits_spark, many_files_dir, name):
    original_split_size = full_splits_spark.conf.get(MAX_PARTITION_BYTES_KEY)
    with support.spark_jobs(full_splits_spark) as job_ids:
        assert JOBS[name](full_splits_spark, many_files_dir).collect()
    (sort_stage,) = (
        stage
        for stage in get_job_stages(full_splits_spark, job_ids)
        if stage.outputRecords() == HOTELS * DAYS
    )
    assert sort_stage.numTasks() >= 3
    assert full_splits_spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_split_size


def test_split_size_below_limit_is_unchanged(full_splits_spark):
    full_splits_spark.conf.set(MAX_PARTITION_BYTES_KEY, "16m")
    with splits_of_at_most(full_splits_spark, 32 << 20):
        assert full_splits_spark.conf.get(MAX_PARTITION_BYTES_KEY) == "16m"


@pytest.mark.parametrize(
    "name",
    [
        "forecast_actuals",
        "forecast_weekly_intervals",
        "forecast_year_ago_monthly",
        "week_of_month_totals",
        "repair_negative_weeks",
        "forecast_by_route",
        "daily_panel",
        "forecast_zero_inflated",
        "forecast_from_deliveries",
    ],
)
def test_no_extra_shuffle_when_series_tasks_exceed_partitions(
    full_splits_spark, many_files_dir, monkeypatch, name
):
    monkeypatch.setattr(series, "series_tasks", lambda _: 11)
    with support.shuffled_rows(full_splits_spark) as row_counts:
        assert JOBS[name](full_splits_spark, many_files_dir).collect()
    assert sum(count >= HOTELS * DAYS for count in row_counts) == 2


def test_monthly_forecast_does_not_materialize_weekly_predictions(
    spark, many_files_dir
):
    result_df = JOBS["forecast_zero_inflated"](spark, many_files_dir)
    staged_df = spark.read.parquet(*result_df.inputFiles())
    assert (
        staged_df.selectExpr("sum(size(predicted))").first()[0] == result_df.count() > 0
    )


def test_name_fixes_match_between_shuffle_and_broadcast_joins(
    spark, full_splits_spark, tmp_path
):
    """The misspellings are synthetic test data."""
    fixes = [
        (" RCIE", "Rice "),
        ("rcie", "rice"),
        ("rcei", "rcie"),
        ("oat", "rice"),
        ("oat", "oats"),
        (None, "rice"),
    ]
    fixes += [("tea", "coffee"), ("corn", "oats"), ("salt", None)]
    items = [
        "rice",
        "Rcie ",
        "Rcie ",
        "rcei",
        "oat",
        "oats",
        "tea",
        "corn",
        "salt",
        "unknown",
        "",
        None,
    ]
    mapping = [
        support.make_mapping_row(name, f"any {name}")
        for name in ("rice", "oats", "tea", "corn", "salt", None)
    ]
    data_dir = support.write_purchases(
        tmp_path,
        [
            support.make_purchase_line("2024-01-05", amount, item)
            for amount, item in enumerate(items)
        ],
        item_mapping=[*mapping, support.make_mapping_row("rice", "grain")],
        name_fixes=[
            {"wrong_name": wrong, "right_name": right} for wrong, right in fixes
        ],
    )
    shuffle_result, broadcast_result = (
        Purchases.in_folder(session, data_dir, fix_names=True).curated().toArrow()
        for session in (full_splits_spark, spark)
    )
    support.assert_same_table(shuffle_result, broadcast_result)
    assert shuffle_result.sort_by("gross_amount")["item_name"].to_pylist() == [
        *["rice"] * 6,
        "oats",
        "oats",
        "salt",
        None,
    ]
