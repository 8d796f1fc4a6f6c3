"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql.functions import udf

from spendcast import schema
from spendcast.plans import (
    baseline,
    forecasting,
    inputs,
    insights,
    model_runs,
    preparation,
)
from tests.support import read_rows


def get_executed_operators(df):
    """Run a query and return a description of each executed operator, including subqueries.

    Reused subplans are counted once.
    """
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    operators = []
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        operators.append(node.simpleString(1000))
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        for subplans in (node.children(), node.subqueries()):
            stack += [subplans.apply(i) for i in range(subplans.size())]
    return operators


def filter_operators(operators, pattern):
    return [operator for operator in operators if re.match(pattern, operator, re.S)]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
@pytest.mark.parametrize("job", [preparation.daily_spend, forecasting.forecast_spend])
def test_each_line_is_read_once_across_all_spark_jobs(
    request, small_dir, monkeypatch, session, job
):
    spark = request.getfixturevalue(session)
    read_table = inputs.read_table
    lines_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: lines_read.add(1) is None, "boolean"
    ).asNondeterministic()

    def read_table_spy(spark, path, table):
        df = read_table(spark, path, table)
        return df.where(count_row_udf()) if table is schema.PURCHASE_LINES else df

    monkeypatch.setattr(inputs, "read_table", read_table_spy)
    job(spark, small_dir).collect()
    assert lines_read.value == len(read_rows(small_dir, "purchase_lines"))


@pytest.mark.parametrize(
    "job",
    [
        preparation.series_profile,
        preparation.weekly_panel,
        preparation.unselected_monthly_panel,
        baseline.forecast_year_ago_monthly,
        baseline.count_negative_weeks,
        forecasting.forecast_actuals,
        model_runs.check_model_routes,
        insights.forecast_coverage,
        insights.selection_history,
        insights.demand_patterns,
    ],
)
def test_lines_are_scanned_once_and_series_shuffled_twice(spark, small_dir, job):
    operators = get_executed_operators(job(spark, small_dir))
    (scan,) = filter_operators(operators, r"FileScan parquet \[booking_date")
    assert re.findall(r"(\w+)#", scan.split("]")[0]) == [
        "booking_date",
        "gross_amount",
        "property_name",
        "item_name",
        "cost_center_name",
    ]
    assert (
        len(
            filter_operators(
                operators,
                r"Exchange hashpartitioning\(property_name#\d+, cost_center_name",
            )
        )
        == 2
    )
    assert not filter_operators(operators, r"\w*(Python|Pandas|InArrow)")
    assert not filter_operators(operators, "CartesianProduct|BroadcastNestedLoopJoin")


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    operators = get_executed_operators(
        insights.top_items_by_cost_center(spark, small_dir)
    )
    assert filter_operators(operators, "WindowGroupLimit.*Partial")


@pytest.mark.parametrize(
    ("limit", "join"),
    [("10m", "BroadcastHash"), ("8k", "ShuffledHash"), ("-1", "SortMerge")],
)
def test_mapping_size_determines_join_strategy(spark, sample_dir, limit, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    operators = get_executed_operators(preparation.monthly_panel(session, sample_dir))
    (mapping_join,) = filter_operators(operators, r"\w+Join \[coalesce\(item_name")
    assert mapping_join.startswith(join)
    assert ("_salt" in mapping_join) == (join != "BroadcastHash")
    assert len(filter_operators(operators, r"FileScan parquet \[booking_date")) == 1
