"""Tests for the rows and bytes shuffled when joining purchase lines to a mapping too large to broadcast."""

import itertools
import random
from datetime import date, timedelta

import pytest

from spendcast.catalog import JOBS
from spendcast.operators.joins import bloom_prefilter
from spendcast.operators.ordering import cluster_within_partitions
from tests import support

DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(12)]
UNMAPPED_LINE_COUNT = 5000
NAMES, NAME_BYTES = 500, 400


def long_names():
    """Return synthetic names, randomly generated so that they do not compress."""
    rng = random.Random(0)
    return [rng.randbytes(NAME_BYTES // 2).hex() for _ in range(NAMES)]


@pytest.fixture(scope="module")
def small_broadcasts_spark(spark):
    """A session with a 1 KB auto-broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    return session


@pytest.fixture(scope="module")
def mostly_unmapped_dir(tmp_path_factory):
    """A few mapped series (one with a null item name) and many lines without an approved mapping."""
    mapped_lines = [
        support.make_purchase_line(day, day.day, item)
        for day in DAYS
        for item in (" Rice", None, "tea 7")
    ]
    unmapped_lines = [
        support.make_purchase_line(DAYS[0], item=f"gift {i}")
        for i in range(UNMAPPED_LINE_COUNT)
    ]
    mapping = [
        support.make_mapping_row(name, name)
        for name in ("rice", None, *(f"tea {i}" for i in range(400)))
    ]
    return support.write_purchases(
        tmp_path_factory.mktemp("mostly_unmapped"),
        mapped_lines + unmapped_lines,
        item_mapping=mapping
        + [support.make_mapping_row(f"gift {i}", category_id="2") for i in range(100)],
        model_routes=[
            {"unique_id": "Inn__Kitchen__Food__rice", "model_name": "weekly_additive"}
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "forecast_year_ago_monthly",
        "week_of_month_totals",
        "repair_negative_weeks",
        "forecast_coverage",
        "forecast_by_route",
        "top_items_by_cost_center",
        "daily_panel",
        "check_model_routes",
        "series_id_lists",
        "series_profile",
    ],
)
def test_unmapped_lines_are_not_shuffled(
    spark, small_broadcasts_spark, mostly_unmapped_dir, name
):
    with support.shuffled_rows(small_broadcasts_spark) as row_counts:
        result = JOBS[name](small_broadcasts_spark, mostly_unmapped_dir).toArrow()
    assert max(row_counts) < UNMAPPED_LINE_COUNT / 5
    assert result.num_rows
    support.assert_same_table(result, JOBS[name](spark, mostly_unmapped_dir).toArrow())


@pytest.mark.parametrize("keys", [600, 20_000])
def test_bloom_prefilter_has_no_false_negatives_at_any_saturation(
    small_broadcasts_spark, keys
):
    df = small_broadcasts_spark.range(4 * keys).selectExpr(
        "id", f"string(nullif(id % {2 * keys}, 0)) AS name"
    )
    filtered_df = bloom_prefilter(df, df.filter(f"id < {keys}").select("name"), "name")
    assert filtered_df.columns == df.columns
    matched_ids = sorted(
        row.id for row in filtered_df.collect() if row.id % (2 * keys) < keys
    )
    assert matched_ids == [*range(keys), *range(2 * keys, 3 * keys)]


def test_name_variants_are_clustered_for_shuffle_compression(shuffling_spark, tmp_path):
    items = long_names()
    lines = [
        support.make_purchase_line(day, 1, " " * day.day + item.upper(), f"Inn {i}")
        for i, item in enumerate(items)
        for day in DAYS
    ]
    data_dir = support.write_purchases(
        tmp_path, lines, item_mapping=[support.make_mapping_row(item) for item in items]
    )
    weekly_df = JOBS["week_of_month_totals"](shuffling_spark, data_dir)
    with support.shuffled_bytes(shuffling_spark) as shuffle_sizes:
        assert sum(row.gross_amount for row in weekly_df.collect()) == len(lines)
    assert 0 < sum(shuffle_sizes) < 6 * NAMES * NAME_BYTES


def test_clustering_keeps_names_with_common_prefix_adjacent(spark):
    item_expr = "concat(elt(int(id % 3) + 1, 'basmati rice ', 'crème fraîche ', 'green tea '), id % 100)"
    df = spark.range(0, 4200, 1, 1).selectExpr(
        "id % 3 AS kind", f"{item_expr} AS item", "string(id % 7) AS hotel"
    )
    clustered_rows = cluster_within_partitions(df, ["item"], ["hotel"]).collect()
    run_counts = [
        len(list(itertools.groupby(row[:width] for row in clustered_rows)))
        for width in (1, 2, 3)
    ]
    assert run_counts == [3, 300, 2100]


def test_salting_hot_key_preserves_clustering(shuffling_spark, tmp_path):
    lines = [
        support.make_purchase_line(day, day.day, hotel=hotel)
        for day in DAYS
        for hotel in long_names()
    ]
    coverage_df = JOBS["forecast_coverage"](
        shuffling_spark, support.write_purchases(tmp_path, lines)
    )
    with support.shuffled_bytes(shuffling_spark) as shuffle_sizes:
        assert [row.gross_amount for row in coverage_df.collect()] == [
            sum(day.day for day in DAYS)
        ] * NAMES
    assert 0 < sum(shuffle_sizes) < 8 * NAMES * NAME_BYTES
