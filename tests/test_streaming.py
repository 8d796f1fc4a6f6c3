"""Tests for stream restarts and for key skew that appears in later micro-batches."""

import gzip
import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from spendcast import schema
from spendcast.operators import joins
from spendcast.plans.ingestion_sql import CURATED_LINES_SQL
from spendcast.streaming import scoring
from tests.support import (
    assert_same_table,
    make_purchase_line,
    read_rows,
    collect_rows,
    run_sql,
    write_parquet,
    write_purchases,
    write_tables,
)


def test_restarted_feature_stream_reuses_fitted_statistics(
    spark, awkward_dir, tmp_path
):
    records = read_rows(awkward_dir, "exam_test")
    source_dir = tmp_path / "exam_test"
    write_parquet(source_dir / "first.parquet", schema.EXAM_TEST, records)
    data_dir = write_tables(
        tmp_path, exam_train=read_rows(awkward_dir, "exam_train"), exam_test=None
    )
    initial_result = scoring.stream_apply_preprocessor(
        spark, data_dir, tmp_path / "out"
    ).toArrow()

    write_tables(tmp_path, exam_train=records, exam_test=None)
    write_parquet(
        source_dir / "later.parquet", schema.EXAM_TEST, [{**records[-1], "row_id": -1}]
    )
    restarted_df = scoring.stream_apply_preprocessor(spark, data_dir, tmp_path / "out")
    rows_by_id = {row["row_id"]: row for row in collect_rows(restarted_df)}
    assert (
        rows_by_id.pop(-1)["features"] == rows_by_id[records[-1]["row_id"]]["features"]
    )
    assert rows_by_id == {row["row_id"]: row for row in initial_result.to_pylist()}


def test_key_that_becomes_hot_in_later_batch_is_salted(
    shuffling_spark, tmp_path, monkeypatch
):
    levels = [f"menu {i}" for i in range(100)]
    original_split = joins._split
    salted_keys = []
    train_rows = [{"row_id": i, "lunch": level} for i, level in enumerate(levels)]
    data_dir = write_tables(tmp_path, exam_train=train_rows, exam_test=None)
    for batch_id, lunches in enumerate([levels * 600, ["menu 7"] * 2000]):
        path = tmp_path / "exam_test" / f"{batch_id}.parquet"
        records = [
            {"row_id": 2 * i + batch_id, "lunch": lunch}
            for i, lunch in enumerate(lunches)
        ]
        write_parquet(path, schema.EXAM_TEST, records)
        os.utime(path, (0, 1e9 + batch_id))

    def split_spy(salted_side, replicated_side, hot_keys_df, *args):
        salted_keys.extend(row[0] for row in hot_keys_df.collect())
        return original_split(salted_side, replicated_side, hot_keys_df, *args)

    monkeypatch.setattr(joins, "_split", split_spy)
    scored_df = scoring.stream_apply_preprocessor(
        shuffling_spark, data_dir, tmp_path / "out", batches=2
    )
    assert scored_df.filter("accepted").count() == 62_000
    assert salted_keys == [shuffling_spark.sql("SELECT xxhash64('menu 7')").first()[0]]
