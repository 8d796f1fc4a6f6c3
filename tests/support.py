"""Shared assertion helpers and test data builders."""

from __future__ import annotations

import csv
import io
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from spendcast import schema

ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DECIMAL(18,2)": pa.decimal128(18, 2),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
TABLES = {
    table.name: table
    for table in vars(schema).values()
    if isinstance(table, schema.TableSpec)
}
del TABLES[schema.HISTORY_EXPORT.name]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles may differ in the last reported digit."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in exact_columns:
            assert actual_col.type == expected_col.type, name
            assert actual_col.equals(
                expected_col
            ), f"{name}: {_first_difference(actual.select(exact_columns), expected.select(exact_columns))}"
            continue
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_list(actual_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        np.testing.assert_allclose(
            actual_col.to_numpy(),
            expected_col.to_numpy(),
            rtol=1e-9,
            atol=2e-6,
            err_msg=name,
        )


def _first_difference(actual: pa.Table, expected: pa.Table) -> str:
    return next(
        f"{left} != {right}"
        for left, right in zip(actual.to_pylist(), expected.to_pylist())
        if left != right
    )


def write_tables(data_dir: Path, **rows_by_table: Sequence[Mapping] | None) -> str:
    """Write the input tables to a data directory. Omitted tables are empty, and omitted columns are null.

    A table passed as None is skipped so that the test can write it.
    """
    assert set(rows_by_table) <= set(TABLES)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        if (rows := rows_by_table.get(name, [])) is not None:
            write_parquet(data_dir / f"{name}.parquet", table, rows)
    return str(data_dir)


def write_parquet(path: Path, table: schema.TableSpec, rows: Sequence[Mapping]) -> None:
    arrow_schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in table.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_df(spark, **columns: Sequence):
    """Create a DataFrame from equal-length lists of column values."""
    return spark.createDataFrame(pa.table(columns))


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_jobs(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(job_group, "counted")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def shuffled_bytes(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the total shuffle bytes written in the block."""
    jvm_sc = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    sizes = []
    yield sizes
    sizes.append(get_shuffle_write_bytes() - bytes_before)


@contextmanager
def shuffled_rows(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each shuffle in the block, in stage order."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    counts = []
    with spark_jobs(spark) as job_ids:
        yield counts
    stages = {
        stage
        for job_id in job_ids
        for stage in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage)
    }
    counts += filter(
        None,
        (
            store.lastStageAttempt(stage).shuffleWriteRecords()
            for stage in sorted(stages)
        ),
    )


def make_purchase_line(
    day: object,
    amount: object = 1,
    item: str | None = "rice",
    hotel: str | None = "Inn",
    **other,
) -> dict:
    """Build a purchase line, using defaults for the values a test does not specify."""
    return {
        "booking_date": None if day is None else str(day),
        "gross_amount": None if amount is None else Decimal(str(amount)),
        "property_name": hotel,
        "cost_center_name": "Kitchen",
        "item_name": item,
        **other,
    }


def make_mapping_row(
    name: str | None,
    standard_name: str | None = "rice",
    flag: str | None = "0",
    category_id: str | None = "1",
) -> dict:
    """Build an item mapping row."""
    return dict(
        zip(schema.MAPPING_COLUMNS, (name, standard_name, "Food", flag, category_id))
    )


def write_purchases(
    data_dir: Path, lines: Sequence[Mapping] | None, **other_tables: Sequence[Mapping]
) -> str:
    """Write a data directory with the given purchase lines. By default, the item ``rice`` is mapped and approved."""
    defaults = {
        "item_mapping": [make_mapping_row("rice")],
        "approved_categories": [{"category": "Food", "category_id": "1"}],
    }
    return write_tables(data_dir, purchase_lines=lines, **{**defaults, **other_tables})


def to_csv_bytes(
    table: schema.TableSpec, rows: Iterable[Mapping], columns: Sequence[str] = ()
) -> bytes:
    """Serialize rows as a source CSV file, using the table's header names and encoding."""
    buffer, columns = io.StringIO(), columns or table.required
    writer = csv.writer(buffer)
    writer.writerow(map(table.header, columns))
    writer.writerows([row.get(column) for column in columns] for row in rows)
    return buffer.getvalue().encode(table.csv_encoding)


def make_file_row(path: str, content: bytes, day: int = 1) -> dict:
    """Build a row for a table of raw files."""
    return {
        "file_path": path,
        "modified_at": datetime(2024, 9, day),
        "content": content,
    }


def read_text_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all part files in a text output directory."""
    return sorted(
        line
        for part_file in output_dir.glob("part-*")
        for line in part_file.read_text("utf-8").split("\n")[:-1]
    )


def read_report(output_dir: Path) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def as_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert an Arrow table to pandas, casting decimals to floats and dates to timestamps."""
    pdf = table.to_pandas(date_as_object=False, coerce_temporal_nanoseconds=True)
    return pdf.astype(
        {field.name: float for field in table.schema if pa.types.is_decimal(field.type)}
    )
