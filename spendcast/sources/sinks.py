"""Writers for job outputs. Each table is a directory of part files written by the executors."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.types import StructType

from spendcast.functions.sql import named_columns
from spendcast.functions.text import escape_line_breaks
from spendcast.sources.filesystem import HadoopPath

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null unless nullValue is overridden. Cleaned text is always trimmed, so this sentinel
# cannot collide with real data. It is only used for reading: nulls are written as unquoted empty cells.
_NULL_SENTINEL = " null "

_OUTPUT_MARKER_GLOBS = ("_SUCCESS", "_temporary", "part-0*")


def _create_overwrite_writer(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` holds anything other than a previous run's output."""
    target = HadoopPath(rows.sparkSession, path)
    if not target.is_vacant() and not any(map(target.last_name, _OUTPUT_MARKER_GLOBS)):
        raise FileExistsError(f"{path} exists and is not the output of an earlier run")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(partition_by) if partition_by else writer


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, rows_per_file: int = 0
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    _create_overwrite_writer(rows, path, partition_by).option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_counted(
    rows: DataFrame, path: str, sort_by: str | None = None
) -> tuple[DataFrame, int]:
    """Like ``write_table``, but also count rows during the write. ``sort_by`` sorts the rows within each file."""
    observation = Observation()
    output_df = rows.sortWithinPartitions(sort_by) if sort_by else rows
    return (
        write_table(
            output_df.observe(observation, *named_columns(rows="count(*)")), path
        ),
        observation.get["rows"],
    )


def write_rejected(rows: DataFrame, path: str, description: str) -> int:
    """Write rejected rows, log a warning if there are any, and return their count."""
    _, count = write_counted(rows, path)
    if count:
        log.warning("%d %s set aside in %s", count, description, path)
    return count


def write_csv(rows: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Create or overwrite a directory of UTF-8 CSV files with headers and return its path."""
    _create_overwrite_writer(rows, path, partition_by).options(**_CSV_OPTIONS).csv(path)
    return path


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``, preserving the distinction between nulls and empty strings."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL
    )
    return reader.csv(path)


def write_series_ids(series: DataFrame, path: str) -> None:
    """Overwrite a text output with the ``unique_id`` of each row, one per line."""
    _create_overwrite_writer(
        series.selectExpr(escape_line_breaks("unique_id")), path
    ).text(path)


def append_failures(failures_df: DataFrame, path: str) -> None:
    """Append the ``log_line`` of each failure to a text log."""
    failures_df.selectExpr(escape_line_breaks("log_line")).write.mode("append").text(
        path
    )


def overwrite_failures(failures_df: DataFrame, path: str) -> None:
    """Overwrite a text log with the ``log_line`` of each failure."""
    _create_overwrite_writer(
        failures_df.selectExpr(escape_line_breaks("log_line")), path
    ).text(path)


def write_report(
    spark: SparkSession, output_dir: str, metrics: Mapping[str, Any]
) -> None:
    """Log a run's metrics and write them to ``report.json`` in its output directory."""
    log.info("%s: %s", output_dir, metrics)
    HadoopPath(spark, f"{output_dir}/report.json").write_text(
        json.dumps(metrics, indent=2, default=str) + "\n"
    )
