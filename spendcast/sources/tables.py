"""Readers for Parquet, CSV and Excel input tables. Columns are resolved by name and cast to declared types."""

from __future__ import annotations

import functools
from collections.abc import Hashable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from spendcast.functions.sql import identifier, named_columns
from spendcast.schema import InputError, TableSpec
from spendcast.sources.csv_files import cast_cell
from spendcast.sources.csv_scan import read_csv
from spendcast.sources.filesystem import HadoopPath
from spendcast.sources.listing import FileListing
from spendcast.sources.sizes import get_plan_size_bytes, with_cached_size
from spendcast.sources.workbooks import scan_workbooks

# Spark creates at most one scan task per 4 MB, which leaves cores idle for tables in this size range.
_SCAN_BYTES_PER_TASK = 4 << 20
_REPARTITION_SIZE_RANGE = range(1 << 20, 128 << 20)
_REPARTITION_BYTES_PER_TASK = 256 << 10
_REPARTITION_CHUNK_ROWS = 64


def find_table_path(spark: SparkSession, data_dir: str, table: TableSpec) -> str:
    """Locate a table in ``data_dir`` as ``NAME.parquet``, ``NAME.csv``, ``NAME.xlsx`` or a directory ``NAME``."""
    stem = f"{str(data_dir).rstrip('/')}/{table.name}"
    for path in (f"{stem}.parquet", f"{stem}.csv", f"{stem}.xlsx", stem):
        if HadoopPath(spark, path).exists():
            return path
    raise InputError(f"{table.name}: no such input: {stem}[.parquet|.csv|.xlsx]")


def load_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Locate and read a table in ``data_dir``."""
    return read_table(spark, find_table_path(spark, data_dir, table), table)


def load_files(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read raw input files from ``data_dir``, stored either as a Parquet file table or as a plain directory.

    A directory yields one row per file. Files that Spark skips, such as ``_draft.csv``, have a null ``content``.
    """
    path = find_table_path(spark, data_dir, table)
    if path.endswith(".parquet"):
        return read_table(spark, path, table)
    listing = FileListing(spark, path)
    files_df = scan_files(spark, path)
    if (skipped_df := listing.passed_over(files_df)) is None:
        return files_df
    return files_df.union(
        skipped_df.selectExpr(
            "file_path", "modified_at", "IF(reason = 'empty', binary(''), NULL)"
        )
    )


def read_table(
    spark: SparkSession, path: str, table: TableSpec, spread: bool = True
) -> DataFrame:
    """Read the declared columns of ``table`` from a Parquet or CSV file or directory, or from a workbook.

    Missing optional columns are omitted; any other missing input raises ``InputError``. Skipped files in a
    directory are logged. With ``spread``, a Parquet table too small for Spark to split is repartitioned.
    """
    path = str(path)
    location = HadoopPath(spark, path)
    if not location.exists():
        raise InputError(f"{table.name}: no such input: {path}")
    listing = FileListing(spark, path)
    try:
        if path.lower().endswith(".xlsx"):
            df = _read_workbook_table(scan_files(spark, path), table)
        elif is_csv(spark, path):
            df = _read_csv_table(spark, path, table)
        else:
            df = _read_parquet_table(spark, path, table, listing.state, spread)
    except InputError as error:
        raise InputError(f"{table.name}: {error}") from None
    if location.is_folder():
        listing.warn_of_passed_over(df)
    return with_cached_size(df, (listing.state, table.ddl))


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file or a directory of CSV files."""
    if path.endswith(".parquet"):
        return False
    return (
        path.lower().endswith((".csv", ".csv.gz"))
        or HadoopPath(spark, path).last_name("*.csv*") is not None
    )


def scan_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read all columns of CSV files with schema inference. Mismatched headers raise an error.

    Quoted cells may contain commas, doubled quotes and line breaks.
    """
    reader = spark.read.options(
        header=True, encoding=encoding, escape='"', multiLine=True
    )
    return reader.csv(str(path), inferSchema=True, enforceSchema=False)


def scan_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``file_path``, ``modified_at`` and ``content`` for each file Spark reads under a directory."""
    return to_file_table(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(input_dir))
    )


def to_file_table(binary_files_df: DataFrame) -> DataFrame:
    """Convert the output of Spark's ``binaryFile`` source to the file table schema."""
    return binary_files_df.selectExpr(
        "path AS file_path",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS modified_at",
        "content",
    )


def _read_parquet_table(
    spark: SparkSession, path: str, table: TableSpec, state: Hashable, spread: bool
) -> DataFrame:
    schema = _get_parquet_schema(spark, path, state)
    if missing := [name for name in table.required if name not in schema.names]:
        raise InputError(f"{path} lacks the column(s) {', '.join(missing)}")
    scan_df = spark.read.schema(schema).parquet(path)
    return (_repartition_small_scan(scan_df) if spread else scan_df).selectExpr(
        *(
            f"CAST({identifier(column)} AS {data_type}) AS {identifier(column)}"
            for column, data_type in table.types.items()
            if column in schema.names
        )
    )


def _read_csv_table(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    required, optional = (
        list(map(table.header, columns)) for columns in (table.required, table.optional)
    )
    raw_df = read_csv(spark, path, required, optional, table.csv_encoding)
    cast_exprs = {
        column: cast_cell(identifier(table.header(column)), data_type)
        for column, data_type in table.types.items()
        if table.header(column) in raw_df.columns
    }
    return raw_df.select(*named_columns(**cast_exprs))


def _read_workbook_table(files_df: DataFrame, table: TableSpec) -> DataFrame:
    raw_df, rejected_df = scan_workbooks(files_df, table)
    if first_rejected := rejected_df.first():
        raise InputError(f"{first_rejected.file_path}: {first_rejected.reason}")
    return raw_df.select(
        *named_columns(
            **{
                name: cast_cell(identifier(name), table.types[name])
                for name in table.required
            }
        )
    )


@functools.lru_cache(maxsize=256)
def _get_parquet_schema(spark: SparkSession, path: str, state: Hashable) -> StructType:
    """Return the Parquet schema, cached per file listing state because reading a footer triggers a Spark job."""
    return spark.read.parquet(path).schema


def _repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a small table if that at least doubles its task count. Larger tables are never shuffled here."""
    size_bytes = get_plan_size_bytes(scan_df)
    num_tasks = min(
        size_bytes // _REPARTITION_BYTES_PER_TASK,
        scan_df.sparkSession.sparkContext.defaultParallelism,
    )
    if (
        size_bytes not in _REPARTITION_SIZE_RANGE
        or num_tasks < 2 * size_bytes / _SCAN_BYTES_PER_TASK
    ):
        return scan_df
    return scan_df.repartition(
        num_tasks, expr(f"_metadata.row_index DIV {_REPARTITION_CHUNK_ROWS}")
    )
