"""Reconciliation of an input directory's contents with the files Spark actually reads.

Spark's file sources silently skip zero-byte files, files whose name or directory starts with ``_`` or ``.``,
and files in non-partition subdirectories of a Parquet table. Streams also never reprocess a modified file.
This module reports each such file with one of these reasons:

``empty``    the file has zero bytes
``skipped``  Spark did not open it
``changed``  its size has changed since it was read

Marker, metadata and checksum files created by writers are not input and are never reported.
"""

from __future__ import annotations

import logging
from collections.abc import Hashable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from spendcast.sources.filesystem import HadoopPath, get_input_paths

log = logging.getLogger(__name__)

_METADATA_FILE_PATTERN = (
    r"/(_SUCCESS|_metadata|_common_metadata|\.[^/]*\.crc|_spark_metadata/[^/]*)$"
)
_MODIFIED_AT_EXPR = (
    "CAST(timestamp_millis(modified_ms) AS TIMESTAMP_NTZ) AS modified_at"
)
_MAX_FILES_IN_WARNING = 5


class FileListing:
    """A point-in-time snapshot of the files at or under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, str(path)
        files = HadoopPath(spark, self._path).files()
        self._files = files.filter(
            pc.invert(
                pc.match_substring_regex(files["file_path"], _METADATA_FILE_PATTERN)
            )
        )

    def __len__(self) -> int:
        return len(self._files)

    @property
    def state(self) -> Hashable:
        """A fingerprint that changes when a file is added, removed or rewritten."""
        files = self._files
        return (
            self._path,
            len(files),
            pc.sum(files["bytes"]).as_py(),
            pc.sum(files["modified_ms"]).as_py(),
        )

    def passed_over(self, scan_df: DataFrame) -> DataFrame | None:
        """Return ``file_path``, ``modified_at`` and ``reason`` for files the scan skips, or None if it skips none."""
        if not len(files := self._passed_over(scan_df)):
            return None
        reason_expr = "IF(bytes = 0, 'empty', 'skipped') AS reason"
        return self._spark.createDataFrame(files).selectExpr(
            "file_path", _MODIFIED_AT_EXPR, reason_expr
        )

    def warn_of_passed_over(self, scan_df: DataFrame) -> None:
        """Log a warning with the number of files the scan skips and the first few paths."""
        if len(paths := self._passed_over(scan_df)["file_path"]):
            sample_paths = ", ".join(paths[:_MAX_FILES_IN_WARNING].to_pylist())
            log.warning(
                "%d empty or skipped file(s) under %s are not read: %s",
                len(paths),
                self._path,
                sample_paths,
            )

    def missing_from(self, ingested_df: DataFrame) -> DataFrame:
        """Like ``passed_over``, but compare against a stream's ingestion log of ``file_path`` and ``bytes_read``."""
        reason_expr = "CASE WHEN bytes_read IS NOT NULL THEN 'changed' WHEN bytes = 0 THEN 'empty' ELSE 'skipped' END"
        joined_df = self._spark.createDataFrame(self._files).join(
            ingested_df, "file_path", "left"
        )
        return joined_df.filter("NOT bytes <=> bytes_read").selectExpr(
            "file_path", _MODIFIED_AT_EXPR, f"{reason_expr} AS reason"
        )

    def _passed_over(self, scan_df: DataFrame) -> pa.Table:
        is_scanned = pc.is_in(self._files["file_path"], get_input_paths(scan_df))
        return self._files.filter(
            pc.or_(pc.invert(is_scanned), pc.equal(self._files["bytes"], 0))
        )
