"""Staging of intermediate tables in a directory shared by all executors.

Results used by several steps are written once as Parquet. Unlike caching, this survives executor loss,
truncates the lineage of iterative jobs, and provides accurate on-disk and decoded sizes.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from spendcast.functions.sql import named_columns
from spendcast.session import setting
from spendcast.sources.filesystem import HadoopPath
from spendcast.sources.sizes import decoded_bytes_expr, with_size_estimate

_scope_paths: ContextVar[list[str]] = ContextVar("scope_paths")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="spendcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


@functools.cache
def _get_staging_dir(application_id: str, parent: str) -> str:
    return HadoopPath(SparkSession.active(), parent).make_temporary_child(
        f"staging-{application_id}"
    )


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is deleted when the application or enclosing ``staging_scope`` exits."""
    path = f"{_get_staging_dir(spark.sparkContext.applicationId, get_checkpoint_dir(spark))}/{uuid.uuid4().hex}"
    _scope_paths.get([]).append(path)
    return path


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data staged within the block on exit, so long-running jobs do not fill the disk."""
    token = _scope_paths.set([])
    try:
        yield
    finally:
        for path in _scope_paths.get():
            HadoopPath(spark, path).remove()
        _scope_paths.reset(token)


def materialize(
    rows: DataFrame, read_schema: StructType | None = None, path: str | None = None
) -> DataFrame:
    """Write the rows to staging and return a DataFrame that reads them back, with its decoded size attached.

    For rows that must outlive the current ``staging_scope``, pass a ``path`` obtained earlier from
    ``new_staging_path``.
    """
    path = path or new_staging_path(rows.sparkSession)
    observation = Observation()
    rows.observe(
        observation, *named_columns(bytes=decoded_bytes_expr(rows.schema))
    ).write.parquet(path, compression="zstd")
    staged_df = rows.sparkSession.read.schema(read_schema or rows.schema).parquet(path)
    return with_size_estimate(staged_df, lambda: observation.get["bytes"])


def stage_and_release(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Like ``materialize``, but immediately clean up the upstream shuffle files, which are not read again."""
    with setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(rows, path=path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also collect small ``name="SQL aggregate"`` metrics during the same write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *named_columns(**aggregates))),
        observation.get,
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve the exact partitioning and row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
