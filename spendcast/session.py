"""SparkSession builders for the CLI and local development, with configuration and broadcast helpers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def get_cluster_session(app_name: str = "spendcast") -> SparkSession:
    """The session that ``spark-submit`` describes: master, sizes and ``spark.checkpoint.dir`` are its."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local session tuned for many short jobs. These settings do not affect results."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
            "-XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        # The jobs share most of their stages, so a larger codegen cache avoids recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("spendcast")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def splits_of_at_most(spark: SparkSession, stored_bytes: int) -> Iterator[None]:
    """Temporarily cap the file bytes read by each scan task at ``stored_bytes``.

    An equal or lower limit is left unchanged, so overlapping contexts in different threads never restore
    each other's value.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    previous_value = spark.conf.get(conf_key)
    if (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            previous_value
        )
        <= stored_bytes
    ):
        yield
        return
    spark.conf.set(conf_key, stored_bytes)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def broadcast_with_code[Value](
    spark: SparkSession, value: Value
) -> Callable[[], Value]:
    """Broadcast an object together with its code, so executors do not need this package installed.

    Returns a function that tasks call to deserialize the object.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)
