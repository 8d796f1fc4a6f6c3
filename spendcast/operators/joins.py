"""Skew-tolerant joins between a large table and a lookup table."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, least, xxhash64

from spendcast.functions.sql import (
    identifier,
    quote_identifiers,
    named_columns,
    with_columns,
)
from spendcast.session import setting, get_shuffle_partitions, splits_of_at_most
from spendcast.sources.sizes import (
    get_broadcast_threshold,
    estimate_decoded_bytes,
    estimate_num_tasks,
    with_size_estimate,
)
from spendcast.sources.staging import materialize_with_metrics

# The sample only decides which keys are salted; all rows are always joined.
_HOT_KEY_SAMPLE_FRACTION = 0.02
# Salts can hash to the same partition; using many small salt buckets evens out the load.
_SALTS_PER_PARTITION = 8
# Salting a key's lookup rows replicates its rows on the other side, which only pays off for buckets of this size.
_LOOKUP_ROWS_PER_PARTITION = 10_000
# The Bloom filter uses one 64-bit word per few lookup rows. Each word is broadcast as a separate row.
_LOOKUP_BYTES_PER_WORD = 512
_BROADCAST_BYTES_PER_WORD = 64
# A hash takes several times more space in the aggregation hash table than its whole row does on disk.
_STORED_BYTES_PER_COUNT = 16 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    right_aliases = {
        key: f"_right_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    condition = " AND ".join(
        f"{identifier(key)} <=> {identifier(alias)}"
        for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the decoded rows are within what ``spark.sql.autoBroadcastJoinThreshold`` allows."""
    return estimate_decoded_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    many: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on a null-safe ``key``; ``how`` is inner, left, semi or anti.

    If the lookup's decoded size is within the broadcast threshold, it is broadcast and ``rows`` is not
    shuffled. Otherwise both sides are shuffled. Each hot key is then salted across a number of tasks
    proportional to its share of the rows, and only the lookup rows for hot keys are replicated.

    The salt is derived from the ``spread_by`` columns and, to spread exact duplicates, the input partition ID.
    Neither is random or depends on row order, so a retried task sends each row to the same partition.

    Hot keys are detected by sampling ``rows``, or ``like`` if given. A streaming DataFrame cannot be sampled,
    so it is only salted when ``like`` is provided.

    Set ``many`` if the lookup may be skewed too. Its hot keys are then salted as well, and each salt bucket
    is joined to all rows with that key. This is only supported for inner joins.
    """
    if many and how != "inner":
        raise ValueError("only an inner join can split its lookup")
    lookup_bytes = estimate_decoded_bytes(lookup)
    threshold = get_broadcast_threshold(rows.sparkSession)
    if lookup_bytes <= threshold:
        return join_null_safe(rows, broadcast(lookup), key, how)
    hot_keys = _find_hot_keys(rows if like is None else like, key)
    lookup_hot_keys = many and _find_hot_keys(lookup, key, _LOOKUP_ROWS_PER_PARTITION)
    salt_cols = []
    if lookup_hot_keys:
        lookup, rows = _split(
            lookup, rows, lookup_hot_keys, key, lookup.columns, "_part"
        )
        salt_cols.append("_part")
    if hot_keys:
        rows, lookup = _split(rows, lookup, hot_keys, key, spread_by, "_salt")
        salt_cols.append("_salt")
    # If each lookup partition is within the threshold, a shuffled hash join avoids sorting the rows. Without
    # either hint, Spark would use the on-disk size and might still choose a broadcast join.
    strategy = (
        "shuffle_hash"
        if lookup_bytes <= threshold * get_shuffle_partitions(rows.sparkSession)
        else "merge"
    )
    return join_null_safe(rows, lookup.hint(strategy), [key, *salt_cols], how).drop(
        *salt_cols
    )


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop most unmatched rows before a shuffled inner ``join_lookup``, without dropping any matching row.

    Each lookup key sets three bits in one word of a Bloom filter. The filter is capped at the broadcast
    threshold, so a very large lookup only raises the false positive rate.
    """
    lookup_bytes = estimate_decoded_bytes(lookup)
    threshold = get_broadcast_threshold(rows.sparkSession)
    num_words = min(
        lookup_bytes // _LOOKUP_BYTES_PER_WORD, threshold // _BROADCAST_BYTES_PER_WORD
    )
    if lookup_bytes <= threshold or num_words < 1 or rows.isStreaming:
        return rows
    key_hash = f"xxhash64({identifier(key)})"
    word_index = f"shiftrightunsigned({key_hash}, 18) % {num_words}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = lookup.groupBy(*named_columns(_word=word_index)).agg(
        *named_columns(_bits=f"bit_or({bit_mask})")
    )
    return rows.join(
        broadcast(bloom_df),
        expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0"),
    ).drop(*bloom_df.columns)


def filter_duplicate_candidates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep all rows that are duplicates on ``columns`` (null-safe), plus false positives from hash collisions.

    The input is scanned twice: to count the hashes, and to select the rows whose hash occurs more than once. If there
    are too many hashes to broadcast, they are joined as in ``join_lookup``, with hot keys taken from the counts
    instead of a sample.
    """
    spark = rows.sparkSession
    hashed_df = with_columns(rows, _hash=f"xxhash64({quote_identifiers(columns)})")
    counts, metrics = _count_duplicate_keys(hashed_df, "_hash")
    size_bytes = metrics["keys"] * _BROADCAST_BYTES_PER_WORD
    num_partitions = get_shuffle_partitions(spark)
    duplicate_hashes = with_size_estimate(counts.select("_hash"), lambda: size_bytes)
    if fits_broadcast(duplicate_hashes):
        return hashed_df.join(broadcast(duplicate_hashes), "_hash", "left_semi").drop(
            "_hash"
        )
    partition_load = num_partitions * col("count") / metrics["copies"]
    hot_keys = counts.filter(partition_load > 0.5).select(
        xxhash64("_hash").alias("_hot_key"),
        ceil(_SALTS_PER_PARTITION * partition_load).alias("_salts"),
    )
    candidates, salted_hashes = _split(
        bloom_prefilter(hashed_df, duplicate_hashes, "_hash"),
        duplicate_hashes,
        hot_keys,
        "_hash",
        ["_hash"],
        "_salt",
    )
    strategy = (
        "shuffle_hash"
        if size_bytes <= get_broadcast_threshold(spark) * num_partitions
        else "merge"
    )
    return candidates.join(
        salted_hashes.hint(strategy), ["_hash", "_salt"], "left_semi"
    ).drop("_hash", "_salt")


def union_results(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def _count_duplicate_keys(rows: DataFrame, key: str) -> tuple[DataFrame, dict]:
    """Return the ``count`` of each duplicated key, with metrics for the number of such ``keys`` and their rows (``copies``).

    Key-only rows are so narrow that Spark, which sizes partitions by shuffle bytes, would assign a task more
    keys than fit in memory.
    """
    spark = rows.sparkSession
    with (
        splits_of_at_most(spark, _STORED_BYTES_PER_COUNT),
        setting(
            spark,
            "spark.sql.shuffle.partitions",
            estimate_num_tasks(rows, _STORED_BYTES_PER_COUNT),
        ),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        return materialize_with_metrics(
            rows.groupBy(key).count().filter("count > 1"),
            keys="count(*)",
            copies="sum(count)",
        )


def _find_hot_keys(
    rows: DataFrame, key: str, rows_per_salt: int = 1
) -> DataFrame | None:
    """Return the hash and salt count of every key that would fill more than half a shuffle partition.

    This keeps the number of hot keys below twice the partition count, regardless of the data.
    """
    if rows.isStreaming:
        return None
    sample = rows.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).selectExpr(
        f"xxhash64({identifier(key)}) AS _hot_key"
    )
    counts = sample.groupBy("_hot_key").count()
    partition_load = (
        get_shuffle_partitions(rows.sparkSession)
        * col("count")
        / counts.agg(F.sum("count")).scalar()
    )
    num_salts = ceil(
        least(
            _SALTS_PER_PARTITION * partition_load,
            col("count") / _HOT_KEY_SAMPLE_FRACTION / rows_per_salt,
        )
    )
    hot_keys = counts.filter((partition_load > 0.5) & (num_salts > 1)).select(
        "_hot_key", num_salts.alias("_salts")
    )
    hot_keys, metrics = materialize_with_metrics(hot_keys, keys="count(*)")
    return hot_keys if metrics["keys"] else None


def _split(
    dealt: DataFrame,
    repeated: DataFrame,
    hot: DataFrame,
    key: str,
    spread_by: Sequence[str],
    salt: str,
) -> tuple[DataFrame, DataFrame]:
    """Add the ``salt`` column to both sides: hot-key rows get one salt in ``dealt`` and are replicated per salt in ``repeated``."""

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = rows.join(
            broadcast(hot), expr(f"xxhash64({identifier(key)}) = _hot_key"), "left"
        )
        return with_columns(joined_df, **{salt: salt_expr}).drop("_hot_key", "_salts")

    salt_hash = f"bigint(hash({quote_identifiers(spread_by)})) + spark_partition_id()"
    return (
        add_salt(dealt, f"pmod({salt_hash}, coalesce(_salts, 1))"),
        add_salt(repeated, "explode(sequence(0, coalesce(_salts, 1) - 1))"),
    )
