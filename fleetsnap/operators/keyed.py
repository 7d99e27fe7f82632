"""Join, deduplicate, filter and repartition rows by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    shiftright,
    struct,
    xxhash64,
)

from fleetsnap.workspace import materialize_and_count

_TASKS_PER_CORE = 3
_MAX_BROADCAST_DIGESTS = 1 << 20


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both inputs come directly from a shuffle and no later step
    relies on the join's partitioning. A plain join adjacent to an aggregation on the same key fails both conditions.
    Null-safe join keys get their own shuffle, so the split applies unless an input is itself a null-safe join on the
    same keys. Spark broadcasts ``lookup_df`` only if it estimates it to be small enough.
    """
    keys = [keys] if isinstance(keys, str) else keys
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Each task keeps one row per key before the shuffle."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*")


def prefilter_by_range(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``df`` to a few ranges covering the ``column`` values in ``reference_df``. False positives are possible.

    The filter is pushed down, so for a timestamp or increasing id, file statistics skip history and cost scales with new rows.
    """
    bounds = F.min(column).alias("low"), F.max(column).alias("high")
    ranges = reference_df.agg(*bounds).toArrow().to_pylist()
    low, high = ranges[0].values()
    if isinstance(low, int):
        # Ids may come from widely separated sequences. Split their span into about 32 buckets, each with tighter bounds.
        bucket = shiftright(column, max(0, (high - low).bit_length() - 5))
        ranges = reference_df.groupBy(bucket).agg(*bounds).toArrow().to_pylist()
    return df.filter(
        reduce(
            or_, (col(column).between(lit(r["low"]), lit(r["high"])) for r in ranges)
        )
    )


def with_request_counts(
    df: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` filtered to the requested ``keys``, and ``requests``, both with the key's request count as ``demand``.

    Keys are matched by a 64-bit digest, so hash collisions may cause false positives. Up to about a million digests are
    broadcast, in which case unmatched rows are never shuffled.
    """
    df, requests = (
        side.withColumn("_digest", xxhash64(*keys)) for side in (df, requests)
    )
    request_counts, n_digests = materialize_and_count(
        requests.groupBy("_digest").agg(count("*").alias("demand"))
    )
    if n_digests <= _MAX_BROADCAST_DIGESTS:
        request_counts = broadcast(request_counts)
    df, requests = (
        skew_safe_join(side, request_counts, "_digest", "inner").drop("_digest")
        for side in (df, requests)
    )
    return df, requests


def prefilter_by_keys(
    df: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the ``keys`` in ``requests``, allowing false positives. Use before shuffling or hashing large rows."""
    return with_request_counts(df, requests, keys)[0].drop("demand")


def _get_num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_cores, min(shuffle_partitions, _TASKS_PER_CORE * n_cores))


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy rows, which Spark's size-based partitioning would put in a single task."""
    return df.repartition(_get_num_partitions(df), *keys)


def range_repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_for_compute``, but with sorted range partitions of roughly equal size. Reads ``df`` twice."""
    return df.repartitionByRange(_get_num_partitions(df), *keys).sortWithinPartitions(
        *keys
    )
