"""Ordered window operations that scale to groups of any size.

A plain window function sorts a whole group in one task. These operators range-partition rows by key and sort order,
run the window within each partition, and use per-partition summaries to carry results across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.workspace import checkpoint


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to keep them stable when the result is read twice.
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_partition_carry(
    df: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    carry_aggs: Mapping[str, Column],
) -> DataFrame:
    preceding_window = _preceding_rows_window(keys, ["_slice"])
    carry_values = summaries.select(
        "_slice",
        *keys,
        count("*").over(preceding_window).alias("_earlier"),
        struct(
            *(
                agg.over(preceding_window).alias(name)
                for name, agg in carry_aggs.items()
            )
        ).alias("_carry"),
    )
    # Safe to broadcast: only a partition's first group can continue from an earlier one, so there are fewer rows than partitions.
    continued_groups = carry_values.filter(col("_earlier") > 0).drop("_earlier")
    return skew_safe_join(df, broadcast(continued_groups), ["_slice", *keys])


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add a column per named expression with its running sum within the group, including the current row."""
    partitioned = _range_partition(df, keys, order_by)
    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
    )
    partition_totals = partitioned.groupBy("_slice", *keys).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    with_carry = _join_partition_carry(
        local_sums, partition_totals, keys, {name: F.sum(name) for name in exprs}
    )
    running_sums = {
        name: col(name) + coalesce(col("_carry")[name], lit(0)) for name in exprs
    }
    return with_carry.withColumns(running_sums).drop("_slice", "_carry")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group."""
    return with_running_sums(df, keys, order_by, **{name: lit(1)})


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add column ``name`` with the last non-null value of ``column`` among the group's preceding rows."""
    partitioned = _range_partition(df, keys, order_by)
    local_values = partitioned.withColumn(
        name,
        last(column, ignorenulls=True).over(
            _preceding_rows_window(["_slice", *keys], order_by)
        ),
    )
    last_non_null = max_by(column, when(col(column).isNotNull(), struct(*order_by)))
    partition_last_values = partitioned.groupBy("_slice", *keys).agg(
        last_non_null.alias(name)
    )
    with_carry = _join_partition_carry(
        local_values, partition_last_values, keys, {name: last(name, ignorenulls=True)}
    )
    return with_carry.withColumn(name, coalesce(name, col("_carry")[name])).drop(
        "_slice", "_carry"
    )


def as_of(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_id_col: str,
    *,
    inclusive: bool,
) -> DataFrame:
    """As-of join: add to each probe row the id of its key's latest event before ``time_col``, or at it if ``inclusive``.

    Ties between events are broken by ``event_id_col``. Both inputs are unioned into one timeline to avoid a range join.
    Probe rows with the same timestamp are ordered by a hash of their columns, so they can be split across partitions.
    """
    events = (
        events.select(key, time_col, col(event_id_col).alias("_event"))
        .distinct()
        .withColumn("_turn", lit(0))
    )
    probes = probes.withColumns(
        {"_turn": lit(1 if inclusive else -1), "_probe": xxhash64(*probes.columns)}
    )
    timeline = probes.unionByName(events, allowMissingColumns=True)
    forward_filled = with_previous_value(
        timeline, [key], [time_col, "_turn", "_event", "_probe"], "_event", event_id_col
    )
    return forward_filled.filter(col("_turn") != 0).drop("_turn", "_event", "_probe")
