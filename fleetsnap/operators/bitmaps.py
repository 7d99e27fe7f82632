"""Exact distinct counts of dense integers, such as list positions, using bitmaps of 64-bit words.

One word replaces up to 64 rows in a shuffle. Bitwise OR is idempotent, so duplicate rows and replayed batches need no
separate deduplication step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    when,
)


def to_bitmaps(
    df: DataFrame, keys: Sequence[str], value_col: str, **conditions: Column
) -> DataFrame:
    """Build one bitmap column per named condition, encoding the matching ``value_col`` values per key and ``word``."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), col(value_col).bitwiseAND(63).cast("int")
    )
    bitmap_aggs = (
        bit_or(when(condition, bit_mask).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return df.groupBy(*keys, shiftright(value_col, 6).alias("word")).agg(*bitmap_aggs)


def _get_bitmap_columns(bitmaps: DataFrame, keys: Sequence[str]) -> list[str]:
    return [column for column in bitmaps.columns if column not in (*keys, "word")]


def merge_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge bitmaps from multiple batches with bitwise OR."""
    return bitmaps.groupBy(*keys, "word").agg(
        *(bit_or(name).alias(name) for name in _get_bitmap_columns(bitmaps, keys))
    )


def count_set_bits(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cardinality of each bitmap column per key."""
    return bitmaps.groupBy(*keys).agg(
        *(
            F.sum(bit_count(name)).alias(name)
            for name in _get_bitmap_columns(bitmaps, keys)
        )
    )
