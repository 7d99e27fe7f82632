"""An exact self-join of sets by Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    col,
    collect_list,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    size,
    to_json,
    unhex,
    xxhash64,
)

from fleetsnap.operators.keyed import skew_safe_join, repartition_for_compute
from fleetsnap.workspace import checkpoint

BLOCK_SIZE = 500


def set_digest(sorted_items: Column | str) -> Column:
    """Hash a sorted set to a fixed-width key that can be shuffled instead of the full set."""
    return unhex(sha2(to_json(sorted_items), 256))


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return (
        count.cast("bigint") * threshold.denominator
        >= total.cast("bigint") * threshold.numerator
    )


def _assign_block(column: str, n_blocks_col: str) -> Column:
    return pmod(xxhash64(column), col(n_blocks_col))


def _explode_blocks(n_blocks_col: str) -> Column:
    return explode(sequence(lit(0), col(n_blocks_col) - 1))


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{column}_{suffix}" for column in df.columns))


def _generate_candidate_pairs(
    sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return pairs of distinct sets that pass the prefix, length and positional filters (Xiao et al., 2008).

    With items sorted by ascending frequency, two similar sets must share an item in their prefixes. Frequent items sort
    last, so they generate no candidates. The sets for each item are split into blocks that join in separate tasks.
    """
    min_overlap_ratio = threshold / (1 + threshold)
    items = sets.select(
        "digest", size("items").alias("size"), explode("items").alias("item")
    )
    frequency_window = Window.partitionBy("digest").orderBy("count", "item")
    prefixes = checkpoint(
        skew_safe_join(items, items.groupBy("item").count(), "item", "inner")
        .withColumn("remaining", col("size") - row_number().over(frequency_window) + 1)
        .filter(
            (col("count") > 1)
            & _meets_threshold(col("remaining"), threshold, col("size"))
        )
        .drop("count")
    )
    index_prefixes = prefixes.filter(
        _meets_threshold(col("remaining"), 2 * min_overlap_ratio, col("size"))
    )
    block_counts = index_prefixes.groupBy("item").agg(
        ceil(F.count("*") / block_size).alias("n_blocks")
    )
    index_side = skew_safe_join(
        index_prefixes, block_counts, "item", "inner"
    ).withColumn("block", _assign_block("digest", "n_blocks"))
    probe_side = skew_safe_join(prefixes, block_counts, "item", "inner").withColumn(
        "block", _explode_blocks("n_blocks")
    )
    join_conditions = [
        col("item_a") == col("item_b"),
        col("block_a") == col("block_b"),
        (col("size_a") < col("size_b"))
        | ((col("size_a") == col("size_b")) & (col("digest_a") < col("digest_b"))),
        _meets_threshold(
            least("remaining_a", "remaining_b"),
            min_overlap_ratio,
            col("size_a") + col("size_b"),
        ),
    ]
    a = _suffix_columns(repartition_for_compute(index_side, "item", "block"), "a")
    b = _suffix_columns(repartition_for_compute(probe_side, "item", "block"), "b")
    return a.join(b, join_conditions).select("digest_a", "digest_b").distinct()


def find_similar_pairs(
    df: DataFrame, threshold: Fraction, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``(id_a, id_b, n_shared, similarity)`` for every pair at or above ``threshold``, with ``id_a < id_b``.

    ``df`` must have one ``(id, items)`` row per id, with sorted, distinct items. Identical sets are deduplicated before
    comparison and expanded back to id pairs, block by block, only for the final result.
    """
    df = checkpoint(df.withColumn("digest", set_digest("items")))
    distinct_sets = checkpoint(
        df.groupBy("digest").agg(
            first("items").alias("items"),
            F.count("*").alias("n_ids"),
            ceil(F.count("*") / block_size).alias("n_blocks"),
        )
    )
    self_pairs = distinct_sets.filter(col("n_ids") > 1).selectExpr(
        "digest AS digest_a", "digest AS digest_b"
    )
    pairs = _generate_candidate_pairs(distinct_sets, threshold, block_size).union(
        self_pairs
    )
    for side in "ab":
        pairs = skew_safe_join(
            pairs, _suffix_columns(distinct_sets, side), f"digest_{side}"
        )
    union_size = size("items_a") + size("items_b") - col("n_shared")
    pairs = (
        pairs.withColumn(
            "n_shared", size(array_intersect("items_a", "items_b")).cast("bigint")
        )
        .filter(_meets_threshold(col("n_shared"), threshold, union_size))
        .withColumn("similarity", col("n_shared") / union_size)
    )

    id_blocks = (
        skew_safe_join(
            df.select("id", "digest"),
            distinct_sets.select("digest", "n_blocks"),
            "digest",
        )
        .groupBy("digest", _assign_block("id", "n_blocks").alias("block"))
        .agg(collect_list("id").alias("ids"))
    )
    for side in "ab":
        pairs = pairs.withColumn(f"block_{side}", _explode_blocks(f"n_blocks_{side}"))
        pairs = skew_safe_join(
            pairs,
            _suffix_columns(id_blocks, side),
            [f"digest_{side}", f"block_{side}"],
            "inner",
        )
    return (
        repartition_for_compute(
            pairs.select("ids_a", "ids_b", "n_shared", "similarity"),
            array_min("ids_a"),
            array_min("ids_b"),
        )
        .select(explode("ids_a").alias("a"), "ids_b", "n_shared", "similarity")
        .select("a", explode("ids_b").alias("b"), "n_shared", "similarity")
        .filter((col("similarity") < 1) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("id_a"),
            greatest("a", "b").alias("id_b"),
            "n_shared",
            "similarity",
        )
    )
