"""Frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit: three identical baskets of forty items would produce 2^40 itemsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from fleetsnap.operators.keyed import skew_safe_join, repartition_for_compute
from fleetsnap.workspace import checkpoint, materialize_and_count


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each item of ``rest`` in turn, keeping the items after it as the new ``rest``.

    The results are repartitioned, since a widely shared basket would otherwise be expanded entirely in one task.
    """
    extended = projected.select("*", posexplode("rest").alias("index", "item")).select(
        concat("prefix", array("item")).alias("prefix"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "weight",
    )
    repartitioned = repartition_for_compute(
        extended.filter(size("rest") > 0), "prefix", "rest"
    )
    return checkpoint(
        repartitioned.groupBy("prefix", "rest").agg(F.sum("weight").alias("weight"))
    )


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return ``(items, n_baskets)`` for sorted itemsets of size 2 to ``max_size`` in at least ``min_baskets`` baskets.

    ``basket_items`` must have distinct ``(basket, item)`` rows. Infrequent items are pruned and identical baskets are
    merged first. Only frequent prefixes are then extended, and only by items that were frequent with the shorter prefix.
    Counts are partially aggregated in each task, so an itemset found in most baskets does not cause skew.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .select("item")
    )
    baskets = (
        skew_safe_join(basket_items, frequent_items, "item", "semi")
        .groupBy("basket")
        .agg(collect_list("item").alias("rest"))
    )
    weighted_baskets = baskets.groupBy(sort_array("rest").alias("rest")).agg(
        count("*").alias("weight")
    )
    projected = weighted_baskets.withColumn("prefix", array().cast("array<string>"))

    itemsets_by_size = []
    for _ in range(2, max_size + 1):
        projected = _extend_prefixes(projected)
        support_counts = (
            projected.select("prefix", explode("rest").alias("item"), "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("n_baskets"))
        )
        itemsets, n_itemsets = materialize_and_count(
            support_counts.filter(col("n_baskets") >= min_baskets)
        )
        itemsets_by_size.append(itemsets)
        if n_itemsets == 0:
            break
        extensions = itemsets.groupBy("prefix").agg(
            collect_list("item").alias("extensions")
        )
        projected = skew_safe_join(projected, extensions, "prefix", "inner").select(
            "prefix", array_intersect("rest", "extensions").alias("rest"), "weight"
        )
    return reduce(DataFrame.union, itemsets_by_size).select(
        concat("prefix", array("item")).alias("items"), "n_baskets"
    )
