"""Compare clusters by their current library sets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, explode, size

from fleetsnap.operators.itemsets import frequent_itemsets
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.operators.similarity import set_digest, find_similar_pairs
from fleetsnap.operators.snapshots import get_current_libraries
from fleetsnap.workspace import checkpoint


def group_identical_clusters(documents: DataFrame) -> DataFrame:
    """Group clusters with identical library sets, labeling each with its group's smallest cluster id and size."""
    clusters = get_current_libraries(documents).select(
        "cluster_id",
        size("libraries").cast("bigint").alias("n_libraries"),
        set_digest("libraries").alias("digest"),
    )
    groups = clusters.groupBy("digest").agg(
        F.min("cluster_id").alias("group_id"), count("*").alias("group_size")
    )
    return skew_safe_join(clusters, groups, "digest").drop("digest")


def find_similar_cluster_pairs(
    documents: DataFrame, threshold: Fraction = Fraction(4, 5), min_libraries: int = 5
) -> DataFrame:
    """Return cluster pairs whose library sets have Jaccard similarity >= ``threshold``, with no false negatives."""
    clusters = (
        get_current_libraries(documents)
        .filter(size("libraries") >= min_libraries)
        .toDF("id", "items")
    )
    return find_similar_pairs(clusters, threshold).withColumnsRenamed(
        {"id_a": "cluster_a", "id_b": "cluster_b"}
    )


def find_frequent_bundles(
    documents: DataFrame,
    max_size: int = 4,
    min_clusters: int = 3,
    min_support: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Return frequent itemsets of 2 to ``max_size`` libraries, treating each cluster as a basket."""
    clusters = checkpoint(get_current_libraries(documents))
    n_clusters = clusters.count()
    basket_items = clusters.select(
        col("cluster_id").alias("basket"), explode("libraries").alias("item")
    )
    bundles = frequent_itemsets(
        basket_items, max(min_clusters, math.ceil(min_support * n_clusters)), max_size
    )
    return bundles.select(
        array_join("items", "\n").alias("bundle"),
        size("items").alias("n_libraries"),
        col("n_baskets").alias("n_clusters"),
        (col("n_baskets") / n_clusters).alias("support"),
    )
