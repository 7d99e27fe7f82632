"""Group clusters into library usage profiles, using k-means over the fleet's common libraries."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    sort_array,
    sqrt,
    struct,
)

from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.operators.snapshots import get_current_libraries
from fleetsnap.workspace import checkpoint


def _assign_profiles(
    clusters: DataFrame, vocabulary: list[str], n_profiles: int, n_starts: int
) -> DataFrame:
    if not vocabulary:
        return clusters.withColumn("profile", lit(0))
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="common", outputCol="indicators"
    )
    vectors = checkpoint(
        Normalizer(inputCol="indicators", outputCol="features").transform(
            vectorizer.transform(clusters)
        )
    )
    kmeans = KMeans(k=n_profiles, maxIter=100, predictionCol="profile")
    models = (kmeans.setSeed(seed).fit(vectors) for seed in range(n_starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("indicators", "features")


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Compute the squared distance from each unit vector x to its profile's centroid m as 1 - 2 dot(x, m) + |m|^2."""
    weight = 1 / sqrt(size("common"))
    weight_sums = (
        assignments.select(
            "profile", weight.alias("weight"), explode("common").alias("library")
        )
        .groupBy("profile", "library")
        .agg(F.sum("weight").alias("total"), F.sum(col("weight") ** 2).alias("squares"))
    )
    # Each member's squared weights sum to 1, so the total equals the profile's member count.
    profile_stats = weight_sums.groupBy("profile").agg(
        map_from_entries(collect_list(struct("library", "total"))).alias("totals"),
        F.sum(col("total") ** 2).alias("norm"),
        F.round(F.sum("squares")).alias("size"),
    )
    dot_product = weight * aggregate(
        "common", lit(0.0), lambda acc, library: acc + col("totals")[library]
    )
    squared_distance = (
        1 - 2 * dot_product / col("size") + col("norm") / col("size") ** 2
    )
    # Safe to broadcast: one row per profile, each bounded by the vocabulary size.
    return assignments.join(broadcast(profile_stats), "profile").select(
        "cluster_id",
        size("common").cast("bigint").alias("n_common"),
        "profile",
        greatest(squared_distance, lit(0.0)).alias("distance"),
    )


def learn_profiles(
    documents: DataFrame,
    n_profiles: int = 8,
    min_share: Fraction = Fraction(1, 100),
    n_starts: int = 2,
) -> DataFrame:
    """Return the ``profile`` and squared centroid distance of each cluster that has a common library.

    A library is common if at least two clusters and ``min_share`` of the fleet have it, which bounds the vocabulary at
    (mean list length / ``min_share``) regardless of fleet size. The lowest-cost model of ``n_starts`` runs is used.
    """
    current_libraries = checkpoint(get_current_libraries(documents))
    cluster_libraries = current_libraries.select(
        "cluster_id", explode("libraries").alias("library")
    )
    common_libraries = (
        cluster_libraries.groupBy("library")
        .count()
        .filter(
            col("count") >= max(2, math.ceil(min_share * current_libraries.count()))
        )
    )
    vocabulary = sorted(row["library"] for row in common_libraries.collect())
    in_vocabulary = skew_safe_join(
        cluster_libraries, common_libraries, "library", "semi"
    )
    clusters = in_vocabulary.groupBy("cluster_id").agg(
        sort_array(collect_list("library")).alias("common")
    )
    return _with_centroid_distance(
        _assign_profiles(clusters, vocabulary, n_profiles, n_starts)
    )
