"""Recommend libraries to preinstall using MinHash collaborative filtering (Das et al., 2007).

Each hash function assigns a cluster to a peer group keyed by its library with the minimum hash, so clusters that share
more libraries are more likely to share a group. A library is scored by its frequency among a cluster's peers. The cost
is linear in the number of entries, with no pairwise comparison of clusters or libraries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.operators.snapshots import get_current_libraries
from fleetsnap.workspace import checkpoint

N_HASHES = 8
# Added to the group size so that a single peer in a small group cannot produce a high score.
PEER_GROUP_SMOOTHING = 5
# Libraries below this share of a group are dropped as noise. Also caps its candidates at 20 times the mean list length.
MIN_SHARE = 0.05
# Fleet-wide popularity only breaks ties and acts as a fallback when peers yield too few recommendations.
POPULARITY_WEIGHT = 0.01


def _minhash_bucket(seed: int) -> Column:
    hashed = transform(
        "libraries",
        lambda library: struct(xxhash64(lit(seed), library), library.alias("text")),
    )
    return xxhash64(array_min(hashed)["text"])


def _score_by_peers(clusters: DataFrame) -> DataFrame:
    group_ids = array_distinct(array(*map(_minhash_bucket, range(N_HASHES))))
    members = clusters.withColumn("group", explode(group_ids))
    group_sizes = (
        members.groupBy("group").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    library_counts = (
        members.select("group", explode("libraries").alias("library"))
        .groupBy("group", "library")
        .count()
    )
    group_scores = (
        skew_safe_join(library_counts, group_sizes, "group", "inner")
        .withColumn("score", col("count") / (col("size") + PEER_GROUP_SMOOTHING))
        .filter((col("score") >= MIN_SHARE) & (col("count") < col("size")))
    )
    candidates = skew_safe_join(members, group_scores, "group", "inner").filter(
        ~array_contains("libraries", col("library"))
    )
    return candidates.select("cluster_id", "library", "score")


def _score_by_popularity(clusters: DataFrame, top_k: int) -> DataFrame:
    """Score each cluster's ``top_k`` most popular missing libraries, which always rank in the top ``size + top_k``."""
    max_libraries = clusters.agg(F.max(size("libraries"))).first()[0] or 0
    library_counts = (
        clusters.select(explode("libraries").alias("library"))
        .groupBy("library")
        .count()
    )
    ranked = library_counts.select((-col("count")).alias("rank"), "library")
    top_libraries = ranked.orderBy("rank", "library").limit(max_libraries + top_k)
    ranking = top_libraries.agg(
        sort_array(collect_list(struct("rank", "library")))["library"]
    ).scalar()
    candidates = F.slice(
        array_except(F.slice(ranking, 1, size("libraries") + top_k), "libraries"),
        1,
        top_k,
    )
    return clusters.select(
        "cluster_id", posexplode(candidates).alias("index", "library")
    ).select(
        "cluster_id", "library", (POPULARITY_WEIGHT / (col("index") + 1)).alias("score")
    )


def recommend(documents: DataFrame, top_k: int = 5) -> DataFrame:
    """For each cluster with libraries, return the ``top_k`` best-scoring ones that it lacks and another cluster has."""
    clusters = checkpoint(get_current_libraries(documents))
    rank_window = Window.partitionBy("cluster_id").orderBy(desc("score"), "library")
    return (
        _score_by_peers(clusters)
        .union(_score_by_popularity(clusters, top_k))
        .repartition("cluster_id")
        .groupBy("cluster_id", "library")
        .agg(F.round(F.sum("score") / N_HASHES, 9).alias("score"))
        .select(
            "cluster_id",
            row_number().over(rank_window).alias("place"),
            "library",
            "score",
        )
        .filter(col("place") <= top_k)
    )
