"""Requested versions of repository packages. Version ranges are compared as strings and never resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from fleetsnap.functions.descriptors import (
    REPOSITORY_FIELDS,
    extract_package_name,
    extract_requirement,
)
from fleetsnap.functions.statuses import FAILED, in_bucket
from fleetsnap.operators.snapshots import classify_entries, get_latest_documents


def _variants_per_cluster(documents: DataFrame) -> DataFrame:
    """Collect variants per cluster and package. Groups lie within one document: bounded size, no extra shuffle."""
    return (
        classify_entries(get_latest_documents(documents, "library", "status"))
        .filter(col("kind").isin(*REPOSITORY_FIELDS))
        .withColumn(
            "variant",
            explode(array_compact(array(extract_requirement(col("descriptor"))))),
        )
        .groupBy(
            "cluster_id",
            "kind",
            extract_package_name(col("kind"), col("variant")).alias("package"),
        )
        .agg(
            sort_array(collect_set("variant")).alias("variants"),
            bool_or(in_bucket(FAILED)).alias("any_failed"),
        )
    )


def summarize_version_spread(documents: DataFrame) -> DataFrame:
    """Return each package's cluster count, variant count and most common variant (ties broken lexicographically)."""
    per_variant = (
        _variants_per_cluster(documents)
        .select("kind", "package", posexplode("variants").alias("index", "variant"))
        .groupBy("kind", "package", "variant")
        # Counting a cluster only under its first variant makes the per-package sum a distinct count.
        .agg(
            count("*").alias("n_clusters"), count_if(col("index") == 0).alias("n_first")
        )
    )
    return per_variant.groupBy("kind", "package").agg(
        F.sum("n_first").alias("n_clusters"),
        count("*").alias("n_variants"),
        min_by("variant", struct(-col("n_clusters"), "variant")).alias("top_variant"),
        F.max("n_clusters").alias("n_top_clusters"),
    )


def find_version_conflicts(documents: DataFrame) -> DataFrame:
    """Return packages that have multiple variants on the same cluster."""
    return (
        _variants_per_cluster(documents)
        .filter(size("variants") > 1)
        .select(
            "cluster_id",
            "kind",
            "package",
            size("variants").cast("bigint").alias("n_variants"),
            array_join("variants", "\n").alias("variants"),
            "any_failed",
        )
    )
