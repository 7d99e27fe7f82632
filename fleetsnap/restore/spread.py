"""Trace how libraries propagate between clusters through restores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from fleetsnap.audit.messages import RESTORE_STARTED
from fleetsnap.functions.dates import utc_midnight
from fleetsnap.operators.graphs import connected_components, find_tree_roots
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.operators.ordered import as_of


def trace_lineage(import_log: DataFrame) -> DataFrame:
    """Trace each logged restore back to the root restore that introduced its libraries.

    A restore's parent is the latest earlier restore to its source cluster that was logged before the backup date (UTC).
    """
    restores = (
        import_log.filter(col("message") == RESTORE_STARTED)
        .selectExpr(
            "unique_identifier AS node",
            "record_timestamp",
            "source_cluster",
            "target_cluster",
            "import_date",
        )
        .dropna()
        .distinct()
    )
    cutoff = least("record_timestamp", utc_midnight(col("import_date")))
    children = restores.select(
        "node", col("source_cluster").alias("cluster"), cutoff.alias("at")
    )
    parents = restores.selectExpr(
        "node AS parent", "target_cluster AS cluster", "record_timestamp AS at"
    )
    forest = find_tree_roots(
        as_of(children, parents, "cluster", "at", "parent", inclusive=False)
    )
    origins = restores.selectExpr("node AS root", "source_cluster AS origin_cluster")
    return skew_safe_join(forest, origins, "root").selectExpr(
        "node AS restore_id",
        "parent AS parent_id",
        "root AS root_id",
        "origin_cluster",
        "depth",
    )


def find_cluster_families(requests: DataFrame) -> DataFrame:
    """Find the connected components of the restore request graph, labeling each by its minimum cluster name."""
    requests = requests.selectExpr(
        "source_cluster AS left", "target_cluster AS right"
    ).dropna()
    request_counts = requests.groupBy(col("left").alias("node")).count()
    members = connected_components(requests.distinct())
    families = (
        members.join(request_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("family"),
            count("*").alias("family_size"),
            F.sum("count").alias("n_requests"),
        )
    )
    return (
        skew_safe_join(members, families, "component")
        .withColumnRenamed("node", "cluster_name")
        .drop("component")
    )
