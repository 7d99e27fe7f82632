"""Fleet-wide library usage and status metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from fleetsnap.functions.descriptors import canonical, kind_of, value_json
from fleetsnap.functions.json_text import unquote
from fleetsnap.functions.statuses import BUCKETS, FAILED, in_bucket
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.operators.snapshots import (
    classify_entries,
    get_daily_snapshots,
    entries,
    get_latest_documents,
    select_entry_fields,
)
from fleetsnap.sources.file_stores import BackupStore
from fleetsnap.workspace import checkpoint

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14


def flatten(documents: DataFrame) -> DataFrame:
    """Deduplicate documents and return one classified row per library entry."""
    value = col("value")
    decoded_value = when(value.startswith('"'), unquote(value)).when(
        value != "null", value
    )
    return (
        classify_entries(
            select_entry_fields(documents, "library", "status").dropDuplicates(
                ["doc_id"]
            )
        )
        .withColumn("value", value_json(col("descriptor")))
        .withColumns({"value": decoded_value, "exportable": ~in_bucket(FAILED)})
        .select(
            "doc_id",
            "pos",
            "cluster_id",
            "snapshot_date",
            "kind",
            "value",
            "status",
            "is_file",
            "exportable",
        )
    )


def _count_clusters(df: DataFrame, group_col: str) -> DataFrame:
    per_cluster = df.groupBy("cluster_id", group_col).agg(
        bool_or(in_bucket(FAILED)).alias("failing")
    )
    return per_cluster.groupBy(group_col).agg(
        count("*").alias("n_clusters"), count_if("failing").alias("n_failing")
    )


def rank_libraries(documents: DataFrame) -> DataFrame:
    """Return each well-formed library with its current cluster count and its rank within its kind."""
    counts = _count_clusters(
        entries(get_latest_documents(documents, "library", "status")), "library"
    )
    usage = checkpoint(
        counts.withColumn("kind", kind_of(canonical(col("library"))))
    ).dropna(subset=["kind"])

    # Libraries are skewed toward one kind, so derive ranks from a small histogram of counts instead of sorting them.
    preceding_window = (
        Window.partitionBy("kind")
        .orderBy(desc("n_clusters"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        usage.groupBy("kind", "n_clusters")
        .count()
        .select(
            "kind",
            "n_clusters",
            (coalesce(F.sum("count").over(preceding_window), lit(0)) + 1).alias(
                "kind_rank"
            ),
        )
    )
    fleet_share = (
        col("n_clusters") / documents.select(count_distinct("cluster_id")).scalar()
    )
    return skew_safe_join(usage, ranks, ["kind", "n_clusters"]).select(
        "library",
        "kind",
        "n_clusters",
        "n_failing",
        fleet_share.alias("fleet_share"),
        "kind_rank",
    )


def get_referenced_files(documents: DataFrame) -> DataFrame:
    """Return ``(uri, n_clusters, n_failing)`` for each file a cluster currently references, regardless of status."""
    return _count_clusters(
        classify_entries(get_latest_documents(documents, "library", "status")).filter(
            "is_file"
        ),
        "uri",
    )


def match_source_files(documents: DataFrame, source_store: BackupStore) -> DataFrame:
    """Classify each file as ``used``, ``unused`` (stored but unreferenced) or ``dangling`` (referenced but missing)."""
    stored_files = source_store.scan().select(col("path").alias("uri"), "size_bytes")
    state = (
        when(col("size_bytes").isNull(), "dangling")
        .when(col("n_clusters").isNull(), "unused")
        .otherwise("used")
    )
    return (
        get_referenced_files(documents)
        .join(stored_files, "uri", "full")
        .select("uri", state.alias("state"), "n_clusters", "n_failing", "size_bytes")
        .fillna(0, ["n_clusters", "n_failing"])
    )


def roll_up_statuses(documents: DataFrame) -> DataFrame:
    """Count entries by day and kind. ``level`` distinguishes subtotals from the null kind of malformed entries."""
    measures = {
        "n_entries": count("*"),
        **{f"n_{bucket}": count_if(in_bucket(bucket)) for bucket in BUCKETS},
        "n_files": count_if("is_file"),
    }
    # Pre-aggregating per snapshot needs no shuffle and reduces the rows that the cube expands into four grouping sets.
    per_snapshot = (
        classify_entries(get_daily_snapshots(documents, "library", "status"))
        .groupBy("cluster_id", "snapshot_date", "kind")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    level = get(lit(["day_kind", "day", "kind", "total"]), grouping_id().cast("int"))
    return (
        per_snapshot.cube("snapshot_date", "kind")
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in measures),
            count_distinct("cluster_id").alias("n_clusters"),
        )
        .select("level", "snapshot_date", "kind", *measures, "n_clusters")
    )


def estimate_cardinality(documents: DataFrame) -> DataFrame:
    """Estimate distinct libraries and clusters per day and trailing week in one pass, using daily HLL sketches."""
    sketch_columns = {"libraries": "library", "clusters": "cluster_id"}
    daily_sketches = (
        documents.select(
            "snapshot_date",
            "cluster_id",
            explode("library_statuses.library").alias("library"),
        )
        .filter(col("library").isNotNull())
        .groupBy(col("snapshot_date").alias("day"))
        .agg(
            *(
                hll_sketch_agg(xxhash64(column), HLL_PRECISION).alias(name)
                for name, column in sketch_columns.items()
            )
        )
    )
    windowed_sketches = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(6)))
    )
    is_same_day = col("age") == 0
    return (
        windowed_sketches.groupBy(date_add("day", "age").alias("snapshot_date"))
        .agg(
            *(
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(f"day_{name}")
                for name in sketch_columns
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"week_{name}")
                for name in sketch_columns
            ),
        )
        .filter(col("day_libraries").isNotNull())
    )
