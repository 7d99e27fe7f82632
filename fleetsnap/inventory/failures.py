"""Library failure analysis: current failures, failure reasons, flapping and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    max_by,
    regexp_replace,
    row_number,
    size,
    struct,
    transform,
    when,
)

from fleetsnap.functions.statuses import FAILED, INSTALLED, in_bucket
from fleetsnap.functions.text import before, normalize_whitespace
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.operators.ordered import with_previous_value
from fleetsnap.operators.snapshots import (
    FETCH_ORDER,
    get_daily_snapshots,
    get_failed_entries,
    last_entry_per_library,
    select_entry_fields,
)


def find_current_failures(documents: DataFrame) -> DataFrame:
    """Return the failed libraries in each cluster's latest snapshot, with their consecutive failure counts."""
    recency_window = Window.partitionBy("cluster_id").orderBy(desc("snapshot_date"))
    failures = transform(
        F.filter(last_entry_per_library(), lambda e: e["bucket"] == FAILED),
        lambda e: struct(
            e["library"].alias("library"),
            array_compact(get("library_statuses", e["pos"])["messages"]).alias("why"),
        ),
    )
    failed_entries = (
        get_daily_snapshots(documents)
        .select("cluster_id", "snapshot_date", failures.alias("failures"))
        .withColumn("age", row_number().over(recency_window))
        .select("cluster_id", "snapshot_date", "age", inline("failures"))
    )
    # A failure streak continues as long as a library's n-th latest failure is in the n-th latest snapshot.
    failure_rank = row_number().over(
        Window.partitionBy("cluster_id", "library").orderBy("age")
    )
    reason = when((col("age") == 1) & (size("why") > 0), array_join("why", "\n"))
    return (
        failed_entries.withColumn("unbroken", failure_rank == col("age"))
        .filter("unbroken")
        .groupBy("cluster_id", "library")
        .agg(
            F.max(reason).alias("reason"),
            F.min("snapshot_date").alias("failing_since"),
            count("*").alias("n_snapshots"),
        )
    )


def count_failure_reasons(documents: DataFrame) -> DataFrame:
    """Count failure messages by their first line, with numbers masked and whitespace normalized."""
    pattern = normalize_whitespace(
        regexp_replace(before(col("message"), "\n"), "[0-9]+", "#")
    )
    return (
        get_failed_entries(get_daily_snapshots(documents))
        .select(
            "cluster_id",
            "snapshot_date",
            "library",
            explode("messages").alias("message"),
        )
        .withColumn("pattern", pattern)
        .filter(col("pattern") != "")
        .groupBy("pattern")
        .agg(
            count("*").alias("n_messages"),
            count_distinct("cluster_id").alias("n_clusters"),
            count_distinct("library").alias("n_libraries"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )


def find_flapping_libraries(documents: DataFrame, min_flips: int = 2) -> DataFrame:
    """Return libraries that alternate between installed and failed on a cluster, across all of its fetches."""
    keys = ["cluster_id", "library"]
    documents = select_entry_fields(documents, "library", "status")
    failed_keys = get_failed_entries(documents).select(*keys).distinct()
    observations = (
        documents.dropDuplicates(["doc_id"])
        .select("cluster_id", *FETCH_ORDER, inline(last_entry_per_library()))
        .filter(in_bucket(INSTALLED, FAILED))
        .drop("pos")
    )
    status_changed = col("bucket") != col("previous")
    return (
        with_previous_value(
            skew_safe_join(observations, failed_keys, keys, "semi"),
            keys,
            FETCH_ORDER,
            "bucket",
            "previous",
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("n_observations"),
            count_if(in_bucket(FAILED)).alias("n_failed"),
            count_if(status_changed).alias("n_flips"),
            F.max(when(status_changed, col("fetched_at"))).alias("last_flip_at"),
            max_by("bucket", struct(*FETCH_ORDER)).alias("last_bucket"),
        )
        .filter(col("n_flips") >= min_flips)
    )


def estimate_top_failures(documents: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every library with at least ``min_share`` of all failed entries, and none with less than half of that.

    A frequent-items sketch avoids a shuffle by library. Its error is at most 3.5 / ``max_items_tracked`` of the total,
    which is kept below ``min_share / 4``, so a threshold of ``0.75 * min_share`` satisfies both bounds.
    """
    max_items_tracked = math.ceil(15 / min_share)
    sketch = call_function(
        "approx_top_k",
        col("library"),
        lit(math.ceil(2 / min_share)),
        lit(max_items_tracked),
    )
    return (
        get_failed_entries(get_daily_snapshots(documents, "library", "status"))
        .filter(col("library").isNotNull())
        .agg(count("*").alias("total"), sketch.alias("top"))
        .select("total", inline("top"))
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .select(col("item").alias("library"), col("count").alias("est_failures"))
    )
