"""Run metrics and reconciliation reports built from the audit logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, try_divide, when

from fleetsnap.audit import messages as text
from fleetsnap.audit.lines import parse_progress_counts
from fleetsnap.audit.log import LOG_ORDER
from fleetsnap.functions.text import after
from fleetsnap.sources.file_stores import FileStore

_EXPORT_COUNTS = {
    "n_clusters": text.EXPORT_STARTED,
    "n_manifests": text.MANIFEST_SAVED_PREFIX,
    "n_copied": text.FILE_COPIED_PREFIX,
    "n_copy_failed": text.COPY_FAILED,
    "n_library_failed": text.LIBRARY_FAILED,
}


def _time_range_aggs() -> list[Column]:
    return [
        F.min("record_timestamp").alias("started_at"),
        F.max("record_timestamp").alias("ended_at"),
    ]


def compute_export_metrics(export_log: DataFrame) -> DataFrame:
    """Count the clusters processed, files saved and failures per run."""
    # Reduce messages to boolean flags before deduplicating to avoid shuffling the message text.
    flags = (
        col("message").contains(marker).alias(metric)
        for metric, marker in _EXPORT_COUNTS.items()
    )
    return (
        export_log.select(*LOG_ORDER, "load_id", *flags)
        .distinct()
        .groupBy("load_id")
        .agg(
            *_time_range_aggs(),
            count("*").alias("n_rows"),
            *(count_if(metric).alias(metric) for metric in _EXPORT_COUNTS),
        )
        .withColumn(
            "copy_success_rate",
            try_divide("n_copied", col("n_copied") + col("n_copy_failed")),
        )
    )


def compute_import_metrics(import_log: DataFrame) -> DataFrame:
    """Return the number of requested libraries and the latest progress counts per restore or install."""
    run_keys = ["load_id", "source_cluster", "target_cluster"]
    suffixes = {
        "installed": text.INSTALLED_COUNT_SUFFIX,
        "failed": text.FAILED_COUNT_SUFFIX,
    }
    counts = (
        parse_progress_counts(col("message"), suffix).alias(name)
        for name, suffix in suffixes.items()
    )
    latest = {
        name: max_by(name, when(col(name).isNotNull(), struct(*LOG_ORDER)))
        for name in suffixes
    }
    return (
        import_log.select(*LOG_ORDER, *run_keys, "type", *counts)
        .distinct()
        .groupBy(run_keys)
        .agg(
            *_time_range_aggs(),
            count_if(col("type") != text.REPOSITORY_TYPE).alias("n_files"),
            count_if(col("type") == text.REPOSITORY_TYPE).alias("n_remote"),
            latest["installed"]["n"].alias("n_installed"),
            latest["installed"]["total"].alias("tracked"),
            latest["failed"]["n"].alias("n_failed"),
        )
    )


def reconcile_exports(export_log: DataFrame, backups: FileStore) -> DataFrame:
    """Check whether each file logged as exported exists in the backup tree.

    Paths are parsed from the message because the log's ``path`` column is unreliable.
    """
    logged_paths = (
        export_log.filter(col("message").contains(text.EXPORT_PATH_PREFIX))
        .select(
            *LOG_ORDER, after(col("message"), text.EXPORT_PATH_PREFIX).alias("path")
        )
        .distinct()
        .groupBy("path")
        .agg(
            count("*").alias("n_claims"),
            F.max("record_timestamp").alias("last_logged_at"),
        )
    )
    return backups.attach(logged_paths, "path", "size_bytes").select(
        *logged_paths.columns,
        col("size_bytes").isNotNull().alias("present"),
        "size_bytes",
    )
