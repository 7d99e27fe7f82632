"""Inventory reports over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetsnap.inventory import changes, environments, failures, usage, versions
from fleetsnap.sources.tables import Tables
from fleetsnap.workspace import new_scratch_path


def _read_status_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("status_docs")


def flatten_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten status documents into one classified row per library entry."""
    return usage.flatten(_read_status_docs(spark, data_dir))


def library_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the libraries of each kind by the number of clusters currently using them."""
    return usage.rank_libraries(_read_status_docs(spark, data_dir))


def source_file_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored library files with cluster references to find unused files and dangling URIs."""
    return usage.match_source_files(
        _read_status_docs(spark, data_dir), Tables(spark, data_dir).source_files()
    )


def fleet_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate library statuses by day and kind, with subtotals and a grand total."""
    return usage.roll_up_statuses(_read_status_docs(spark, data_dir))


def approx_fleet_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct library and cluster counts per day and trailing week."""
    return usage.estimate_cardinality(_read_status_docs(spark, data_dir))


def version_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of versions in use and the most common version for each repository package."""
    return versions.summarize_version_spread(_read_status_docs(spark, data_dir))


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters that request multiple versions of the same package."""
    return versions.find_version_conflicts(_read_status_docs(spark, data_dir))


def failed_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's currently failing libraries, with the failure reason and start date."""
    return failures.find_current_failures(_read_status_docs(spark, data_dir))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count library failure reasons across the fleet, with numbers in the messages masked."""
    return failures.count_failure_reasons(_read_status_docs(spark, data_dir))


def flapping_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find libraries that repeatedly switch between installed and failed on a cluster."""
    return failures.find_flapping_libraries(_read_status_docs(spark, data_dir))


def approx_top_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which libraries account for a significant share of all failed entries (heavy hitters)."""
    return failures.estimate_top_failures(_read_status_docs(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return library additions, removals and status changes between each cluster's consecutive snapshots."""
    return changes.diff_snapshots(_read_status_docs(spark, data_dir))


def library_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the library history table, then incrementally merge the latest day into it."""
    documents = _read_status_docs(spark, data_dir)
    latest_date = lit(documents.agg(F.max("snapshot_date")).first()[0])
    history = changes.LibraryHistory(spark, new_scratch_path(spark, "library-history"))
    history.merge(documents.filter(col("snapshot_date") < latest_date))
    history.merge(documents.filter(col("snapshot_date") == latest_date))
    return history.read()


def identical_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clusters that have identical library sets and can therefore share one backup."""
    return environments.group_identical_clusters(_read_status_docs(spark, data_dir))


def similar_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cluster pairs with near-identical library sets, which can serve as restore sources for each other."""
    return environments.find_similar_cluster_pairs(_read_status_docs(spark, data_dir))


def frequent_library_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find library sets that frequently co-occur on clusters, as candidates for a standard install list."""
    return environments.find_frequent_bundles(_read_status_docs(spark, data_dir))
