"""Install reports over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsnap.installs import attempts, problems, progress
from fleetsnap.plans.specs import normalize
from fleetsnap.restore.jobs import prepare_restores
from fleetsnap.sources.tables import Tables


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("install_polls")


def count_install_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each poll's libraries by status in a single pass."""
    return progress.count_statuses(_read_polls(spark, data_dir)).drop("tracked", "done")


def install_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each poll's libraries by status and flag whether the install is complete."""
    return progress.track_progress(_read_polls(spark, data_dir)).drop("started_at")


def first_complete_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of each install's first poll with nothing pending, with its elapsed time and status counts."""
    return progress.summarize_runs(_read_polls(spark, data_dir))


def library_install_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return install durations and failure counts for each library."""
    return attempts.compute_install_durations(_read_polls(spark, data_dir))


def approx_install_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail install durations per library kind, for choosing timeouts."""
    return attempts.estimate_quantiles(_read_polls(spark, data_dir))


def stalled_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find libraries that are stuck in the pending state and blocking an install."""
    return problems.find_stalled_libraries(_read_polls(spark, data_dir))


def overlapping_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent installs on the same cluster, which distort each other's progress counts."""
    return problems.count_overlapping_runs(_read_polls(spark, data_dir))


def install_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each library requested in a manual install list."""
    return problems.reconcile(
        normalize(Tables(spark, data_dir).read("library_specs")),
        _read_polls(spark, data_dir),
    )


def restore_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each library submitted by a restore."""
    tables = Tables(spark, data_dir)
    restores = prepare_restores(
        tables.read("restore_requests"), tables.read("clusters"), tables.backup_files()
    )
    return problems.reconcile(restores.libraries, tables.read("install_polls"))
