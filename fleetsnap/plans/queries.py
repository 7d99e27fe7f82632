"""Dry-run queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsnap.functions.paths import DEFAULT_ROOT
from fleetsnap.operators.snapshots import get_daily_snapshots
from fleetsnap.plans import restores, specs
from fleetsnap.sources.tables import Tables


def plan_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build restore plans that reference only files present in the backup, with a reason for each skipped library."""
    tables = Tables(spark, data_dir)
    return restores.build_verified_plan(
        tables.read("restore_requests"), tables.backup_files()
    )


def restore_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each restore request, return the latest usable backup on or before the requested date."""
    tables = Tables(spark, data_dir)
    return restores.select_manifest_as_of(
        tables.read("restore_requests"), tables.backup_files()
    )


def restore_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which libraries were missing, already present or extra on each restore's target at request time."""
    tables = Tables(spark, data_dir)
    return restores.preview_changes(
        tables.read("restore_requests"),
        tables.read("clusters"),
        tables.backup_files(),
        tables.read("status_docs"),
    )


def normalize_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each hand-written spec to its full descriptor, with a warning where the shorthand is misinterpreted."""
    normalized = specs.normalize(Tables(spark, data_dir).read("library_specs"))
    return normalized.select("request_id", "pos", "library_json", "warning")
