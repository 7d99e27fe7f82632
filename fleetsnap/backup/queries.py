"""Backup jobs that read a directory of input tables and write to new paths in the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsnap.audit.log import AuditLog
from fleetsnap.backup import incremental, repair, storage, verify
from fleetsnap.functions.paths import DEFAULT_ROOT
from fleetsnap.operators.snapshots import get_latest_documents
from fleetsnap.sources.file_stores import FileTree
from fleetsnap.sources.reuse_index import ReuseIndex
from fleetsnap.sources.tables import Tables
from fleetsnap.workspace import new_scratch_path


def _open_backup_tree(spark: SparkSession, output_dir: str) -> FileTree:
    return FileTree(spark, f"{output_dir}/backup", DEFAULT_ROOT)


def incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a new backup, copying only the files that changed since each cluster's previous backup."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "incremental-export")
    return incremental.export_changes(
        tables.read("clusters"),
        tables.read("status_docs"),
        tables.source_files(),
        tables.backup_files(),
        _open_backup_tree(spark, output_dir),
        ReuseIndex(spark, f"{output_dir}/reused"),
        f"{output_dir}/failures",
    )


def recover_lost_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover library files that are still referenced but missing from the source store, using any cluster's backup."""
    tables = Tables(spark, data_dir)
    recovery_tree = FileTree(spark, new_scratch_path(spark, "recovered"))
    return repair.recover_sources(
        tables.read("status_docs"),
        tables.source_files(),
        tables.backup_files(),
        recovery_tree,
    )


def backup_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the backup tree against its manifests and the source files."""
    tables = Tables(spark, data_dir)
    return verify.check_integrity(tables.backup_files(), tables.source_files())


def backup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which clusters have no backup or have added libraries since their last one."""
    tables = Tables(spark, data_dir)
    return verify.check_coverage(
        tables.read("clusters"), tables.read("status_docs"), tables.backup_files()
    )


def restore_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fleet, simulate a restore from the exported files, and report which clusters are fully restorable."""
    tables = Tables(spark, data_dir)
    tree = _open_backup_tree(spark, new_scratch_path(spark, "restore-drill"))
    return verify.run_restore_drill(
        tables.read("clusters"), tables.read("status_docs"), tables.source_files(), tree
    )


def backup_storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and growth of each cluster's dated backups."""
    return storage.compute_folder_sizes(Tables(spark, data_dir).backup_files())


def prune_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention policy to a copy of the backup tree, always keeping each cluster's last usable backup."""
    tables = Tables(spark, data_dir)
    tree = storage.PrunedTree(
        spark, tables.backup_files(), new_scratch_path(spark, "retention")
    )
    return storage.prune(tree, tables.read("restore_requests"))


def dedupe_backup_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate backed-up files by content and report the space saved."""
    output_dir = new_scratch_path(spark, "deduplicated")
    content_store = FileTree(spark, f"{output_dir}/contents")
    return storage.deduplicate(
        Tables(spark, data_dir).backup_files(), content_store, f"{output_dir}/index"
    )
