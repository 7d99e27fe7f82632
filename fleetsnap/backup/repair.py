"""Backfill missing backup files from their sources, and recover missing source files from backups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, min_by, sha2, struct, unix_date, when

from fleetsnap.backup.verify import get_expected_entries, get_expected_files
from fleetsnap.functions.paths import basename
from fleetsnap.functions.text import joined
from fleetsnap.inventory.usage import get_referenced_files
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.sources.file_stores import (
    BackupStore,
    FileStore,
    FileTree,
    raise_on_write_errors,
)
from fleetsnap.sources.manifests import quarantine_corrupt, read_manifests
from fleetsnap.sources.reuse_index import ReuseIndex
from fleetsnap.workspace import checkpoint


def resume_exports(
    tree: FileTree, sources: FileStore, quarantine: str, index: ReuseIndex | None = None
) -> DataFrame:
    """Copy files that are listed in manifests but missing from ``tree``; return every expected path with its digest.

    Existing files are never modified and copies are atomic, so the job is safe to interrupt and rerun. Failed copies
    have the action ``copy_failed``. Corrupt manifests go to the ``quarantine`` table. Incremental backups require
    their ``index``, because a reused file is expected at its original location rather than next to each manifest.
    """
    manifests = quarantine_corrupt(read_manifests(tree), quarantine)
    expected = get_expected_entries(manifests, tree.root)
    expected = sources.attach(
        expected if index is None else index.follow(expected, "path"),
        "source_uri",
        "size_bytes",
    )
    last_available_source = max_by(
        "source_uri", when(col("size_bytes").isNotNull(), col("pos"))
    ).alias("source_uri")
    paths = checkpoint(
        tree.inspect(expected.groupBy("path").agg(last_available_source), "sha256")
    )

    has_backup = col("sha256").isNotNull()
    has_source = col("source_uri").isNotNull()
    copies = sources.copy(
        paths.filter(~has_backup & has_source).select("path", "source_uri"), tree
    )
    action = when(col("error").isNull(), "copied").otherwise("copy_failed")
    copy_results = tree.inspect(copies, "sha256").select(
        "path", action.alias("action"), "source_uri", "sha256"
    )
    skipped = paths.filter(has_backup | ~has_source).select(
        "path",
        when(has_backup, "kept").otherwise("missing_source").alias("action"),
        "sha256",
    )
    return copy_results.unionByName(skipped, allowMissingColumns=True)


def recover_sources(
    documents: DataFrame,
    sources: FileStore,
    backups: BackupStore,
    recovery_tree: FileTree,
) -> DataFrame:
    """Recover the latest backup of each file that clusters reference but that is missing from ``sources``.

    Files are written to ``recovery_tree`` as ``/DIGEST/NAME``, where DIGEST is the SHA-256 of the missing file's URI.
    """
    missing = sources.attach(
        get_referenced_files(documents), "uri", "modified_at"
    ).filter(col("modified_at").isNull())
    missing = checkpoint(missing.select("uri", "n_clusters"))
    expected = get_expected_files(
        read_manifests(backups), backups.root
    ).withColumnRenamed("source_uri", "uri")
    candidates = backups.attach(
        skew_safe_join(expected, missing, "uri", "semi"), "path", "modified_at"
    ).dropna(subset=["modified_at"])
    latest_backup = min_by(
        struct("path", "snapshot_date"), struct(-unix_date("snapshot_date"), "path")
    )
    plan = candidates.groupBy("uri").agg(
        latest_backup["path"].alias("source_uri"),
        latest_backup["snapshot_date"].alias("snapshot_date"),
        joined(
            recovery_tree.root, "/", sha2("uri", 256), "/", basename(col("uri"))
        ).alias("path"),
    )
    copies = backups.copy(plan, recovery_tree)
    raise_on_write_errors(copies)
    return missing.join(recovery_tree.inspect(copies, "sha256"), "uri", "left").select(
        "uri",
        "n_clusters",
        col("source_uri").alias("backup_path"),
        "snapshot_date",
        "sha256",
    )
