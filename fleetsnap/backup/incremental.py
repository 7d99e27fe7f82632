"""Incremental exports, which copy only the files that changed since a cluster's previous backup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, current_timestamp, when

from fleetsnap.backup.export import copy_claimed, save_manifests
from fleetsnap.functions.paths import build_file_path, slugify
from fleetsnap.operators.keyed import get_latest_per_key, skew_safe_join
from fleetsnap.operators.snapshots import get_latest_documents
from fleetsnap.plans.exports import claim_files, plan_latest_visits, winning_claims
from fleetsnap.sources.file_stores import BackupStore, FileStore, FileTree
from fleetsnap.sources.reuse_index import FILE_VERSION_COLUMNS, ReuseIndex
from fleetsnap.sources.stored_tables import Table
from fleetsnap.workspace import checkpoint

FAILURES_SCHEMA = "path string, error string, failed_at timestamp"


def _with_base_file(
    files: DataFrame, backup_files: DataFrame, root: str, index: ReuseIndex
) -> DataFrame:
    """Add ``base_path`` and ``base_size`` for the file of the same name in the slug's previous backup folder."""
    # A slug has at most one folder per day, so the collected set is bounded by the number of days.
    backup_dates = backup_files.groupBy("slug").agg(
        collect_set("snapshot_date").alias("saved_days")
    )
    base_date = array_max(
        F.filter("saved_days", lambda day: day < col("snapshot_date"))
    )
    with_base_path = (
        skew_safe_join(
            files.withColumn("slug", slugify(col("cluster_name"))), backup_dates, "slug"
        )
        .withColumn(
            "base_path", build_file_path(root, col("slug"), base_date, col("file_name"))
        )
        .drop("slug", "saved_days")
    )
    base_sizes = backup_files.selectExpr("path AS base_path", "size_bytes AS base_size")
    with_base_size = skew_safe_join(
        index.follow(with_base_path, "base_path"), base_sizes, "base_path"
    )
    return with_base_size.withColumn(
        "base_path", when(col("base_size").isNotNull(), col("base_path"))
    )


def _compare_with_base(
    files: DataFrame, previous_backups: BackupStore, index: ReuseIndex
) -> DataFrame:
    """Add ``base_path`` and an ``action`` of ``new``, ``reused`` or ``changed``.

    A base file is read only if its size matches the source and its digest is not already in the index.
    """
    backup_files = checkpoint(previous_backups.folder_files())
    files = checkpoint(
        _with_base_file(files, backup_files, previous_backups.root, index)
    )
    same_size = (
        files.filter(col("base_size") == col("size_bytes"))
        .selectExpr("base_path AS path")
        .distinct()
    )
    candidates = backup_files.join(same_size, "path").select(*FILE_VERSION_COLUMNS)
    index.digests.append(
        previous_backups.fetch(
            checkpoint(index.digests.unseen(candidates, FILE_VERSION_COLUMNS)), "sha256"
        )
    )
    digests = index.digests.read().join(candidates, list(FILE_VERSION_COLUMNS), "semi")
    action = (
        when(col("base_path").isNull(), "new")
        .when(col("base_sha256") == col("sha256"), "reused")
        .otherwise("changed")
    )
    with_base_digest = skew_safe_join(
        files,
        digests.selectExpr("path AS base_path", "sha256 AS base_sha256").distinct(),
        "base_path",
    )
    return with_base_digest.withColumn("action", action)


def export_changes(
    clusters: DataFrame,
    documents: DataFrame,
    sources: FileStore,
    previous_backups: BackupStore,
    tree: FileTree,
    index: ReuseIndex,
    failures_location: str,
) -> DataFrame:
    """Incrementally back up each cluster's latest document to ``tree`` and return one row per file.

    ``tree`` may be the same store as ``previous_backups``. Unchanged files are not copied: ``index`` records their
    existing location for verified restores and for the next run. It also caches the digest of each copy, so the next
    run does not have to read it. Unreadable sources are omitted from the result. Both read and write errors are
    appended to the table at ``failures_location``.
    """
    visits = checkpoint(
        plan_latest_visits(clusters, get_latest_documents(documents), tree.root)
    )
    claims = checkpoint(claim_files(visits, sources, tree.root, "sha256"))
    readable_files = get_latest_per_key(
        claims.filter(col("error").isNull()), ["cluster_id", "file_name"], ["pos"]
    )
    plan = checkpoint(_compare_with_base(readable_files, previous_backups, index))

    is_reused = col("action") == "reused"
    target_files = winning_claims(plan)
    manifests = save_manifests(visits, tree)
    copies = copy_claimed(target_files.filter(~is_reused), sources, tree)
    errors = reduce(
        DataFrame.union,
        (df.select("path", "error") for df in (claims, manifests, copies)),
    ).dropna()
    failures = errors.distinct().withColumn("failed_at", current_timestamp())
    Table(tree.spark, failures_location, FAILURES_SCHEMA).append(failures)
    index.record(
        target_files.select(
            "path", when(is_reused, col("base_path")).alias("base_path")
        )
    )
    written_files = tree.inspect(copies.filter(col("error").isNull()).select("path"))
    index.digests.append(
        written_files.join(target_files.select("path", "sha256"), "path")
    )

    bytes_copied = when(is_reused, 0).otherwise(col("size_bytes")).alias("bytes_copied")
    return plan.select(
        "cluster_id", "file_name", "source_uri", "base_path", "action", bytes_copied
    )
