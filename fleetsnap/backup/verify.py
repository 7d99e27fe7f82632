"""Check the integrity, coverage and restorability of backups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count_if,
    nullif,
    size,
    when,
)

from fleetsnap.backup.export import write_backups
from fleetsnap.functions.paths import build_file_path, parse_path_columns, slugify
from fleetsnap.operators.keyed import get_latest_per_key
from fleetsnap.operators.snapshots import (
    classify_entries,
    descriptor_set,
    is_exported_file,
    get_latest_documents,
)
from fleetsnap.plans.exports import plan_latest_visits
from fleetsnap.sources.file_stores import BackupStore, FileStore, FileTree
from fleetsnap.sources.manifests import read_manifests
from fleetsnap.sources.reuse_index import ReuseIndex
from fleetsnap.sources.status_documents import n_entries
from fleetsnap.workspace import checkpoint

_RESTORE_OUTCOMES = ("unusable", "passed", "absent", "intact", "wrong")


def get_expected_entries(manifests: DataFrame, root: str) -> DataFrame:
    """Return ``(path, snapshot_date, pos, source_uri)`` for each entry whose file is expected next to its manifest."""
    path = build_file_path(root, col("slug"), col("snapshot_date"), col("file_name"))
    return (
        classify_entries(manifests)
        .filter(is_exported_file() & (col("file_name") != ""))
        .select(
            path.alias("path"), "snapshot_date", "pos", col("uri").alias("source_uri")
        )
    )


def get_expected_files(manifests: DataFrame, root: str) -> DataFrame:
    """Return each expected path with the source of its last manifest entry, since the last write wins."""
    return get_latest_per_key(
        get_expected_entries(manifests, root), ["path"], ["pos"]
    ).drop("pos")


def check_integrity(
    backups: BackupStore, sources: FileStore, index: ReuseIndex | None = None
) -> DataFrame:
    """Return a ``finding`` for every existing or expected path in the tree. Contents are compared by digest.

    For incremental backups, pass ``index`` to resolve reused files to their original location.
    """
    manifests = checkpoint(read_manifests(backups).drop("content"))
    expected = get_expected_files(manifests, backups.root)
    if index is not None:
        expected = get_latest_per_key(
            index.follow(expected, "path"), ["path"], ["snapshot_date"]
        )
    expected = sources.attach(expected, "source_uri", "sha256")
    finding = (
        when(col("size_bytes").isNull(), "missing")
        .when(
            parse_path_columns(backups.root, col("path"))["snapshot_date"].isNull(),
            "stray",
        )
        .when(col("sound"), "manifest")
        .when(~col("sound"), "corrupt_manifest")
        .when(col("source_uri").isNull(), "orphan")
        .when(col("source_sha256").isNull(), "unverified")
        .when(col("source_sha256") == col("sha256"), "intact")
        .otherwise("differs")
    )
    return (
        backups.scan("sha256")
        .join(manifests.select("path", "sound"), "path", "left")
        .join(expected.withColumnRenamed("sha256", "source_sha256"), "path", "full")
        .select("path", finding.alias("finding"), "source_uri", "size_bytes")
    )


def check_coverage(
    clusters: DataFrame, documents: DataFrame, backups: BackupStore
) -> DataFrame:
    """Return each cluster's last backup date and the number of its current libraries missing from that backup.

    Manifests must also match on cluster id, because another cluster with the same slug may have overwritten the folder.
    """
    manifests = read_manifests(backups).filter("sound")
    latest_backups = get_latest_per_key(
        manifests.select(
            "cluster_id", "slug", "snapshot_date", descriptor_set().alias("saved")
        ),
        ["cluster_id", "slug"],
        ["snapshot_date"],
    )
    cluster_libraries = (
        clusters.join(
            get_latest_documents(documents, "library").drop("snapshot_date"),
            "cluster_id",
            "left",
        )
        .select(
            "cluster_id",
            slugify(col("cluster_name")).alias("slug"),
            descriptor_set().alias("current"),
        )
        .join(latest_backups, ["cluster_id", "slug"], "left")
    )
    state = (
        when(col("n_libraries") == 0, "empty")
        .when(col("last_backup_date").isNull(), "never_saved")
        .when(col("n_unsaved") > 0, "stale")
        .otherwise("current")
    )
    return cluster_libraries.select(
        "cluster_id",
        col("snapshot_date").alias("last_backup_date"),
        size("current").cast("bigint").alias("n_libraries"),
        size(array_except("current", coalesce("saved", array())))
        .cast("bigint")
        .alias("n_unsaved"),
    ).withColumn("state", state)


def _count_restore_outcomes(tree: FileTree, sources: FileStore) -> DataFrame:
    """Count manifest entries by simulated restore outcome for each ``cluster_id``."""
    backup_path = build_file_path(
        tree.root, col("slug"), col("snapshot_date"), col("file_name")
    )
    entries = checkpoint(
        classify_entries(read_manifests(tree)).select(
            "cluster_id",
            col("descriptor").isNotNull().alias("usable"),
            "uri",
            nullif(backup_path, col("path")).alias("copy"),
        )
    )
    with_backup_digest = tree.attach(entries.dropna(subset=["uri"]), "copy", "sha256")
    with_digests = sources.attach(
        with_backup_digest.withColumnRenamed("sha256", "copy_sha256"), "uri", "sha256"
    )
    outcome = (
        when(~col("usable"), "unusable")
        .when(col("uri").isNull(), "passed")
        .when(col("copy_sha256").isNull(), "absent")
        .when(col("copy_sha256") == col("sha256"), "intact")
        .otherwise("wrong")
    )
    return (
        with_digests.unionByName(
            entries.filter(col("uri").isNull()), allowMissingColumns=True
        )
        .groupBy("cluster_id")
        .agg(
            *(
                count_if(outcome == name).alias(f"n_{name}")
                for name in _RESTORE_OUTCOMES
            )
        )
    )


def run_restore_drill(
    clusters: DataFrame, documents: DataFrame, sources: FileStore, tree: FileTree
) -> DataFrame:
    """Export the fleet to an empty ``tree``, then simulate a restore using only the exported files.

    Returns one row per folder, for the cluster that owns it. If the manifest cannot be read back, all of its entries
    count as absent.
    """
    export = write_backups(
        plan_latest_visits(clusters, get_latest_documents(documents), tree.root),
        sources,
        tree,
    )
    manifests = export.visits.select(
        "manifest_path", "cluster_id", "snapshot_date", n_entries()
    ).dropna()
    return (
        get_latest_per_key(manifests, ["manifest_path"], ["cluster_id"])
        .join(_count_restore_outcomes(tree, sources), "cluster_id", "left")
        .withColumn("n_absent", coalesce("n_absent", "n_entries"))
        .drop("manifest_path", "n_entries")
        .fillna(0)
        .withColumn("restorable", col("n_absent") + col("n_wrong") == 0)
    )
