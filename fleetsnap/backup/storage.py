"""Backup storage usage, retention pruning and deduplication. None of these modify the input tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    min_by,
    struct,
    substring,
    substring_index,
)

from fleetsnap.functions.paths import parse_path_columns
from fleetsnap.functions.text import joined
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.plans.retention import (
    DELETE,
    FOLDER_KEYS,
    decide_retention,
    keep_reused_folders,
)
from fleetsnap.sources.file_io import DETAIL_COLUMNS
from fleetsnap.sources.file_stores import BackupStore, FileTree, raise_on_write_errors
from fleetsnap.sources.reuse_index import ReuseIndex
from fleetsnap.sources.stored_tables import Table
from fleetsnap.workspace import checkpoint

_JOURNAL_SCHEMA = (
    "slug string, snapshot_date date, decision string, n_files bigint, n_bytes bigint"
)


def compute_folder_sizes(backups: BackupStore) -> DataFrame:
    """Return each dated folder's size, its growth since the slug's previous folder, and the slug's running total."""
    slug_window = Window.partitionBy("slug").orderBy("snapshot_date")
    largest_path = min_by("path", struct(-col("size_bytes"), "path"))
    return (
        backups.folder_files()
        .groupBy(FOLDER_KEYS)
        .agg(
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("n_bytes"),
            largest_path.alias("largest"),
        )
        .select(
            *FOLDER_KEYS,
            "n_files",
            "n_bytes",
            (col("n_bytes") - lag("n_bytes").over(slug_window)).alias("growth_bytes"),
            F.sum("n_bytes").over(slug_window).alias("cumulative_bytes"),
            substring_index("largest", "/", -1).alias("largest_file"),
        )
    )


class PrunedTree(BackupStore):
    """A view of ``backups`` that excludes the folders marked as deleted in the ``journal`` table.

    Any job can read it as a regular backup tree. Folders are soft-deleted with a single journal row, and no backup
    data is ever removed here. The store's owner reclaims the space using ``expired_files``.
    """

    def __init__(self, spark: SparkSession, backups: BackupStore, journal: str) -> None:
        self.backups = backups
        self.root = backups.root
        self.journal = Table(spark, journal, _JOURNAL_SCHEMA)

    def _in_deleted_folders(self, files: DataFrame, how: str) -> DataFrame:
        path_columns = parse_path_columns(self.root, col("path"))
        deleted = (
            self.journal.read()
            .filter(col("decision") == DELETE)
            .select(struct(*FOLDER_KEYS).alias("_folder"))
        )
        with_folder = files.withColumn(
            "_folder", struct(*(path_columns[key].alias(key) for key in FOLDER_KEYS))
        )
        return skew_safe_join(with_folder, deleted, "_folder", how).drop("_folder")

    def expired_files(self) -> DataFrame:
        """Return the files in soft-deleted folders that still exist in the underlying store."""
        return self._in_deleted_folders(self.backups.scan(), "semi")

    def scan(self, *details: str, where: Column | None = None) -> DataFrame:
        return self._in_deleted_folders(
            self.backups.scan(*details, where=where), "anti"
        )

    def fetch(
        self, paths: DataFrame, *details: str, where: Column | None = None
    ) -> DataFrame:
        return self.backups.fetch(
            self._in_deleted_folders(paths, "anti"), *details, where=where
        )

    def attach(self, df: DataFrame, path_column: str, *file_columns: str) -> DataFrame:
        df = checkpoint(df)
        files = self.fetch(
            df.select(col(path_column).alias("path")),
            *(c for c in file_columns if c in DETAIL_COLUMNS),
        )
        return skew_safe_join(
            df, files.select(col("path").alias(path_column), *file_columns), path_column
        )

    def copy(self, plan: DataFrame, target: FileTree) -> DataFrame:
        return self.backups.copy(plan, target)

    def clone(self, paths: DataFrame, location: str) -> BackupStore:
        return self.backups.clone(self._in_deleted_folders(paths, "anti"), location)


def prune(
    tree: PrunedTree,
    requests: DataFrame,
    recent_days: int = 7,
    index: ReuseIndex | None = None,
) -> DataFrame:
    """Record a retention decision per folder in the tree's journal, soft-deleting expired ones. No files are copied.

    Folders referenced by restore ``requests`` are retained, as are files outside dated folders. Incremental backups
    require their ``index``.
    """
    decisions = checkpoint(decide_retention(tree, requests, recent_days))
    if index is not None:
        decisions = checkpoint(keep_reused_folders(decisions, index, tree.root))
    tree.journal.append_new(decisions, ["snapshot_date", "slug", "decision"])
    return decisions


def deduplicate(
    backups: BackupStore, content_store: FileTree, index_location: str
) -> DataFrame:
    """Write each distinct library file once to the content-addressed ``content_store`` and report the space saved.

    The table at ``index_location`` maps every backed-up path to the ``content_path`` that holds its bytes.
    """
    content_path = joined(
        content_store.root, "/", substring("sha256", 1, 2), "/", col("sha256")
    )
    files = checkpoint(backups.folder_files("sha256").filter(~col("is_manifest")))
    unique_files = checkpoint(
        files.groupBy("sha256", "size_bytes").agg(
            count("*").alias("n_copies"),
            count_distinct("slug").alias("n_slugs"),
            min_by("path", struct("modified_at", "path")).alias("first_path"),
        )
    )
    plan = unique_files.select(
        col("first_path").alias("source_uri"), content_path.alias("path")
    )
    raise_on_write_errors(backups.copy(plan, content_store))
    path_index = Table(
        content_store.spark,
        index_location,
        "path string, sha256 string, content_path string",
    )
    path_index.append_new(
        files.withColumn("content_path", content_path), ["path", "sha256"]
    )
    return unique_files.withColumn(
        "saved_bytes", col("size_bytes") * (col("n_copies") - 1)
    )
