"""Retention policy for dated backup folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, when

from fleetsnap.functions.dates import parse_day
from fleetsnap.functions.paths import parse_path_columns, slugify
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.sources.file_stores import BackupStore
from fleetsnap.sources.manifests import read_manifests
from fleetsnap.sources.reuse_index import ReuseIndex
from fleetsnap.workspace import checkpoint

FOLDER_KEYS = ["slug", "snapshot_date"]
DELETE = "delete"


def decide_retention(
    backups: BackupStore, restore_requests: DataFrame, recent_days: int = 7
) -> DataFrame:
    """Return a ``decision`` per folder, retaining each slug's latest valid backup and any recent or requested ones.

    Age is relative to the latest folder in the store rather than the current date, so pruning is idempotent.
    """
    folders = checkpoint(
        backups.folder_files()
        .groupBy(FOLDER_KEYS)
        .agg(count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes"))
    )
    latest_valid = (
        read_manifests(backups)
        .filter("sound")
        .groupBy("slug")
        .agg(F.max("snapshot_date").alias("last_usable"))
    )
    requested_folders = restore_requests.select(
        slugify(col("source_cluster")).alias("slug"),
        parse_day(col("import_date")).alias("snapshot_date"),
        lit(True).alias("requested"),
    ).distinct()
    age_days = datediff(folders.agg(F.max("snapshot_date")).scalar(), "snapshot_date")
    decision = (
        when(col("snapshot_date") == col("last_usable"), "keep_latest")
        .when(age_days < recent_days, "keep_recent")
        .when(col("requested"), "keep_requested")
        .otherwise(DELETE)
    )
    return (
        folders.join(latest_valid, "slug", "left")
        .join(requested_folders, FOLDER_KEYS, "left")
        .select(*FOLDER_KEYS, decision.alias("decision"), "n_files", "n_bytes")
    )


def keep_reused_folders(
    decisions: DataFrame, index: ReuseIndex, root: str
) -> DataFrame:
    """Change ``delete`` to ``keep_reused`` for folders whose files a retained incremental backup references."""

    def parse_folder_keys(column: str) -> list[Column]:
        parts = parse_path_columns(root, col(column))
        return [parts[part].alias(part) for part in FOLDER_KEYS]

    is_expired = col("decision") == DELETE
    references = skew_safe_join(
        index.read().select(*parse_folder_keys("path"), "base_path"),
        decisions.filter(~is_expired),
        FOLDER_KEYS,
        "semi",
    )
    base_folders = references.select(
        *parse_folder_keys("base_path"), lit(True).alias("reused")
    ).distinct()
    decision = when(is_expired & col("reused"), "keep_reused").otherwise(
        col("decision")
    )
    return (
        decisions.join(base_folders, FOLDER_KEYS, "left")
        .withColumn("decision", decision)
        .drop("reused")
    )
