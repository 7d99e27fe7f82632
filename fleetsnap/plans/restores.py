"""Build restore plans from restore requests and backup manifests."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_max,
    coalesce,
    col,
    collect_list,
    create_map,
    datediff,
    explode,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from fleetsnap.functions.dates import parse_day
from fleetsnap.functions.descriptors import (
    build_file_descriptor,
    is_file,
    kind_of,
    uri_of,
)
from fleetsnap.functions.paths import basename, build_file_path, manifest_path, slugify
from fleetsnap.functions.statuses import FAILED, in_bucket
from fleetsnap.functions.text import before, joined
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.operators.ordered import as_of
from fleetsnap.operators.snapshots import (
    classify_entries,
    descriptor_set,
    has_libraries,
    is_exported_file,
    select_entry_fields,
)
from fleetsnap.plans.names import with_targets
from fleetsnap.sources.file_stores import BackupStore
from fleetsnap.sources.manifests import read_manifests
from fleetsnap.sources.reuse_index import ReuseIndex
from fleetsnap.sources.status_documents import n_entries
from fleetsnap.workspace import checkpoint

_PLAN_COLUMNS = (
    "manifest_path",
    "pos",
    "library",
    "kind",
    "location",
    "restore_json",
    "reject_reason",
)


def with_requested_manifest(requests: DataFrame, root: str) -> DataFrame:
    """Add the ``manifest_path`` for the requested source cluster and exact date, or null if either is invalid."""
    path = manifest_path(
        root, slugify(col("source_cluster")), parse_day(col("import_date"))
    )
    return requests.withColumn("manifest_path", path)


def read_requested_manifests(requests: DataFrame, backups: BackupStore) -> DataFrame:
    """Read each distinct ``manifest_path`` in the requests once, skipping manifests that do not exist."""
    paths = requests.select(col("manifest_path").alias("path"))
    return (
        read_manifests(backups, paths)
        .withColumnRenamed("path", "manifest_path")
        .drop("content")
    )


def _restore_json() -> Column:
    backup_descriptor = build_file_descriptor(col("kind"), col("location"))
    restore_descriptor = when(col("is_file"), backup_descriptor).otherwise(
        col("descriptor")
    )
    return when(col("reject_reason").isNull(), restore_descriptor)


def plan_unverified_entries(manifests: DataFrame, root: str) -> DataFrame:
    """Plan the restore of each non-null manifest entry without checking the backup files.

    Files are expected in the manifest's folder under their slugified names. If ``root`` has no URI scheme, the scheme
    of the file's original URI is used. Only malformed entries are rejected.
    """
    backup_path = build_file_path(
        root, col("slug"), col("snapshot_date"), slugify(col("file_name"))
    )
    return (
        classify_entries(manifests)
        .filter(col("library").isNotNull())
        .withColumn(
            "location",
            (
                backup_path
                if urlsplit(root).scheme
                else joined(before(col("uri"), ":"), ":", backup_path)
            ),
        )
        .withColumn("reject_reason", when(col("descriptor").isNull(), "malformed"))
        .withColumn("restore_json", _restore_json())
        .select(*_PLAN_COLUMNS)
    )


def plan_verified_entries(
    manifests: DataFrame, backups: BackupStore, index: ReuseIndex | None = None
) -> DataFrame:
    """Plan the restore of each non-null entry, accepting only backup files that exist and belong to that entry."""
    file_name_window = Window.partitionBy("manifest_path", "file_name")
    last_copied_uri = max_by("uri", when(is_exported_file(), col("pos"))).over(
        file_name_window
    )
    entries = (
        classify_entries(manifests)
        .filter(col("library").isNotNull())
        .withColumn("last_copied", last_copied_uri)
        .withColumn(
            "location",
            build_file_path(
                backups.root, col("slug"), col("snapshot_date"), col("file_name")
            ),
        )
    )
    if index is not None:
        entries = index.follow(entries, "location")
    reject_reason = (
        when(col("descriptor").isNull(), "malformed")
        .when(~col("is_file"), None)
        .when(in_bucket(FAILED), "not_exported")
        .when(col("modified_at").isNull(), "missing_copy")
        .when(col("last_copied") != col("uri"), "superseded")
    )
    return (
        backups.attach(entries, "location", "modified_at")
        .withColumn("reject_reason", reject_reason)
        .withColumn("restore_json", _restore_json())
        .select(*_PLAN_COLUMNS)
    )


def build_verified_plan(requests: DataFrame, backups: BackupStore) -> DataFrame:
    """Return one row per request and manifest entry, with the descriptor to install or the rejection reason."""
    requests = with_requested_manifest(requests, backups.root)
    planned_entries = plan_verified_entries(
        read_requested_manifests(requests, backups), backups
    )
    request_entries = skew_safe_join(
        requests, planned_entries, "manifest_path", "inner"
    )
    return request_entries.select("request_id", "pos", "restore_json", "reject_reason")


def select_manifest_as_of(requests: DataFrame, backups: BackupStore) -> DataFrame:
    """Select the latest valid, non-empty manifest of each request's source on or before the requested date."""
    # A slug has at most one manifest per day, which bounds the size of the collected list.
    snapshots_by_slug = (
        read_manifests(backups)
        .filter(has_libraries())
        .groupBy("slug")
        .agg(collect_list(struct("snapshot_date", n_entries())).alias("saved"))
    )
    parsed_requests = requests.select(
        "request_id",
        slugify(col("source_cluster")).alias("slug"),
        parse_day(col("import_date")).alias("day"),
    )
    latest_snapshot = array_max(
        F.filter("saved", lambda snapshot: snapshot["snapshot_date"] <= col("day"))
    )
    age_days = datediff("day", "snapshot_date")
    outcome = (
        when(col("day").isNull(), "bad_date")
        .when(age_days == 0, "exact")
        .when(age_days > 0, "earlier")
    )
    return (
        skew_safe_join(parsed_requests, snapshots_by_slug, "slug")
        .withColumn("chosen", latest_snapshot)
        .select("*", "chosen.*")
        .select(
            "request_id",
            outcome.otherwise("no_snapshot").alias("outcome"),
            manifest_path(backups.root, col("slug"), col("snapshot_date")).alias(
                "manifest_path"
            ),
            "snapshot_date",
            age_days.alias("age_days"),
            "n_entries",
        )
    )


def _library_keys() -> Column:
    """Build library comparison keys. Files are keyed by kind and name because a restore changes their folder."""

    def build_key(descriptor: Column) -> Column:
        file_key = joined(kind_of(descriptor), "/", basename(uri_of(descriptor)))
        return when(is_file(descriptor), file_key).otherwise(descriptor)

    return transform(descriptor_set(), build_key)


def preview_changes(
    requests: DataFrame, clusters: DataFrame, backups: BackupStore, documents: DataFrame
) -> DataFrame:
    """Classify each library as ``missing``, ``present`` or ``extra`` on the target cluster as of the request time."""
    requests = with_requested_manifest(requests, backups.root)
    manifests = read_requested_manifests(requests, backups).filter("sound")
    backup_libraries = manifests.select("manifest_path", _library_keys().alias("saved"))
    resolved_requests = (
        with_targets(requests, clusters)
        .dropna(subset=["target_cluster_id", "manifest_path"])
        .selectExpr(
            "request_id",
            "manifest_path",
            "target_cluster_id AS cluster_id",
            "requested_at AS fetched_at",
        )
    )
    request_docs = checkpoint(
        as_of(
            resolved_requests,
            documents,
            "cluster_id",
            "fetched_at",
            "doc_id",
            inclusive=True,
        )
    )
    target_docs = skew_safe_join(
        select_entry_fields(documents, "library"),
        request_docs.select("doc_id").distinct(),
        "doc_id",
        "inner",
    )
    current_libraries = target_docs.dropDuplicates(["doc_id"]).select(
        "doc_id", _library_keys().alias("current")
    )
    keys_by_state = create_map(
        lit("missing"),
        array_except("saved", "current"),
        lit("present"),
        array_intersect("saved", "current"),
        lit("extra"),
        array_except("current", "saved"),
    )
    return (
        skew_safe_join(
            skew_safe_join(request_docs, backup_libraries, "manifest_path", "inner"),
            current_libraries,
            "doc_id",
        )
        .withColumn("current", coalesce("current", array()))
        .select("request_id", "doc_id", explode(keys_by_state).alias("state", "keys"))
        .select(
            "request_id",
            explode("keys").alias("library_key"),
            "state",
            col("doc_id").alias("target_doc_id"),
        )
    )
