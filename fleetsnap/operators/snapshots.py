"""Select snapshots from cluster status documents and flatten their library lists into entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)

from fleetsnap.functions.descriptors import canonical, is_file, kind_of, uri_of
from fleetsnap.functions.paths import basename
from fleetsnap.functions.statuses import FAILED, bucket_of, in_bucket
from fleetsnap.operators.keyed import get_latest_per_key

FETCH_ORDER = ("fetched_at", "doc_id")


def select_entry_fields(documents: DataFrame, *fields: str) -> DataFrame:
    """Prune each entry to ``fields`` (all fields by default), so unused fields are neither read nor shuffled."""
    statuses = col("library_statuses")
    pruned_statuses = (
        arrays_zip(*(statuses[field].alias(field) for field in fields))
        if fields
        else statuses
    )
    return documents.select(
        "cluster_id",
        "snapshot_date",
        *FETCH_ORDER,
        pruned_statuses.alias("library_statuses"),
    )


def get_latest_documents(documents: DataFrame, *fields: str) -> DataFrame:
    """Return the latest document for each cluster, which represents its current state."""
    return get_latest_per_key(
        select_entry_fields(documents, *fields), ["cluster_id"], FETCH_ORDER
    )


def get_daily_snapshots(documents: DataFrame, *fields: str) -> DataFrame:
    """Return the latest document per cluster and day. This bounds per-cluster windows to one row per day."""
    return get_latest_per_key(
        select_entry_fields(documents, *fields),
        ["cluster_id", "snapshot_date"],
        FETCH_ORDER,
    )


def has_libraries() -> Column:
    return coalesce(array_size("library_statuses") > 0, lit(False))


def library_set() -> Column:
    """Return a document's sorted, distinct, non-null library strings, or an empty array if its list is null."""
    return coalesce(
        sort_array(array_distinct(array_compact("library_statuses.library"))), array()
    )


def last_entry_per_library() -> Column:
    """Return ``(library, pos, bucket)`` of a document's last entry for each distinct non-null library string."""
    indexed_entries = transform(
        "library_statuses",
        lambda e, i: struct(
            e["library"].alias("library"),
            i.alias("pos"),
            bucket_of(e["status"]).alias("bucket"),
        ),
    )

    def keep_last_per_library(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda e, i: e["library"].isNotNull()
            & ~e["library"].eqNullSafe(get(sorted_entries, i + 1)["library"]),
        )

    return transform(array(sort_array(indexed_entries)), keep_last_per_library)[0]


def descriptor_set() -> Column:
    """Return a document's distinct canonical descriptors, excluding null and malformed ones; empty for a null list."""
    descriptors = transform("library_statuses.library", canonical)
    return coalesce(array_distinct(array_compact(descriptors)), array())


def get_current_libraries(documents: DataFrame) -> DataFrame:
    """Return ``(cluster_id, libraries)`` for each cluster whose latest document has at least one library."""
    latest = get_latest_documents(documents, "library").select(
        "cluster_id", library_set().alias("libraries")
    )
    return latest.filter(size("libraries") > 0)


def _explode_entries(
    documents: DataFrame, statuses: Column, keep_empty: bool = False
) -> DataFrame:
    explode_fn = posexplode_outer if keep_empty else posexplode
    document_cols = [
        column for column in documents.columns if column != "library_statuses"
    ]
    exploded = documents.select(
        *document_cols, explode_fn(statuses).alias("pos", "entry")
    ).select(*document_cols, "pos", "entry.*")
    return exploded.withColumn("bucket", bucket_of(col("status")))


def entries(documents: DataFrame) -> DataFrame:
    """Return one row per entry, with the document's columns, a 0-based ``pos``, the entry's fields and its ``bucket``."""
    return _explode_entries(documents, col("library_statuses"))


def get_failed_entries(documents: DataFrame) -> DataFrame:
    """Return the failed entries, which an export reports instead of copying."""
    return entries(documents).filter(in_bucket(FAILED))


def classify_entries(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return ``entries`` plus ``descriptor`` and ``kind`` (null if malformed), ``is_file``, ``uri`` and ``file_name``.

    With ``keep_empty``, a document without entries produces one row with a null ``pos``.
    """
    # Validate before the explode so that downstream filters do not repeat the validation.
    validated = transform(
        "library_statuses", lambda e: e.withField("descriptor", canonical(e["library"]))
    )
    descriptor = col("descriptor")
    return (
        _explode_entries(documents, validated, keep_empty)
        .withColumns(
            {
                "kind": kind_of(descriptor),
                "is_file": is_file(descriptor),
                "uri": uri_of(descriptor),
            }
        )
        .withColumn("file_name", basename(col("uri")))
    )


def is_exported_file() -> Column:
    """Return whether an export copies a classified entry: true for a file with any status other than failed."""
    return ~in_bucket(FAILED) & col("is_file")
