"""Serialize and parse manifests, the status documents that exports save alongside each cluster's copied files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)

from fleetsnap.functions.descriptors import canonical
from fleetsnap.functions.json_text import parse_json_with_list_field, quote
from fleetsnap.functions.paths import parse_path_columns
from fleetsnap.functions.text import joined
from fleetsnap.operators.snapshots import classify_entries
from fleetsnap.sources.file_stores import FileStore
from fleetsnap.sources.stored_tables import Table
from fleetsnap.workspace import checkpoint

# Read fields as strings so that a type mismatch in one field doesn't invalidate the whole manifest.
MANIFEST_SCHEMA = "struct<cluster_id: string, library_statuses: array<struct<library: string, status: string, messages: string>>>"
_OBJECTS_ONLY_SCHEMA = "library_statuses array<struct<library: map<string, string>>>"


def render_manifest() -> Column:
    """Serialize a status document as manifest JSON, with one entry per line.

    Valid descriptors are written as JSON objects and malformed ones as strings.
    """

    def render_entry(entry: Column) -> Column:
        library = coalesce(canonical(entry["library"]), quote(entry["library"]))
        messages = coalesce(to_json(entry["messages"]), lit("null"))
        return joined(
            '{"library": ',
            library,
            ', "status": ',
            quote(entry["status"]),
            ', "messages": ',
            messages,
            "}",
        )

    return joined(
        '{\n  "cluster_id": ',
        quote(col("cluster_id")),
        ',\n  "cluster_name": ',
        quote(col("cluster_name")),
        ',\n  "library_statuses": [\n    ',
        array_join(transform("library_statuses", render_entry), ",\n    "),
        "\n  ]\n}\n",
    )


def _parse_typed_entries(raw_json: Column, entries: Column) -> Column:
    # With a string schema, a descriptor object and a string containing its JSON are indistinguishable. Reparse the
    # few manifests that may contain such strings to identify them and restore their quotes.
    object_entries = from_json(
        when(raw_json.rlike(r'"library"\s*:\s*"'), raw_json), _OBJECTS_ONLY_SCHEMA
    )["library_statuses"]

    def parse_entry(entry: Column, object_entry: Column) -> Column:
        is_non_object = (
            object_entry.isNotNull()
            & object_entry["library"].isNull()
            & entry["library"].isNotNull()
        )
        return struct(
            when(is_non_object, quote(entry["library"]))
            .otherwise(entry["library"])
            .alias("library"),
            entry["status"].alias("status"),
            from_json(entry["messages"], "array<string>").alias("messages"),
        )

    return zip_with(entries, coalesce(object_entries, array()), parse_entry)


def parse_manifests(
    files: DataFrame, root: str, *passthrough_columns: str
) -> DataFrame:
    """Parse ``(path, content)`` rows into ``path, slug, snapshot_date, content, sound, cluster_id, library_statuses``.

    ``sound`` is true if the manifest is a single complete UTF-8 JSON object whose library list is absent, null or a
    list of objects. Invalid manifests yield no partial results. ``passthrough_columns`` are included unchanged.
    """
    parsed_path = parse_path_columns(root, col("path"))
    raw_json = try_validate_utf8(col("content").cast("string"))
    # The generator blocks predicate pushdown, which would otherwise repeat the parse in each downstream filter.
    parsed_json = explode(
        array(parse_json_with_list_field(raw_json, MANIFEST_SCHEMA, "library_statuses"))
    )
    return files.select(
        "path", "content", *passthrough_columns, parsed_json.alias("document")
    ).select(
        "path",
        *passthrough_columns,
        parsed_path["slug"].alias("slug"),
        parsed_path["snapshot_date"].alias("snapshot_date"),
        "content",
        col("document").isNotNull().alias("sound"),
        "document.cluster_id",
        _parse_typed_entries(raw_json, col("document.library_statuses")).alias(
            "library_statuses"
        ),
    )


def read_manifests(backups: FileStore, paths: DataFrame | None = None) -> DataFrame:
    """Read and parse a store's manifests. If ``paths`` is given, skip listing and open only those files, once each."""
    is_manifest = parse_path_columns(backups.root, col("path"))["is_manifest"]
    if paths is None:
        return parse_manifests(backups.scan("content", where=is_manifest), backups.root)
    return parse_manifests(
        backups.fetch(paths, "content", where=is_manifest), backups.root
    )


def quarantine_corrupt(manifests: DataFrame, quarantine_location: str) -> DataFrame:
    """Append corrupt manifests to the quarantine table and return all manifests, checkpointed to avoid reparsing."""
    manifests = checkpoint(
        manifests.withColumn("content", when(~col("sound"), col("content")))
    )
    quarantine_table = Table(
        manifests.sparkSession, quarantine_location, "path string, content binary"
    )
    quarantine_table.append_new(manifests.filter(~col("sound")), ["path"])
    return manifests.drop("content")


def explode_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Return one row per manifest entry. A corrupt or empty manifest yields a single row with ``problem`` set."""
    has_entry = col("pos").isNotNull()
    problem = (
        when(~col("sound"), "corrupt")
        .when(~has_entry, "empty")
        .when(col("descriptor").isNull(), "no_descriptor")
    )
    n_messages = coalesce(array_size(array_compact("messages")), lit(0)).cast("bigint")
    return classify_entries(manifests, keep_empty=True).select(
        "slug",
        "snapshot_date",
        "pos",
        when(has_entry, col("cluster_id")).alias("cluster_id"),
        col("descriptor").alias("library"),
        "status",
        when(has_entry, n_messages).alias("n_messages"),
        problem.alias("problem"),
    )
