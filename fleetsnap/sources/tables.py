"""Schemas and readers for the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetsnap.functions.paths import DEFAULT_ROOT
from fleetsnap.sources.file_stores import FileTable


def build_audit_schema(date_column: str) -> str:
    """Return the DDL schema of an audit table. Audit tables differ only in the name of the date column."""
    return (
        "unique_identifier string, record_timestamp timestamp, source_cluster string, target_cluster string, "
        f"{date_column} date, path string, type string, message string, load_id timestamp, action string"
    )


SCHEMAS = {
    "clusters": "cluster_id string, cluster_name string",
    "cluster_listings": "listing_id bigint, listed_at timestamp, body string",
    "status_docs": (
        "doc_id bigint, cluster_id string, cluster_name string, snapshot_date date, fetched_at timestamp, "
        "library_statuses array<struct<library: string, status: string, messages: array<string>>>"
    ),
    "source_files": "uri string, modified_at timestamp, content binary",
    "backup_files": "path string, modified_at timestamp, content binary",
    "export_requests": "export_id bigint, requested_at timestamp, cluster_names array<string>",
    "restore_requests": (
        "request_id bigint, requested_at timestamp, source_cluster string, target_cluster string, import_date string"
    ),
    "library_specs": "request_id bigint, requested_at timestamp, target_cluster string, pos int, spec_json string",
    "install_polls": "run_id bigint, cluster_id string, poll_ts timestamp, pos int, library string, status string",
    "log_lines": (
        "line_id bigint, record_timestamp timestamp, action string, message string, load_id timestamp, "
        "source_arg string, target_arg string, date_arg string"
    ),
    "export_log": build_audit_schema("export_date"),
    "import_log": build_audit_schema("import_date"),
}


@dataclass(frozen=True)
class Tables:
    """Reader for a folder with one ``NAME.parquet`` file or directory per input table."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read the table as a stream. ``options`` are passed to the file source, e.g. ``maxBytesPerTrigger``."""
        # The file source treats a plain path as a directory, so use a glob to also match a single file.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(pattern)
        )

    def source_files(self) -> FileTable:
        """Return the files referenced by library descriptors, keyed by URI."""
        return FileTable(self.read("source_files").withColumnRenamed("uri", "path"))

    def backup_files(self) -> FileTable:
        """Return the backup files written by previous exports."""
        return FileTable(self.read("backup_files"), DEFAULT_ROOT)
