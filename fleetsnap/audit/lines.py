"""Parse raw console log lines from earlier runs into audit rows or events.

Audit rows follow the conventions of the existing tables, which truncate names at a colon and paths at an arrow. Events
preserve full names, paths and errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    split,
    split_part,
    struct,
    translate,
    when,
)

from fleetsnap.audit import messages as text
from fleetsnap.audit.log import AuditLog
from fleetsnap.functions.dates import parse_day, utc_day
from fleetsnap.functions.text import after, before, strip, strip_end
from fleetsnap.sources.stored_tables import Table
from fleetsnap.sources.tables import SCHEMAS

LINE_KEY = ("record_timestamp", "line_id")


def _build_marker(*parts: str) -> str:
    return "".join(text.SEPARATOR + part for part in parts)


# The text following the cluster name that identifies each export event. Checked in order; the first match wins.
_EXPORT_MARKERS = {
    "manifest": _build_marker(text.MANIFEST_TAG, ""),
    "copied": _build_marker(text.LIBRARY_TAG, text.FILE_COPIED),
    "copy_failed": _build_marker(text.LIBRARY_TAG, text.COPY_FAILED),
    "library_failed": _build_marker(text.LIBRARY_FAILED),
    "started": _build_marker(text.EXPORT_STARTED),
}


def _filter_by_action(lines: DataFrame, action: str) -> DataFrame:
    return lines.filter(col("action") == action).dropDuplicates(["line_id"])


def _export_columns(message: Column) -> dict[str, Column]:
    file_type = when(message.contains(text.MANIFEST_TAG), text.MANIFEST_TYPE).when(
        message.contains(text.LIBRARY_TAG), text.LIBRARY_TYPE
    )
    return {
        "source_cluster": when(message.contains(":"), strip(before(message, ":"))),
        "target_cluster": lit(None),
        "snapshot_date": utc_day(col("load_id")),
        "path": before(after(message, text.ARROW), text.ARROW),
        "type": when(message.contains(text.ARROW), file_type),
    }


def _import_columns(message: Column) -> dict[str, Column]:
    location = before(after(message, text.LOCATION_TAG), text.LOCATION_TAG)

    def get_location_part(part_num: int) -> Column:
        part = split_part(location, lit(text.ARROW), lit(part_num))
        return when(location.contains(text.ARROW), strip(translate(part, ":", "")))

    return {
        "source_cluster": col("source_arg"),
        "target_cluster": col("target_arg"),
        "snapshot_date": coalesce(
            parse_day(col("date_arg")), utc_day(col("record_timestamp"))
        ),
        "path": get_location_part(2),
        "type": get_location_part(1),
    }


def to_audit_rows(lines: DataFrame) -> DataFrame:
    """Convert export and import log lines to rows with ``line_id`` and the ten audit columns."""
    message = col("message")
    exports = _export_columns(message)
    imports = _import_columns(message)
    return lines.select(
        "line_id",
        md5(concat(lit("line "), "line_id")).alias("unique_identifier"),
        "record_timestamp",
        *(
            when(col("action") == text.EXPORT, exports[c])
            .otherwise(imports[c])
            .alias(c)
            for c in exports
        ),
        strip_end(message).alias("message"),
        "load_id",
        "action",
    )


def append_log_lines(
    lines: DataFrame, action: str, log: AuditLog, quarantine: str
) -> DataFrame:
    """Append the lines for ``action`` to ``log`` and return the new rows. Null messages go to ``quarantine``."""
    lines = _filter_by_action(lines, action)
    Table(lines.sparkSession, quarantine, SCHEMAS["log_lines"]).append_new(
        lines.filter("message IS NULL"), LINE_KEY
    )
    return log.append(to_audit_rows(lines.filter("message IS NOT NULL")))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each export line into an ``event`` with its ``source_cluster`` and its ``path`` or ``error``."""
    message, event = col("message"), col("event")

    def extract_at_marker(extract_fn) -> Column:
        cases = (
            when(event == name, extract_fn(message, marker))
            for name, marker in _EXPORT_MARKERS.items()
        )
        return coalesce(*cases)

    markers = {**_EXPORT_MARKERS, "finished": text.EXPORT_FINISHED}
    event_type = coalesce(
        *(when(message.contains(marker), name) for name, marker in markers.items()),
        lit("unknown"),
    )
    path_or_error = strip(after(col("rest"), text.ARROW))
    return (
        _filter_by_action(lines, text.EXPORT)
        .withColumn("event", event_type)
        .withColumn("rest", extract_at_marker(after))
        .select(
            "line_id",
            "event",
            strip(extract_at_marker(before)).alias("source_cluster"),
            when(event.isin("manifest", "copied"), path_or_error).alias("path"),
            when(event == "copy_failed", path_or_error).alias("error"),
        )
    )


def parse_progress_counts(message: Column, suffix: str) -> Column:
    """Return an ``(n, total)`` struct if the entire message matches "N/TOTAL suffix", otherwise null."""
    tokens = split(message, "[/ ]")
    counts = struct(
        tokens[0].cast("bigint").alias("n"), tokens[1].cast("bigint").alias("total")
    )
    return when(message.rlike(rf"\A[0-9]{{1,9}}/[0-9]{{1,9}} {suffix}\z"), counts)


def parse_import_lines(lines: DataFrame) -> DataFrame:
    """Parse each import line into an ``event`` with its full location or its progress counts."""
    message = col("message")
    prefix = text.LOCATION_TAG + text.SEPARATOR
    location = when(
        message.startswith(prefix) & message.contains(text.ARROW),
        after(message, prefix),
    )
    installed = parse_progress_counts(message, text.INSTALLED_COUNT_SUFFIX)
    failed = parse_progress_counts(message, text.FAILED_COUNT_SUFFIX)
    event = (
        when(message == text.RESTORE_STARTED, "started")
        .when(message == text.INSTALL_COMPLETED, "completed")
        .when(message == text.IMPORT_FINISHED, "finished")
        .when(col("installed").isNotNull(), "installed_count")
        .when(col("failed").isNotNull(), "failed_count")
        .when(col("location").isNotNull(), "location")
        .otherwise("unknown")
    )
    return (
        _filter_by_action(lines, text.IMPORT)
        .withColumn("message", strip(message))
        .withColumns({"location": location, "installed": installed, "failed": failed})
        .select(
            "line_id",
            event.alias("event"),
            strip(before(col("location"), text.ARROW)).alias("type"),
            strip(after(col("location"), text.ARROW)).alias("path"),
            *(
                coalesce("installed", "failed")[field].alias(field)
                for field in ("n", "total")
            ),
        )
    )
