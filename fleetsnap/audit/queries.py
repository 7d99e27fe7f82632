"""Audit jobs that read a directory of input tables and append to new tables in the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsnap.audit import lines, messages, reports
from fleetsnap.audit.log import AuditLog, merge_audit_logs
from fleetsnap.functions.dates import utc_midnight
from fleetsnap.functions.paths import DEFAULT_ROOT
from fleetsnap.operators.snapshots import get_daily_snapshots
from fleetsnap.restore.jobs import prepare_restores
from fleetsnap.sources.tables import Tables
from fleetsnap.workspace import checkpoint, new_scratch_path


def restore_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the source location of each library for every restore that can be submitted."""
    tables = Tables(spark, data_dir)
    restores = prepare_restores(
        tables.read("restore_requests"), tables.read("clusters"), tables.backup_files()
    )
    appended = AuditLog(
        spark, new_scratch_path(spark, "import-log"), "import_date"
    ).append(restores.audit_rows)
    return appended.selectExpr(
        "run_id AS request_id",
        "step",
        "pos",
        "source_cluster",
        "target_cluster",
        "import_date",
        "type",
        "message",
    )


def _append_to_log_copy(
    tables: Tables, table_name: str, date_column: str, action: str
) -> DataFrame:
    output_dir = new_scratch_path(tables.spark, table_name)
    log = AuditLog(tables.spark, f"{output_dir}/log", date_column)
    log.table.append(tables.read(table_name))
    return lines.append_log_lines(
        tables.read("log_lines"), action, log, f"{output_dir}/quarantine"
    )


def append_export_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw export messages, as typed rows, to a copy of the export audit table."""
    return _append_to_log_copy(
        Tables(spark, data_dir), "export_log", "export_date", messages.EXPORT
    )


def append_import_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw restore and install messages, as typed rows, to a copy of the import audit table."""
    return _append_to_log_copy(
        Tables(spark, data_dir), "import_log", "import_date", messages.IMPORT
    )


def unify_audit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export and import audit tables into one ordered, deduplicated table."""
    tables = Tables(spark, data_dir)
    return merge_audit_logs(
        tables.read("export_log"),
        tables.read("import_log"),
        new_scratch_path(spark, "audit-log"),
    )


def parse_export_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw export messages into events, with full names, paths and errors in separate columns."""
    return lines.parse_export_lines(Tables(spark, data_dir).read("log_lines"))


def parse_import_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw restore and install messages into events with full locations and progress counts."""
    return lines.parse_import_lines(Tables(spark, data_dir).read("log_lines"))


def export_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clusters processed, files saved and failures in each export run."""
    return reports.compute_export_metrics(Tables(spark, data_dir).read("export_log"))


def import_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of requested libraries and the latest progress counts for each restore or install."""
    return reports.compute_import_metrics(Tables(spark, data_dir).read("import_log"))


def export_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every file logged as exported exists in the backup tree."""
    tables = Tables(spark, data_dir)
    return reports.reconcile_exports(tables.read("export_log"), tables.backup_files())
