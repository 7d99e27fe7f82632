"""Run the streaming jobs over a directory of input tables. Each starts from empty state and processes all available data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsnap.audit.log import AuditLog
from fleetsnap.restore.jobs import submit_install_lists, restore_backups
from fleetsnap.restore.outbox import Outbox
from fleetsnap.sources.tables import Tables
from fleetsnap.streaming import fleet, installs, logs
from fleetsnap.streaming.progress_log import ProgressLog
from fleetsnap.workspace import new_scratch_path


def monitor_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate install progress in ten-second windows."""
    polls = Tables(spark, data_dir).stream("install_polls")
    return installs.InstallMonitor(
        polls, new_scratch_path(spark, "install-monitor")
    ).catch_up()


def monitor_recent_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate install progress in ten-second windows, computing counts at read time to keep triggers short."""
    polls = Tables(spark, data_dir).stream("install_polls")
    return installs.RecentInstallMonitor(
        polls, new_scratch_path(spark, "recent-installs")
    ).catch_up()


def stream_install_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the state of each install, treating its first finished poll as final."""
    polls = Tables(spark, data_dir).stream("install_polls")
    return installs.InstallStates(
        polls, new_scratch_path(spark, "install-states")
    ).catch_up()


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit all restores and manual install lists, then log their progress to completion as polls arrive."""
    tables = Tables(spark, data_dir)
    job_dir = new_scratch_path(spark, "progress-log")
    outbox = Outbox(spark, f"{job_dir}/outbox")
    log = AuditLog(spark, f"{job_dir}/log", "import_date")
    restore_backups(
        tables.read("restore_requests"),
        tables.read("clusters"),
        tables.backup_files(),
        outbox,
    )
    submit_install_lists(tables.read("library_specs"), tables.read("clusters"), outbox)
    return ProgressLog(
        tables.stream("install_polls"), outbox, log, f"{job_dir}/state"
    ).catch_up()


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each library that transitions to failed during an install."""
    polls = Tables(spark, data_dir).stream("install_polls")
    return installs.FailureAlerts(
        polls, new_scratch_path(spark, "failure-alerts")
    ).catch_up()


def stream_request_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match restore requests with polls to detect requests that no cluster picks up in time."""
    tables = Tables(spark, data_dir)
    requests = tables.stream("restore_requests")
    polls = tables.stream("install_polls")
    return installs.RequestPickupMonitor(
        requests, polls, new_scratch_path(spark, "request-pickups")
    ).catch_up()


def stream_inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed status documents into a table of each cluster's current libraries."""
    documents = Tables(spark, data_dir).stream("status_docs")
    return fleet.CurrentInventory(
        documents, new_scratch_path(spark, "inventory")
    ).catch_up()


def stream_restore_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate restore requests as they arrive and write each valid request to the outbox exactly once."""
    tables = Tables(spark, data_dir)
    job_dir = new_scratch_path(spark, "restore-dispatch")
    requests = tables.stream("restore_requests")
    return fleet.RestoreDispatcher(
        requests, tables.read("clusters"), tables.backup_files(), job_dir
    ).catch_up()


def stream_audit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed log lines into the audit table and summarize the stored records per run."""
    lines = Tables(spark, data_dir).stream("log_lines")
    return logs.AuditIngest(lines, new_scratch_path(spark, "audit-ingest")).catch_up()


def stream_export_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file copy failure rate over a one-hour sliding window."""
    lines = Tables(spark, data_dir).stream("log_lines")
    return logs.CopyFailureRates(
        lines, new_scratch_path(spark, "copy-failures")
    ).catch_up()
