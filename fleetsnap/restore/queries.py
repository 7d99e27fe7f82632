"""Install and restore jobs over a folder of input tables, using a new outbox and log in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsnap.audit.log import AuditLog
from fleetsnap.restore import jobs, spread
from fleetsnap.restore.outbox import Outbox
from fleetsnap.sources.tables import Tables
from fleetsnap.workspace import new_scratch_path


def install_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert manual lists of shorthand specs into install requests for their target clusters."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "install")
    outbox = Outbox(spark, f"{scratch_dir}/outbox")
    log = AuditLog(spark, f"{scratch_dir}/log", "import_date")
    return jobs.submit_install_lists(
        tables.read("library_specs"), tables.read("clusters"), outbox, log
    ).select(
        "request_id",
        "target_cluster",
        "outcome",
        "target_cluster_id",
        "libraries",
        "n_libraries",
        "n_rejected",
    )


def restore_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit restores that reference only verified backup files, and log their progress through to completion."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "restore")
    outcomes = jobs.restore_backups(
        tables.read("restore_requests"),
        tables.read("clusters"),
        tables.backup_files(),
        Outbox(spark, f"{scratch_dir}/outbox"),
        AuditLog(spark, f"{scratch_dir}/log", "import_date"),
        tables.read("install_polls"),
        verify=True,
    )
    return outcomes.select(
        "request_id", "outcome", "target_cluster_id", "libraries", "n_libraries"
    )


def write_install_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write restores and manual install lists to one outbox, and return the requests queued for the install service."""
    tables = Tables(spark, data_dir)
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"), "json")
    jobs.restore_backups(
        tables.read("restore_requests"),
        tables.read("clusters"),
        tables.backup_files(),
        outbox,
    )
    jobs.submit_install_lists(
        tables.read("library_specs"), tables.read("clusters"), outbox
    )
    return outbox.requests.read().drop(
        "requested_at", "source_cluster", "target_cluster", "snapshot_date"
    )


def restore_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each logged restore back to the cluster where its libraries originated."""
    return spread.trace_lineage(Tables(spark, data_dir).read("import_log"))


def cluster_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clusters transitively connected by restore requests to show how far a faulty library could propagate."""
    return spread.find_cluster_families(
        Tables(spark, data_dir).read("restore_requests")
    )
