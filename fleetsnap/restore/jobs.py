"""Jobs that convert restore and manual install requests into ordered install lists and write them to an outbox."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from fleetsnap.audit.log import AuditLog
from fleetsnap.audit.trails import import_runs, location_trail, progress_trail
from fleetsnap.functions.dates import parse_day
from fleetsnap.functions.descriptors import kind_of, uri_of
from fleetsnap.functions.json_text import json_array
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.plans.names import with_targets
from fleetsnap.plans.restores import (
    read_requested_manifests,
    plan_unverified_entries,
    plan_verified_entries,
    with_requested_manifest,
)
from fleetsnap.plans.specs import normalize
from fleetsnap.restore.outbox import REQUEST_KEYS, SUBMITTED, Outbox
from fleetsnap.sources.file_stores import BackupStore
from fleetsnap.sources.reuse_index import ReuseIndex
from fleetsnap.workspace import checkpoint


@dataclass(frozen=True)
class Submission:
    """A validated batch of requests not yet sent. ``runs`` holds the accepted ones, ``libraries`` what they install."""

    requests: DataFrame
    runs: DataFrame
    libraries: DataFrame
    rejected_entries: DataFrame
    audit_rows: DataFrame

    def send(
        self,
        outbox: Outbox,
        log: AuditLog | None = None,
        polls: DataFrame | None = None,
    ) -> DataFrame:
        """Idempotently write the requests to the outbox and audit log, including progress if ``polls`` is given."""
        outbox.post(self.requests, self.rejected_entries)
        if log is not None:
            log.append(self.audit_rows)
            if polls is not None:
                log.append(progress_trail(polls, self.runs))
        return self.requests


def _install_list_aggregates() -> list[Column]:
    """Return aggregates that collect non-null ``library_json`` values, ordered by ``pos``, into a request payload."""
    items = collect_list(
        when(col("library_json").isNotNull(), struct("pos", "library_json"))
    )
    return [
        json_array(sort_array(items)["library_json"]).alias("libraries"),
        count("library_json").alias("n_libraries"),
    ]


def _with_outcome(
    requests: DataFrame,
    clusters: DataFrame,
    reject_reason: Column,
    outbox: Outbox | None,
) -> DataFrame:
    """Add ``outcome`` and null out the payload of rejected requests.

    The order of precedence is ``reject_reason``, a target lookup error, an outbox conflict, then ``submitted``.
    """
    payload_columns = ("target_cluster_id", "manifest_path", "libraries", "n_libraries")
    outcome = coalesce(reject_reason, "name_problem", lit(SUBMITTED))
    outcomes = with_targets(requests, clusters).withColumn("outcome", outcome)
    if outbox is not None:
        outcomes = outbox.reconcile(outcomes)
    masked_payload = {
        column: when(col("outcome") == SUBMITTED, col(column))
        for column in payload_columns
    }
    return checkpoint(outcomes.withColumns(masked_payload).drop("name_problem"))


def _build_import_runs(outcomes: DataFrame) -> DataFrame:
    return import_runs(outcomes.filter(col("outcome") == SUBMITTED).drop("libraries"))


def prepare_restores(
    requests: DataFrame,
    clusters: DataFrame,
    backups: BackupStore,
    verify: bool = False,
    index: ReuseIndex | None = None,
    outbox: Outbox | None = None,
) -> Submission:
    """Validate restore requests and prepare their submission. Each manifest's install list is built only once."""
    restore_columns = {
        "origin": lit("restore"),
        "snapshot_date": parse_day(col("import_date")),
    }
    requests = with_requested_manifest(requests, backups.root).withColumns(
        restore_columns
    )
    manifests = checkpoint(read_requested_manifests(requests, backups))
    plan = (
        plan_verified_entries(manifests, backups, index)
        if verify
        else plan_unverified_entries(manifests, backups.root)
    )
    entries = checkpoint(plan.withColumnRenamed("restore_json", "library_json"))
    install_lists = (
        manifests.select("manifest_path", "sound")
        .join(
            entries.groupBy("manifest_path").agg(*_install_list_aggregates()),
            "manifest_path",
            "left",
        )
        .fillna({"libraries": "[]", "n_libraries": 0})
    )
    reject_reason = when(col("sound").isNull(), "no_snapshot").when(
        ~col("sound"), "corrupt_manifest"
    )
    outcomes = _with_outcome(
        skew_safe_join(requests, install_lists, "manifest_path"),
        clusters,
        reject_reason,
        outbox,
    ).drop("sound")

    runs = _build_import_runs(outcomes)
    run_entries = skew_safe_join(runs, entries, "manifest_path", "inner")
    libraries = run_entries.filter("reject_reason IS NULL")
    rejected_entries = run_entries.filter("reject_reason IS NOT NULL")
    return Submission(
        outcomes,
        runs,
        libraries,
        rejected_entries,
        location_trail(libraries, opened=runs),
    )


def prepare_installs(
    specs: DataFrame, clusters: DataFrame, outbox: Outbox | None = None
) -> Submission:
    """Validate manual install lists and prepare their submission.

    Each list uses the target cluster of its first entry. Malformed entries are excluded from the payload.
    """
    entries = checkpoint(normalize(specs).drop("warning")).withColumn(
        "origin", lit("list")
    )
    is_valid = col("library_json").isNotNull()
    install_lists = entries.groupBy(REQUEST_KEYS).agg(
        F.min("requested_at").alias("requested_at"),
        min_by("target_cluster", "pos").alias("target_cluster"),
        *_install_list_aggregates(),
        count_if(~is_valid).alias("n_rejected"),
    )
    null_string = lit(None).cast("string")
    null_backup_columns = {
        "source_cluster": null_string,
        "manifest_path": null_string,
        "snapshot_date": null_string.cast("date"),
    }
    outcomes = _with_outcome(
        install_lists.withColumns(null_backup_columns), clusters, null_string, outbox
    )

    runs = _build_import_runs(outcomes)
    descriptor = col("library_json")
    valid_entries = entries.filter(is_valid).select(
        "request_id",
        "pos",
        "library_json",
        kind_of(descriptor).alias("kind"),
        uri_of(descriptor).alias("location"),
    )
    rejected_entries = entries.filter(~is_valid).withColumns(
        {"library": col("spec_json"), "reject_reason": lit("malformed")}
    )
    libraries = skew_safe_join(valid_entries, runs, "request_id", "inner")
    return Submission(
        outcomes, runs, libraries, rejected_entries, location_trail(libraries)
    )


def restore_backups(
    requests: DataFrame,
    clusters: DataFrame,
    backups: BackupStore,
    outbox: Outbox,
    log: AuditLog | None = None,
    polls: DataFrame | None = None,
    verify: bool = False,
    index: ReuseIndex | None = None,
) -> DataFrame:
    """Submit the libraries that each request's source cluster had on the exact requested date.

    Returns the requests with their ``outcome`` and install list. With ``verify``, files are referenced by their actual
    backup path, and those that were never copied or were overwritten are rejected rather than failing at install time.
    Restoring an incremental backup requires ``verify`` and its ``index``.
    """
    return prepare_restores(requests, clusters, backups, verify, index, outbox).send(
        outbox, log, polls
    )


def submit_install_lists(
    specs: DataFrame,
    clusters: DataFrame,
    outbox: Outbox,
    log: AuditLog | None = None,
    polls: DataFrame | None = None,
) -> DataFrame:
    """Submit manual install lists to their target clusters. Returns one row per list with its ``outcome``."""
    return prepare_installs(specs, clusters, outbox).send(outbox, log, polls)
