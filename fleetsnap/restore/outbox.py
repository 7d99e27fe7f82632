"""Outbox tables that queue install requests for the service that applies them to clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from fleetsnap.audit.trails import import_runs
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.sources.stored_tables import Table

SUBMITTED = "submitted"
CONFLICTING_ID = "conflicting_id"
# Restores and manual install lists have independent ID sequences, so the key includes the origin.
REQUEST_KEYS = ["request_id", "origin"]
_PAYLOAD_COLUMNS = ("target_cluster_id", "manifest_path", "libraries")


class Outbox:
    """Three tables under ``folder``: submitted ``requests``, ``rejected`` requests, and ``rejected_entries``."""

    def __init__(
        self, spark: SparkSession, folder: str, format: str = "parquet"
    ) -> None:
        def make_table(name: str, columns_ddl: str) -> Table:
            return Table(
                spark,
                f"{folder}/{name}",
                f"origin string, request_id bigint, {columns_ddl}",
                format,
            )

        request_ddl = "requested_at timestamp, source_cluster string, target_cluster string, snapshot_date date"
        self.requests = make_table(
            "requests",
            f"{request_ddl}, target_cluster_id string, manifest_path string, libraries string, n_libraries bigint",
        )
        self.rejected = make_table("rejected", f"{request_ddl}, outcome string")
        self.rejected_entries = make_table(
            "rejected_entries", "pos int, library string, reject_reason string"
        )

    def reconcile(self, requests: DataFrame) -> DataFrame:
        """Preserve the original ``requested_at`` of resubmitted requests and reject IDs reused with a new payload."""
        if not self.requests.exists():
            return requests
        existing = struct(
            "requested_at", struct(*_PAYLOAD_COLUMNS).alias("payload")
        ).alias("known")
        matched = skew_safe_join(
            requests,
            self.requests.read_around(requests, "request_id").select(
                *REQUEST_KEYS, existing
            ),
            REQUEST_KEYS,
        )
        is_duplicate = col("known.payload") == struct(*_PAYLOAD_COLUMNS)
        is_conflict = (col("outcome") == SUBMITTED) & ~is_duplicate
        reconciled_columns = {
            "requested_at": when(is_duplicate, col("known.requested_at")).otherwise(
                col("requested_at")
            ),
            "outcome": when(is_conflict, CONFLICTING_ID).otherwise(col("outcome")),
        }
        return matched.withColumns(reconciled_columns).drop("known")

    def post(self, requests: DataFrame, rejected_entries: DataFrame) -> None:
        """Append each request to the table for its ``outcome``, skipping requests already in that table."""
        is_submitted = col("outcome") == SUBMITTED
        self.rejected.append_new(requests.filter(~is_submitted), REQUEST_KEYS)
        self.rejected_entries.append_new(rejected_entries, [*REQUEST_KEYS, "pos"])
        self.requests.append_new(requests.filter(is_submitted), REQUEST_KEYS)

    def runs(self) -> DataFrame:
        """Return the submitted requests as the import runs used in the audit log."""
        return import_runs(self.requests.read().drop("libraries"))

    def outcomes(self) -> DataFrame:
        """Return one row per stored request. A rejected request that succeeded on retry counts as submitted."""
        submitted = self.requests.read().select(
            *REQUEST_KEYS,
            lit(SUBMITTED).alias("outcome"),
            *_PAYLOAD_COLUMNS,
            "n_libraries",
        )
        rejected = (
            self.rejected.read()
            .select(*REQUEST_KEYS, "outcome")
            .join(submitted, REQUEST_KEYS, "anti")
        )
        return rejected.unionByName(submitted, allowMissingColumns=True)
