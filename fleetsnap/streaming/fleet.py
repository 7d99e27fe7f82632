"""Streaming jobs for status documents and restore requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fleetsnap.audit.log import AuditLog
from fleetsnap.operators.keyed import get_latest_per_key
from fleetsnap.operators.snapshots import FETCH_ORDER, entries, get_latest_documents
from fleetsnap.restore.jobs import restore_backups
from fleetsnap.restore.outbox import Outbox
from fleetsnap.sources.file_stores import BackupStore
from fleetsnap.streaming.buckets import BucketedTable
from fleetsnap.streaming.jobs import StreamJob


class CurrentInventory(StreamJob):
    """Maintains the current library inventory of each cluster.

    A cluster's full library list is stored as one versioned row, so a single upsert inserts, updates and deletes its
    entries atomically. Empty lists are retained so that late-arriving older documents cannot override them.
    """

    _SCHEMA = (
        "cluster_id string, fetched_at timestamp, doc_id bigint, "
        "library_statuses array<struct<library: string, status: string>>"
    )

    def __init__(
        self, documents: DataFrame, folder: str, format: str = "parquet"
    ) -> None:
        super().__init__(documents, folder, format)
        table = self.table("inventory", self._SCHEMA)
        self.lists = BucketedTable(
            table,
            lit(0),
            lambda df: get_latest_per_key(df, ["cluster_id"], FETCH_ORDER),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lists.append(
            get_latest_documents(batch_df, "library", "status"), [0], batch_id
        )

    def read(self) -> DataFrame:
        latest_documents = self.lists.merge(self.lists.read())
        return entries(latest_documents).select(
            "cluster_id", "pos", "library", "status", "doc_id", "fetched_at"
        )


class RestoreDispatcher(StreamJob):
    """Validates incoming restore requests and writes each valid request to the outbox exactly once."""

    def __init__(
        self,
        requests: DataFrame,
        clusters: DataFrame,
        backups: BackupStore,
        folder: str,
        log: AuditLog | None = None,
        format: str = "parquet",
    ) -> None:
        super().__init__(requests, folder, format)
        self.clusters = clusters
        self.backups = backups
        self.log = log
        self.outbox = Outbox(self.spark, f"{folder}/outbox", format)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        restore_backups(
            batch_df.dropDuplicates(["request_id"]),
            self.clusters,
            self.backups,
            self.outbox,
            self.log,
        )

    def read(self) -> DataFrame:
        return self.outbox.outcomes().drop("origin", "libraries")
