"""Streaming job that records the progress of submitted requests in the audit log until they finish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetsnap.audit.log import AuditLog
from fleetsnap.audit.trails import counts_trail
from fleetsnap.installs.progress import POLL_KEY, build_poll_bitmaps, with_totals
from fleetsnap.operators.bitmaps import count_set_bits, merge_bitmaps
from fleetsnap.operators.keyed import get_latest_per_key
from fleetsnap.restore.outbox import Outbox
from fleetsnap.streaming.buckets import BucketedTable
from fleetsnap.streaming.jobs import MergeableStateJob, with_batch_id
from fleetsnap.workspace import checkpoint

_LINE_KEY = "unique_identifier"
_WRITTEN_LINES_SCHEMA = "unique_identifier string, origin string, run_id bigint, pos int, message string, batch_id bigint"


class ProgressLog(MergeableStateJob):
    """Writes per-poll counts and completion lines to ``log`` under the matching request in ``outbox``.

    Each micro-batch recomputes the log lines of the affected runs and diffs them against those already written. New lines
    are appended. Late data can change a line or end a run earlier, in which case the affected lines are corrected or retracted.
    """

    keys = ("run_id",)

    def __init__(
        self,
        polls: DataFrame,
        outbox: Outbox,
        log: AuditLog,
        state_dir: str,
        format: str = "parquet",
    ) -> None:
        super().__init__(polls, state_dir, format)
        self.outbox = outbox
        self.log = log
        table = self.table("written", _WRITTEN_LINES_SCHEMA)
        self.written = BucketedTable(
            table,
            self.ledger.bucket,
            lambda df: get_latest_per_key(df, [_LINE_KEY], ["batch_id"]),
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        return build_poll_bitmaps(df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        summary, buckets = self.record(batch_df, batch_id)
        history = summary.unionByName(
            self.earlier(self.ledger, summary, buckets, batch_id)
        )
        expected = counts_trail(
            with_totals(count_set_bits(merge_bitmaps(history, POLL_KEY), POLL_KEY)),
            self.outbox.runs(),
        )
        existing = self.written.merge(
            self.earlier(self.written, summary, buckets, batch_id)
        )
        joined = expected.join(
            existing.withColumnRenamed("message", "before"),
            [_LINE_KEY, "origin", "run_id", "pos"],
            "full",
        )
        changes = checkpoint(joined.filter(~col("message").eqNullSafe(col("before"))))
        self.log.append(changes.filter(col("batch_id").isNull()))
        self.log.correct(changes.filter(col("batch_id").isNotNull()), batch_id)
        self.written.append(with_batch_id(changes, batch_id), buckets, batch_id)

    def read(self) -> DataFrame:
        """Return the current version of the audit log lines written by this job."""
        lines = (
            self.written.merge(self.written.read())
            .drop("message")
            .join(self.log.read(), _LINE_KEY)
        )
        key_exprs = (
            "origin",
            "run_id AS request_id",
            "record_timestamp AS poll_ts",
            "pos AS line_no",
        )
        return lines.selectExpr(
            *key_exprs, "source_cluster", "target_cluster", "message"
        )
