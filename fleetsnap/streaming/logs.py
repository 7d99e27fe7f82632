"""Streaming jobs for console log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from fleetsnap.audit import messages as text
from fleetsnap.audit.lines import LINE_KEY, to_audit_rows
from fleetsnap.audit.log import AuditLog
from fleetsnap.functions.text import WHITESPACE_PATTERN, strip
from fleetsnap.operators.bitmaps import count_set_bits, merge_bitmaps, to_bitmaps
from fleetsnap.sources.tables import SCHEMAS
from fleetsnap.streaming.jobs import IncrementalTable, StreamJob


class AuditIngest(StreamJob):
    """Ingests each log line exactly once on arrival, so that logs are preserved even if a run crashes.

    Lines with an unrecognized action or a blank message are written to the quarantine table.
    """

    def __init__(
        self, log_lines: DataFrame, folder: str, format: str = "parquet"
    ) -> None:
        super().__init__(log_lines, folder, format)
        self.log = AuditLog(self.spark, f"{folder}/log", format=format)
        self.quarantine = self.table("quarantine", SCHEMAS["log_lines"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        has_text = col("message").rlike(f"[^{WHITESPACE_PATTERN}]")
        is_valid = (col("action").isin(text.EXPORT, text.IMPORT) & has_text).eqNullSafe(
            True
        )
        self.log.append(
            to_audit_rows(batch_df.filter(is_valid).dropDuplicates(["line_id"]))
        )
        self.quarantine.append_new(
            batch_df.filter(~is_valid).dropDuplicates(["line_id"]), LINE_KEY
        )

    def read(self) -> DataFrame:
        """Return each run's line counts and time range, and whether it logged a completion message."""
        is_completion = strip(col("message")).isin(
            text.EXPORT_FINISHED, text.IMPORT_FINISHED
        )
        accepted = self.log.read().select(
            "load_id", "record_timestamp", "action", is_completion.alias("closes")
        )
        quarantined = self.quarantine.read().select(
            "load_id", "record_timestamp", lit(False).alias("closes")
        )
        return (
            accepted.unionByName(quarantined, allowMissingColumns=True)
            .groupBy("load_id")
            .agg(
                count_if(col("action") == text.EXPORT).alias("n_export"),
                count_if(col("action") == text.IMPORT).alias("n_import"),
                count_if(col("action").isNull()).alias("n_quarantined"),
                F.min("record_timestamp").alias("first_at"),
                F.max("record_timestamp").alias("last_at"),
                bool_or("closes").alias("finished"),
            )
        )


class CopyFailureRates(IncrementalTable):
    """Computes the file copy failure rate over a one-hour sliding window."""

    keys = ("window_start",)

    def summarize(self, df: DataFrame) -> DataFrame:
        is_failure = col("message").contains(text.COPY_FAILED)
        is_success = col("message").contains(text.FILE_COPIED_PREFIX)
        copy_events = df.filter(
            (col("action") == text.EXPORT) & (is_failure | is_success)
        )
        window = F.window("record_timestamp", "1 hour", "15 minutes")
        windowed = copy_events.select(
            window["start"].alias("window_start"), "line_id", is_failure.alias("failed")
        )
        return to_bitmaps(
            windowed,
            self.keys,
            "line_id",
            n_copied=~col("failed"),
            n_failed=col("failed"),
        )

    def conclude(self, partial_aggs: DataFrame) -> DataFrame:
        counts = count_set_bits(merge_bitmaps(partial_aggs, self.keys), self.keys)
        return counts.withColumn(
            "failure_rate", col("n_failed") / (col("n_copied") + col("n_failed"))
        )
