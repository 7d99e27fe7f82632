"""The append-only audit table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error

from fleetsnap.operators.ordered import with_row_number
from fleetsnap.sources.stored_tables import KeyedTable, Table
from fleetsnap.sources.tables import build_audit_schema
from fleetsnap.workspace import checkpoint

LOG_ORDER = ("record_timestamp", "unique_identifier")


def _require_non_null(column: str) -> Column:
    return coalesce(col(column), raise_error(f"an audit row needs a {column}"))


class AuditLog:
    """A table with the ten audit columns, identified by a path or a catalog name.

    ``date_column`` names the snapshot date column; ``format`` is any table format that the session supports.
    Rows are immutable. Incorrect rows are overridden by entries in the companion ``corrections`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        date_column: str = "snapshot_date",
        format: str = "parquet",
    ) -> None:
        self.table = Table(spark, location, build_audit_schema(date_column), format)
        corrections_schema = "unique_identifier string, message string, revision bigint"
        corrections = Table(
            spark, f"{location.rstrip('/')}_corrections", corrections_schema, format
        )
        self.corrections = KeyedTable(corrections, ["unique_identifier"], ["revision"])
        self.date_column = date_column

    def read(self) -> DataFrame:
        """Return the audit rows with corrections applied."""
        if not self.corrections.table.exists():
            return self.table.read()
        corrections = self.corrections.read().withColumnRenamed("message", "corrected")
        is_active = col("revision").isNull() | col("corrected").isNotNull()
        df = (
            self.table.read()
            .join(corrections, "unique_identifier", "left")
            .filter(is_active)
        )
        return df.withColumn("message", coalesce("corrected", "message")).drop(
            "corrected", "revision"
        )

    def correct(self, df: DataFrame, revision: int) -> None:
        """Override the messages of stored rows. A null message soft-deletes the row, and the highest revision wins."""
        if not df.isEmpty():
            self.corrections.upsert(df.withColumn("revision", lit(revision)))

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows that are not yet stored, in timestamp order, and return them with any extra columns."""
        df = df.withColumnRenamed("snapshot_date", self.date_column)
        new_df = checkpoint(
            self.table.unseen(
                df.withColumns({c: _require_non_null(c) for c in LOG_ORDER}), LOG_ORDER
            )
        )
        self.table.append(new_df.orderBy(*LOG_ORDER))
        return new_df


def merge_audit_logs(
    export_log: DataFrame, import_log: DataFrame, location: str
) -> DataFrame:
    """Merge both audit tables into one deduplicated, time-ordered table with a single date column.

    Returns the merged table with per-run line numbers. These are not stored, as late-arriving rows would change them.
    """
    table = Table(
        export_log.sparkSession,
        location,
        f"origin string, {build_audit_schema('snapshot_date')}",
    )
    exports = export_log.withColumnRenamed("export_date", "snapshot_date").withColumn(
        "origin", lit("export_log")
    )
    imports = import_log.withColumnRenamed("import_date", "snapshot_date").withColumn(
        "origin", lit("import_log")
    )
    new_df = table.unseen(exports.unionByName(imports), [*LOG_ORDER, "origin"])
    table.append(
        new_df.dropDuplicates(["origin", "unique_identifier"]).orderBy(*LOG_ORDER)
    )
    return with_row_number(table.read(), ["origin", "load_id"], LOG_ORDER, "line_no")
