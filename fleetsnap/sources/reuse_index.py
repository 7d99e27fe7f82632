"""Index of files that incremental exports skipped because an earlier backup has identical content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.sources.stored_tables import KeyedTable, Table

FILE_VERSION_COLUMNS = ("modified_at", "path", "size_bytes")


class ReuseIndex:
    """A persistent mapping from a ``path`` referenced by a manifest to the ``base_path`` that stores its content.

    The companion ``digests`` table caches hashes of backed-up files, valid while their size and modification time
    are unchanged.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        table = Table(spark, location, "path string, base_path string, run_no int")
        self.rows = KeyedTable(table, ["path"], ["run_no"])
        digest_schema = (
            "path string, modified_at timestamp, size_bytes bigint, sha256 string"
        )
        self.digests = Table(spark, f"{location.rstrip('/')}_digests", digest_schema)

    def read(self) -> DataFrame:
        return self.rows.read().dropna().drop("run_no")

    def record(self, files: DataFrame) -> None:
        """Upsert a run's ``(path, base_path)`` rows.

        A null ``base_path`` means the file was copied, and acts as a tombstone for any existing mapping.
        """
        tombstones = skew_safe_join(
            files.filter(col("base_path").isNull()), self.read(), "path", "semi"
        )
        self.rows.upsert(
            files.dropna()
            .union(tombstones)
            .withColumn("run_no", lit(self.rows.next_number("run_no")))
        )

    def follow(self, df: DataFrame, path_column: str) -> DataFrame:
        """Resolve each path in ``path_column`` to its base path, leaving unmapped paths unchanged."""
        mappings = self.read().toDF(path_column, "_base")
        return (
            skew_safe_join(df, mappings, path_column)
            .withColumn(path_column, coalesce("_base", path_column))
            .drop("_base")
        )
