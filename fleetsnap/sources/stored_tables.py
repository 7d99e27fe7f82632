"""Tables maintained by jobs. They are append-only, so a failed run cannot lose existing rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from fleetsnap.operators.keyed import (
    get_latest_per_key,
    skew_safe_join,
    prefilter_by_range,
)
from fleetsnap.workspace import exists

# By default, the JSON writer truncates timestamps to milliseconds.
_WRITE_OPTIONS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
}


@dataclass(frozen=True)
class Table:
    """A path-based table if ``location`` contains a slash, otherwise a catalog table.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str
    schema: str | StructType
    format: str = "parquet"
    partition_by: Sequence[str] = ()

    @property
    def _in_catalog(self) -> bool:
        return "/" not in self.location

    @property
    def _fields(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def exists(self) -> bool:
        return (
            self.spark.catalog.tableExists(self.location)
            if self._in_catalog
            else exists(self.spark, self.location)
        )

    def _no_rows(self) -> DataFrame:
        columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in self._fields
        )
        return self.spark.range(1).select(*columns).filter(lit(False))

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return self._no_rows()
        if self._in_catalog:
            return self.spark.table(self.location)
        return (
            self.spark.read.format(self.format).schema(self.schema).load(self.location)
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given subfolders without listing the rest of the table."""
        reader = self.spark.read.format(self.format).schema(self.schema)
        return (
            reader.load([f"{self.location}/{folder}" for folder in folders])
            if folders
            else self._no_rows()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema."""
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self._fields)
        )

    def _save(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        options = {
            "format": self.format,
            "mode": "append",
            **_WRITE_OPTIONS.get(self.format, {}),
        }
        save = df.write.saveAsTable if self._in_catalog else df.write.save
        save(self.location, partitionBy=list(partition_by) or None, **options)

    def append(self, df: DataFrame) -> None:
        """Conform ``df`` to the schema and append it, creating the table if needed."""
        self._save(self.conform(df), self.partition_by)

    def append_to_folders(self, df: DataFrame, **partition_columns: Column) -> None:
        """Append to ``NAME=VALUE`` partitions, one level per keyword argument, rebalancing to avoid small files."""
        self._save(
            self.conform(df)
            .withColumns(partition_columns)
            .hint("rebalance", *partition_columns),
            list(partition_columns),
        )

    def read_around(self, df: DataFrame, column: str) -> DataFrame:
        """Read the table, prefiltered to the range of ``column`` values in ``df``."""
        return (
            prefilter_by_range(self.read(), df, column)
            if self.exists()
            else self.read()
        )

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not in the table yet.

        The first key is used to prune the scan and must not be null.
        """
        return skew_safe_join(
            df, self.read_around(df, keys[0]).select(*keys), keys, "anti"
        )

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows with new keys, so that retries are idempotent even after a partial write."""
        self.append(self.unseen(df, keys))


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read upserts on an append-only table. Each key's current row is the one with the highest ``version``.

    Upserts are idempotent and order-independent, and their cost depends only on the rows written.
    """

    table: Table
    keys: Sequence[str]
    version: Sequence[str]

    def upsert(self, df: DataFrame) -> None:
        self.table.append(df)

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the latest row per key, optionally only for keys that satisfy ``where``."""
        all_versions = self.table.read()
        return get_latest_per_key(
            all_versions if where is None else all_versions.filter(where),
            self.keys,
            self.version,
        )

    def newer(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have a new key or a higher version than the stored row."""
        version = struct(*self.version)
        latest_versions = (
            self.table.read().groupBy(*self.keys).agg(F.max(version).alias("_stored"))
        )
        is_newer = col("_stored").isNull() | (version > col("_stored"))
        return (
            skew_safe_join(df, latest_versions, self.keys)
            .filter(is_newer)
            .drop("_stored")
        )

    def next_number(self, column: str) -> int:
        """Return the next version number for rows with no natural ordering, or 0 if the table does not exist."""
        if not self.table.exists():
            return 0
        return self.table.read().agg(coalesce(F.max(column), lit(0))).first()[0] + 1

    def compact(self, location: str) -> KeyedTable:
        """Write a copy without superseded rows to ``location`` and return it."""
        compacted = replace(self, table=replace(self.table, location=location))
        compacted.upsert(self.read())
        return compacted
