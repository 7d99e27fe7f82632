"""Table-backed and filesystem-backed stores for library files and backups. Jobs accept either kind."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    substr,
    when,
    xxhash64,
)

from fleetsnap.functions.dates import utc_today
from fleetsnap.functions.paths import parse_path_columns
from fleetsnap.functions.text import joined
from fleetsnap.operators.keyed import (
    skew_safe_join,
    prefilter_by_keys,
    repartition_for_compute,
    range_repartition_for_compute,
    with_request_counts,
)
from fleetsnap.sources import file_io
from fleetsnap.workspace import checkpoint, qualify_path

_COPIES_PER_GROUP = 256


def _apply_optional_filter(df: DataFrame, where: Column | None) -> DataFrame:
    return df if where is None else df.filter(where)


def _strip_prefix(prefix: str, path: Column) -> Column:
    return substr(path, lit(len(prefix) + 1))


class FileStore(ABC):
    """Base class for file stores keyed by ``path``.

    Reads return ``path``, ``modified_at``, ``size_bytes`` and any requested ``detail_columns``: ``sha256``,
    ``content``, ``read_error``.
    """

    @abstractmethod
    def fetch(
        self, paths: DataFrame, *detail_columns: str, where: Column | None = None
    ) -> DataFrame:
        """Return the existing files in ``paths`` whose ``path`` satisfies ``where``."""

    @abstractmethod
    def copy(self, plan: DataFrame, target: FileTree) -> DataFrame:
        """Copy each row's ``source_uri`` to its ``path`` in ``target`` and return the rows with an ``error`` column."""

    @abstractmethod
    def attach(self, df: DataFrame, path_column: str, *file_columns: str) -> DataFrame:
        """Left join ``file_columns`` on ``path_column``, with nulls for missing files. Each file is inspected once."""


class BackupStore(FileStore):
    """A file store that supports listing, with dated snapshot folders under ``root``."""

    root: str

    @abstractmethod
    def scan(self, *detail_columns: str, where: Column | None = None) -> DataFrame:
        """Return all files whose path satisfies ``where``."""

    @abstractmethod
    def clone(self, paths: DataFrame, location: str) -> BackupStore:
        """Create a store of the same type at the new ``location``, containing only the files in ``paths``."""

    def folder_files(self, *detail_columns: str) -> DataFrame:
        """Return the files in snapshot folders, with ``slug``, ``snapshot_date`` and ``is_manifest`` columns."""
        parsed_path = parse_path_columns(self.root, col("path"))
        return self.scan(
            *detail_columns, where=parsed_path["snapshot_date"].isNotNull()
        ).withColumns(parsed_path)


class FileTable(BackupStore):
    """A file store backed by a DataFrame with one ``(path, modified_at, content)`` row per path."""

    def __init__(self, df: DataFrame, root: str = "") -> None:
        self.rows = df
        self.root = root

    def scan(self, *detail_columns: str, where: Column | None = None) -> DataFrame:
        derived_columns = {
            "size_bytes": length("content").cast("bigint"),
            "sha256": sha2("content", 256),
            "read_error": lit(None).cast("string"),
        }
        return (
            _apply_optional_filter(self.rows, where)
            .withColumns(derived_columns)
            .select("path", "modified_at", "size_bytes", *detail_columns)
        )

    def fetch(
        self, paths: DataFrame, *detail_columns: str, where: Column | None = None
    ) -> DataFrame:
        store = (
            FileTable(prefilter_by_keys(self.rows, paths, ["path"]))
            if "sha256" in detail_columns
            else self
        )
        return store.scan(*detail_columns, where=where).join(
            paths.select("path").distinct(), "path"
        )

    def attach(self, df: DataFrame, path_column: str, *file_columns: str) -> DataFrame:
        return skew_safe_join(
            df,
            self.scan(*file_io.DETAIL_COLUMNS).select(
                col("path").alias(path_column), *file_columns
            ),
            path_column,
        )

    def shipments(self, plan: DataFrame) -> DataFrame:
        """Add each source's ``content`` to ``plan`` with a salted join, shuffling it only once per group of copies."""
        contents = self.rows.select(col("path").alias("source_uri"), "content")
        contents, plan = with_request_counts(contents, checkpoint(plan), ["source_uri"])
        n_salts = ceil(col("demand") / _COPIES_PER_GROUP)
        join_keys = ["source_uri", "_block"]
        contents = contents.withColumn(
            "_block", explode(sequence(lit(0), n_salts - 1))
        ).drop("demand")
        plan = plan.withColumn("_block", pmod(xxhash64("path"), n_salts)).drop("demand")
        plan_with_content = repartition_for_compute(plan, *join_keys).join(
            repartition_for_compute(contents, *join_keys).hint("merge"),
            join_keys,
            "left",
        )
        return plan_with_content.select(*plan.drop("_block").columns, "content")

    def copy(self, plan: DataFrame, target: FileTree) -> DataFrame:
        return target.write_in_place(self.shipments(plan))

    def clone(self, paths: DataFrame, location: str) -> FileTable:
        self.rows.join(paths.select("path"), "path", "semi").write.parquet(location)
        return FileTable(
            self.rows.sparkSession.read.schema(self.rows.schema).parquet(location),
            self.root,
        )


class ExternalFileStore(FileStore):
    """Base class for stores whose files are opened individually on executors."""

    strict: bool
    """Whether a read error fails the job. If false, the file is treated as missing."""

    @abstractmethod
    def locate(self, path: Column) -> Column:
        """Resolve ``path`` to its location on executors, or null if access is not allowed."""

    def inspect(self, df: DataFrame, *detail_columns: str) -> DataFrame:
        """Add file columns like ``attach``, but without a join. Expects unique ``path`` values."""
        resolved = df.withColumn("location", self.locate(col("path")))
        return file_io.inspect_files(resolved, detail_columns, self.strict)

    def fetch(
        self, paths: DataFrame, *detail_columns: str, where: Column | None = None
    ) -> DataFrame:
        return self.inspect(
            _apply_optional_filter(paths, where).select("path").distinct(),
            *detail_columns,
        ).dropna(subset=["size_bytes"])

    def attach(self, df: DataFrame, path_column: str, *file_columns: str) -> DataFrame:
        # Checkpoint because the input is read twice, and recomputing it may list or hash files again.
        df = checkpoint(df)
        detail_columns = [
            column for column in file_columns if column in file_io.DETAIL_COLUMNS
        ]
        files = self.inspect(
            df.select(col(path_column).alias("path")).distinct(), *detail_columns
        )
        return skew_safe_join(
            df, files.select(col("path").alias(path_column), *file_columns), path_column
        )

    def copy(self, plan: DataFrame, target: FileTree) -> DataFrame:
        copy_columns = {
            "origin": self.locate(col("source_uri")),
            **target.destination(col("path")),
        }
        return checkpoint(
            file_io.copy_files(plan.withColumns(copy_columns), target.link_copies)
        )


class MountedFileStore(ExternalFileStore):
    """A file store keyed by URI. ``mounts`` maps URI prefixes to executor mount points, e.g. ``{"s3://b": "/b"}``.

    URIs are user-supplied, so an unreachable one is treated as missing instead of failing the job.
    """

    strict = False

    def __init__(self, mounts: Mapping[str, str] | None = None) -> None:
        self.mounts = mounts or {}

    def locate(self, path: Column) -> Column:
        longest_first = sorted(self.mounts, key=len, reverse=True)
        mounted_paths = (
            when(path.startswith(p), joined(self.mounts[p], _strip_prefix(p, path)))
            for p in longest_first
        )
        return when(~path.rlike(r"(\A|[/:])\.\.(/|\z)"), coalesce(*mounted_paths, path))


class FileTree(ExternalFileStore, BackupStore):
    """A file store backed by the directory tree at ``location``.

    If given, ``root`` is the directory's path as seen by the clusters and replaces ``location`` as the path prefix.
    Read errors fail the job, since a temporarily unreachable backup must not be reported as missing.
    Writing to an existing file in a snapshot folder dated before ``frozen_before`` succeeds as a no-op.

    With ``link_copies``, copies of the same on-disk file within a run are hard-linked to save space. Each can be
    replaced or deleted independently. Disable it if other tools edit the tree's files in place.
    """

    strict = True

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        root: str | None = None,
        frozen_before: date | None = None,
        link_copies: bool = True,
    ) -> None:
        self.spark = spark
        self.frozen_before = frozen_before
        self.link_copies = link_copies
        self.location = qualify_path(spark, location).rstrip("/")
        default_root = location if location.startswith("/") else self.location
        self.root = (default_root if root is None else root).rstrip("/")

    def with_past_frozen(self) -> FileTree:
        """Return a view of this tree that never overwrites files in snapshots dated before today (UTC).

        Sources only hold current content, so they cannot reproduce earlier snapshots.
        """
        return FileTree(
            self.spark, self.location, self.root, utc_today(), self.link_copies
        )

    def destination(self, path: Column) -> dict[str, Column]:
        """Return the output ``location`` for ``path`` and a ``replace`` flag for overwriting an existing file."""
        is_frozen = lit(False)
        if self.frozen_before is not None:
            is_frozen = (
                parse_path_columns(self.root, path)["snapshot_date"]
                < self.frozen_before
            ).eqNullSafe(True)
        return {"location": self.locate(path), "replace": ~is_frozen}

    def exists(self) -> bool:
        return file_io.is_folder(self.location)

    def locate(self, path: Column) -> Column:
        relative_path = _strip_prefix(self.root, path)
        has_unsafe_segment = relative_path.rlike(r"/\.{0,2}(/|\z)|\x00")
        return when(
            path.startswith(f"{self.root}/") & ~has_unsafe_segment,
            joined(self.location, relative_path),
        )

    def scan(self, *detail_columns: str, where: Column | None = None) -> DataFrame:
        path = joined(self.root, _strip_prefix(self.location, col("location"))).alias(
            "path"
        )
        listing = file_io.list_files(
            self.spark, self.location, described=not detail_columns
        )
        filtered = _apply_optional_filter(
            listing.select(path, "modified_at", "size_bytes"), where
        )
        return (
            self.inspect(filtered.select("path"), *detail_columns).dropna(
                subset=["size_bytes"]
            )
            if detail_columns
            else filtered
        )

    def clone(self, paths: DataFrame, location: str) -> FileTree:
        target = FileTree(self.spark, location, self.root)
        raise_on_write_errors(
            self.copy(paths.select("path", col("path").alias("source_uri")), target)
        )
        return target

    def write(self, files: DataFrame) -> DataFrame:
        """Write each row's ``content`` to its ``path`` and return the rows with ``error`` in place of ``content``."""
        # Range-partition by path to avoid contention between tasks writing to the same folder.
        return self.write_in_place(range_repartition_for_compute(files, "path"))

    def write_in_place(self, files: DataFrame) -> DataFrame:
        """Write files like ``write``, but keep the input's existing partitioning."""
        write_columns = {
            **self.destination(col("path")),
            "content": col("content").cast("binary"),
        }
        return checkpoint(file_io.write_files(files.withColumns(write_columns)))


def raise_on_write_errors(write_results: DataFrame) -> None:
    """Raise ``OSError`` if any write or copy failed. Use in jobs that need every file for a correct result."""
    n_failed, sample_error = write_results.agg(
        count("error"), F.min(joined(col("path"), ": ", col("error")))
    ).first()
    if n_failed:
        raise OSError(f"could not write {n_failed} files, such as {sample_error}")
