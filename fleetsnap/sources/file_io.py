"""File operations that run on executors for each row of a DataFrame.

Spark's file sources are unsuitable here: they skip empty files and names that start with ``_`` or ``.``, fail on
colons and cannot set output file names, all of which matter for cluster and library files. Locations are local paths
or URIs supported by ``pyarrow.fs``. Every operation is idempotent, so task retries are safe.
"""

from __future__ import annotations

import contextlib
import errno
import hashlib
import os
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsnap.operators.keyed import (
    repartition_for_compute,
    range_repartition_for_compute,
)

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DETAIL_COLUMNS = ("sha256", "content", "read_error")

_CHUNK_BYTES = 4 << 20
_ROWS_PER_BATCH = 1024
_MAX_CONCURRENT_REQUESTS = 16
_LOCAL_PREFIXES = ("/", "file:/")
# Object stores where a PUT is atomic and a rename requires an extra copy.
_ATOMIC_PUT_SCHEMES = ("s3", "gcs")
_URI_AUTHORITY_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*)://([^/]*)")
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_FILE_ERRORS = (OSError, ValueError, pa.ArrowException)
_LISTING_SCHEMA = (
    "location string, is_folder boolean, modified_at timestamp, size_bytes bigint"
)


class _StorageClient:
    """Per-task storage client that caches one connection per bucket or host."""

    def __init__(self) -> None:
        self._local = fs.LocalFileSystem()
        self._remote: dict[str, tuple[fs.FileSystem, str]] = {}
        self._last_copy: dict[str | None, str] = {}

    def resolve(self, location: str | None) -> tuple[fs.FileSystem, str]:
        """Return the file system and path for ``location``. The path is not URL-decoded, so ``%20`` stays literal."""
        if location is None:
            raise ValueError("not a usable path")
        if location.startswith(_LOCAL_PREFIXES):
            return self._local, "/" + location.removeprefix("file:").lstrip("/")
        match = _URI_AUTHORITY_PATTERN.match(location)
        if not match:
            raise ValueError(f"no file system for {location}")
        if match[0] not in self._remote:
            self._remote[match[0]] = fs.FileSystem.from_uri(
                f"{_SCHEME_ALIASES.get(match[1], match[1])}://{match[2]}/"
            )
        file_system, base_path = self._remote[match[0]]
        return file_system, base_path.rstrip("/") + location[match.end() :]

    def info(self, location: str | None) -> dict | None:
        """Return ``modified_at`` and ``size_bytes``, or None if the path is null, too long or not a regular file."""
        if location is None:
            return None
        file_system, path = self.resolve(location)
        try:
            return _get_file_metadata(file_system.get_file_info(path))
        except OSError as error:
            if error.errno == errno.ENAMETOOLONG:
                return None
            raise

    def children(
        self, location: str, recursive: bool, described: bool
    ) -> Iterator[dict]:
        """Yield a folder's direct entries, or all files under it if ``recursive``.

        Modification times and sizes may be omitted unless ``described`` is true.
        """
        file_system, path = self.resolve(location)
        if file_system is self._local and not described:
            for child, is_file in _list_local_paths(path, recursive):
                yield {
                    "location": location + child[len(path) :],
                    "is_folder": not is_file,
                }
            return
        for info in file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        ):
            if info.is_file or not recursive:
                entry = {
                    "location": location + info.path[len(path) :],
                    "is_folder": not info.is_file,
                }
                yield entry | (_get_file_metadata(info) or {})

    def chunks(self, location: str | None) -> Iterator[bytes]:
        file_system, path = self.resolve(location)
        if file_system is self._local:
            yield from _read_local_chunks(path)
            return
        with file_system.open_input_file(path) as stream:
            size = stream.size()
            for offset in range(0, size, _CHUNK_BYTES):
                yield stream.read(min(_CHUNK_BYTES, size - offset))

    def write(self, location: str | None, chunks: Iterable[bytes]) -> None:
        """Write a file atomically, using a single PUT for small files on object stores, else a temp file and rename."""
        file_system, path = self.resolve(location)
        chunks = iter(chunks)
        head = list(islice(chunks, 2))
        if len(head) < 2 and file_system.type_name in _ATOMIC_PUT_SCHEMES:
            return _write_chunks(file_system, path, head)
        temp_path = _make_temp_path(path)
        try:
            _write_chunks(file_system, temp_path, chain(head, chunks))
            file_system.move(temp_path, path)
        except _FILE_ERRORS:
            with contextlib.suppress(OSError):
                file_system.delete_file(temp_path)
            raise

    def copy(self, location: str | None, origin: str | None, link: bool) -> None:
        """Copy ``origin`` to ``location``.

        With ``link``, consecutive local copies of a source are hard-linked to the first copy, never to the source.
        """
        file_system, path = self.resolve(location)
        link = link and file_system is self._local
        if link and origin in self._last_copy:
            # Fall back to a full copy if hard links are unsupported or the link limit is reached.
            with contextlib.suppress(OSError):
                return _create_hard_link(self._last_copy[origin], path)
        self.write(location, self.chunks(origin))
        self._last_copy = {origin: path} if link else {}


def _get_file_metadata(info: fs.FileInfo) -> dict | None:
    return (
        {"modified_at": info.mtime, "size_bytes": info.size} if info.is_file else None
    )


def _read_local_chunks(path: str) -> Iterator[bytes]:
    with open(path, "rb", buffering=0) as stream:
        remaining_bytes = os.fstat(stream.fileno()).st_size
        while remaining_bytes and (
            chunk := stream.read(min(_CHUNK_BYTES, remaining_bytes))
        ):
            remaining_bytes -= len(chunk)
            yield chunk


def _list_local_paths(folder: str, recursive: bool) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_file)`` pairs from directory entries, avoiding a stat call per file."""
    with contextlib.suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_file() or not recursive:
                yield entry.path, entry.is_file()
            elif entry.is_dir():
                yield from _list_local_paths(entry.path, recursive)


def _make_temp_path(path: str) -> str:
    return f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.tmp"


def _create_hard_link(source_path: str, path: str) -> None:
    """Create a hard link at ``path``. An existing file is replaced by rename, so its other links are unaffected."""
    try:
        os.link(source_path, path)
    except FileNotFoundError:
        os.makedirs(posixpath.dirname(path), exist_ok=True)
        os.link(source_path, path)
    except FileExistsError:
        temp_path = _make_temp_path(path)
        os.link(source_path, temp_path)
        try:
            os.replace(temp_path, path)
        finally:
            with contextlib.suppress(FileNotFoundError):
                os.unlink(temp_path)


def _write_chunks(
    file_system: fs.FileSystem, path: str, chunks: Iterable[bytes]
) -> None:
    """Write ``chunks`` to ``path``, creating the parent folder only when missing to avoid an extra call per file."""
    try:
        stream = file_system.open_output_stream(path, compression=None)
    except FileNotFoundError:
        file_system.create_dir(posixpath.dirname(path))
        stream = file_system.open_output_stream(path, compression=None)
    with stream:
        for chunk in chunks:
            stream.write(chunk)


def _inspect_file(
    details: Sequence[str], storage: _StorageClient, location: str | None
) -> dict:
    file_info = storage.info(location)
    if file_info is None:
        return {}
    if "content" in details:
        file_info["content"] = b"".join(storage.chunks(location))
    if "sha256" in details:
        digest = hashlib.sha256()
        for chunk in storage.chunks(location):
            digest.update(chunk)
        file_info["sha256"] = digest.hexdigest()
    return file_info


def _write_file(
    storage: _StorageClient, location: str | None, content: bytes | None, replace: bool
) -> None:
    if content is None:
        raise FileNotFoundError("there is no such source file")
    if replace or storage.info(location) is None:
        storage.write(location, [content])


def _copy_file(
    link: bool,
    storage: _StorageClient,
    location: str | None,
    origin: str | None,
    replace: bool,
) -> None:
    if replace or storage.info(location) is None:
        storage.copy(location, origin, link)


def _list_folders(
    schema: pa.Schema,
    recursive: bool,
    described: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    storage = _StorageClient()

    def expand_entry(entry: dict) -> Iterable[dict]:
        return (
            storage.children(entry["location"], recursive, described)
            if entry["is_folder"]
            else [entry]
        )

    children = (
        child
        for batch in batches
        for entry in batch.to_pylist()
        for child in expand_entry(entry)
    )
    while rows := list(islice(children, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _map_file_action(
    df: DataFrame,
    action: Callable[..., dict | None],
    arg_columns: Sequence[str],
    result_ddl: str,
    strict: bool = False,
) -> DataFrame:
    """Apply ``action`` to each row, replacing ``arg_columns`` with the columns defined in ``result_ddl``.

    File errors are raised if ``strict``, and otherwise recorded in the last result column.
    """
    passthrough_fields = [field for field in df.schema if field.name not in arg_columns]
    result_schema = StructType.fromDDL(result_ddl)
    result_arrow_schema = to_arrow_schema(result_schema)
    schema = StructType(passthrough_fields + result_schema.fields)

    def run_action(storage: _StorageClient, args: tuple) -> dict:
        try:
            return action(storage, *args) or {}
        except _FILE_ERRORS as error:
            if strict:
                raise
            return {result_schema.names[-1]: str(error) or type(error).__name__}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        storage = _StorageClient()
        sub_batches = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            for sub_batch in sub_batches:
                row_args = list(
                    zip(*(sub_batch[name].to_pylist() for name in arg_columns))
                )
                # Threads hide network latency. For local I/O they would only contend for the GIL.
                is_remote = any(
                    isinstance(v, str) and not v.startswith(_LOCAL_PREFIXES)
                    for args in row_args
                    for v in args
                )
                results = (pool.map if is_remote else map)(
                    partial(run_action, storage), row_args
                )
                result_batch = pa.RecordBatch.from_pylist(
                    list(results), result_arrow_schema
                )
                yield pa.record_batch(
                    [sub_batch[field.name] for field in passthrough_fields]
                    + result_batch.columns,
                    names=schema.names,
                )

    return df.mapInArrow(process_partition, schema)


def inspect_files(df: DataFrame, details: Sequence[str], strict: bool) -> DataFrame:
    """Return ``modified_at``, ``size_bytes`` and the requested ``DETAIL_COLUMNS`` for each ``location``.

    All are null for a missing file. An unreadable file fails the job if ``strict``; otherwise only its ``read_error``
    is set. Digests are computed in chunks.
    """
    result_ddl = "modified_at timestamp, size_bytes bigint, sha256 string, content binary, read_error string"
    unused_columns = set(DETAIL_COLUMNS).difference(details)
    inspected = _map_file_action(
        repartition_for_compute(df, "location"),
        partial(_inspect_file, details),
        ["location"],
        result_ddl,
        strict,
    )
    return inspected.drop(*unused_columns)


def write_files(df: DataFrame) -> DataFrame:
    """Lazily write each row's ``content`` to ``location`` without a shuffle. Adds ``error``, which is null on success.

    As in ``copy_files``, existing files are not overwritten where ``replace`` is false.
    """
    return _map_file_action(
        df, _write_file, ["location", "content", "replace"], "error string"
    )


def copy_files(df: DataFrame, link: bool = False) -> DataFrame:
    """Lazily stream each file from ``origin`` to ``location`` without loading it into the DataFrame. Adds ``error``.

    Each destination must have a single source. With ``link``, a task copies each source once and hard-links further
    copies where the file system supports it. A heavily copied source is still distributed across tasks.
    """
    repartitioned = (
        range_repartition_for_compute(df, "origin", "location")
        if link
        else repartition_for_compute(df, "location")
    )
    return _map_file_action(
        repartitioned,
        partial(_copy_file, link),
        ["location", "origin", "replace"],
        "error string",
    )


def is_folder(location: str) -> bool:
    file_system, path = _StorageClient().resolve(location)
    return file_system.get_file_info(path).type == fs.FileType.Directory


def list_files(spark: SparkSession, folder: str, described: bool = True) -> DataFrame:
    """Recursively list the ``location`` of every file under ``folder``.

    ``modified_at`` and ``size_bytes`` may be null unless ``described`` is true. The listing is repartitioned after
    each of the top two levels, so tasks list one cluster/date folder at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))
    entries = spark.range(0, 1, 1, 1).select(
        lit(folder).alias("location"), lit(True).alias("is_folder")
    )
    for _ in range(2):
        entries = repartition_for_compute(
            entries.mapInArrow(
                partial(_list_folders, schema, False, described), _LISTING_SCHEMA
            ),
            "location",
        )
    return entries.mapInArrow(
        partial(_list_folders, schema, True, described), _LISTING_SCHEMA
    ).drop("is_folder")
