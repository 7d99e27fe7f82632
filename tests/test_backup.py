"""Tests for the backup jobs using real files."""

import hashlib
import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import length
from fleetsnap.audit.reports import compute_export_metrics, reconcile_exports
from fleetsnap.backup import verify
from fleetsnap.backup.incremental import export_changes
from fleetsnap.restore.jobs import restore_backups
from fleetsnap.sources.file_stores import FileTable
from tests.support import at, entry, get_shuffle_bytes, table, write_files

SOURCE_FILES = {
    "one/a.jar": b"first",
    "two/a.jar": b"second",
    "one/my pkg.whl": b"wheel",
    "one/_empty.jar": b"",
}
LIBRARY_ENTRIES = [
    entry({"jar": "dbfs:/one/a.jar"}),
    entry({"whl": "dbfs:/one/my pkg.whl"}, "PENDING"),
    entry({"jar": "dbfs:/lost.jar"}),
    entry({"jar": "dbfs:/two/a.jar"}, "Failed", ["no room", None]),
    entry({"pypi": {"package": "größe"}}),
    entry("{cut"),  # Synthetic malformed descriptor.
]


def test_shuffle_excludes_unreferenced_files_and_avoids_per_copy_duplication(
    spark, tmp_path
):
    file_size, n_copies = 20_000, 1000
    files_df = spark.createDataFrame(
        [(f"f{n}", os.urandom(file_size)) for n in range(100)],
        "path string, content binary",
    )
    copy_plan_df = spark.range(n_copies).selectExpr(
        "concat('/copy', id) AS path", "'f7' AS source_uri"
    )
    sizes_df = FileTable(files_df).shipments(copy_plan_df).select(length("content"))
    assert (
        sizes_df.collect() == [(file_size,)] * n_copies
        and file_size < get_shuffle_bytes(sizes_df) < 8 * file_size
    )


def make_manifest(*uris):
    return json.dumps(
        {"library_statuses": [{"library": {"jar": uri}} for uri in uris]}
    ).encode()
