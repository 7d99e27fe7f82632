"""Test stored tables, file stores and raw JSON readers. All corrupt records are synthetic."""

import hashlib
import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, substring_index

from fleetsnap.sources import file_io
from fleetsnap.sources.file_stores import FileTree, MountedFileStore
from fleetsnap.sources.manifests import (
    quarantine_corrupt,
    read_manifests,
    explode_manifest_entries,
)
from fleetsnap.sources.stored_tables import KeyedTable, Table
from fleetsnap.sources.tables import Tables
from fleetsnap.workspace import CHECKPOINT_DIR_KEY, new_scratch_path, get_checkpoint_dir
from fleetsnap.workspace import settings
from tests.support import (
    at,
    entry,
    read_all_files,
    collect_sorted_rows,
    table,
    write_files,
)


def test_scratch_path_uses_session_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            assert new_scratch_path(spark, "job").startswith(f"file:{tmp_path}/job-")


def test_non_local_master_requires_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(yarn_session)


@pytest.mark.parametrize("place", ["folder", "catalog"])
def test_append_retry_completes_partial_write(spark, tmp_path, place):
    target_table = Table(
        spark,
        str(tmp_path / "ids") if place == "folder" else "appended_ids",
        "id bigint",
    )
    assert target_table.read().collect() == []
    for batch_df in (spark.range(2, 4), spark.range(6), spark.range(6), spark.range(0)):
        target_table.append_new(batch_df, ["id"])
    assert collect_sorted_rows(target_table.read()) == [(n,) for n in range(6)]


def test_upsert_and_compaction_keep_highest_version(spark, tmp_path):
    schema = "key string, version int, value string"
    keyed_table = KeyedTable(
        Table(spark, str(tmp_path / "rows"), schema), ["key"], ["version"]
    )
    keyed_table.upsert(
        spark.createDataFrame([("a", 2, None), ("b", 1, "only")], schema)
    )
    keyed_table.upsert(
        spark.createDataFrame([("a", 1, "late"), ("b", 1, "only")], schema)
    )
    assert collect_sorted_rows(keyed_table.read()) == [("a", 2, None), ("b", 1, "only")]
    assert collect_sorted_rows(
        keyed_table.compact(str(tmp_path / "compact")).table.read()
    ) == collect_sorted_rows(keyed_table.read())


def test_file_tree_round_trips_edge_case_names_and_sizes(spark, tmp_path):
    files = {
        "_a/.b/c:d [1]%20.gz": b"not gzip",
        "top": b"",
        "a/b/c/d/größe": bytes(range(256)) * 20_000,
    }
    tree = FileTree(spark, str(tmp_path / "my tree"), "/backup")
    write_results_df = tree.write(
        spark.createDataFrame(
            [(f"/backup/{n}", c) for n, c in files.items()], ["path", "content"]
        )
    )
    assert collect_sorted_rows(write_results_df, "error") == [(None,)] * 3
    assert read_all_files(tmp_path / "my tree") == files
    assert collect_sorted_rows(
        tree.scan("sha256", "content"), "path", "size_bytes", "sha256", "content"
    ) == [
        (f"/backup/{name}", len(content), hashlib.sha256(content).hexdigest(), content)
        for name, content in sorted(files.items())
    ]


def test_file_tree_partitions_writes_by_directory(spark, tmp_path):
    files = [
        (f"/backup/{folder}/{name}", b"x") for name in range(8) for folder in range(10)
    ]
    tree = FileTree(spark, str(tmp_path), "/backup")
    write_results_df = tree.write(spark.createDataFrame(files, ["path", "content"]))
    assert (
        write_results_df.select(substring_index("path", "/", 3), spark_partition_id())
        .distinct()
        .count()
        <= 11
    )
    metadata_cols = ("path", "modified_at", "size_bytes")
    assert (
        collect_sorted_rows(tree.scan("sha256"), *metadata_cols)
        == collect_sorted_rows(tree.scan(), *metadata_cols)
        and len(read_all_files(tmp_path)) == 80
    )


def test_file_tree_rejects_path_traversal_and_invalid_paths(spark, tmp_path):
    paths = [
        "/backup/../out",
        "/backup/a/..",
        "/backup//a",
        "/backups/a",
        "/backup/a\x00b",
        "/backup/" + "x" * 300,
    ]
    tree = FileTree(spark, str(tmp_path / "tree"), "/backup")
    write_results_df = tree.write(
        spark.createDataFrame([(path, b"x") for path in paths], ["path", "content"])
    )
    assert write_results_df.filter(col("error").isNotNull()).count() == len(paths)
    assert read_all_files(tmp_path) == {}
    assert tree.fetch(write_results_df).collect() == []


def test_mounts_match_longest_prefix_and_return_null_for_unreachable_uris(
    spark, tmp_path
):
    write_files(
        tmp_path, {"general/a.jar": b"1", "special/a.jar": b"22", "private": b"333"}
    )
    store = MountedFileStore(
        {"dbfs:": f"{tmp_path}/general", "dbfs:/team": f"{tmp_path}/special"}
    )
    uris = [
        "dbfs:/../private",
        "dbfs:/a.jar",
        "dbfs:/team/",
        "dbfs:/team/a.jar",
        "s3-no-scheme",
    ]
    result_df = store.attach(
        spark.createDataFrame([(uri,) for uri in uris], ["uri"]), "uri", "size_bytes"
    )
    assert collect_sorted_rows(result_df) == list(zip(uris, [None, 1, None, 2, None]))


def test_remote_paths_reuse_connection_and_preserve_special_characters(monkeypatch):
    opened_uris = []
    fake_filesystem = SimpleNamespace(
        from_uri=lambda uri: (opened_uris.append(uri), "bucket")
    )
    monkeypatch.setattr(
        file_io,
        "fs",
        SimpleNamespace(LocalFileSystem=object, FileSystem=fake_filesystem),
    )
    storage = file_io._StorageClient()
    paths = [
        storage.resolve(f"s3a://bucket/{name}")[1]
        for name in ("a%20b.jar", "c d?#.whl")
    ]
    assert (opened_uris, paths) == (
        ["s3://bucket/"],
        ["bucket/a%20b.jar", "bucket/c d?#.whl"],
    )


@pytest.mark.parametrize("has_links", [True, False])
def test_copy_overwrites_existing_files_with_or_without_hard_links(
    tmp_path, monkeypatch, has_links
):
    def raise_permission_error(*paths):
        raise PermissionError("no links on this file system")

    if not has_links:
        monkeypatch.setattr(file_io.os, "link", raise_permission_error)
    write_files(tmp_path, {"origin": b"new", "b/copy": b"old"})
    storage = file_io._StorageClient()
    for folder in "abcc":
        storage.copy(f"{tmp_path}/{folder}/copy", f"{tmp_path}/origin", link=True)
    assert read_all_files(tmp_path) == dict.fromkeys(
        ["origin", "a/copy", "b/copy", "c/copy"], b"new"
    )
    assert [(tmp_path / name).stat().st_nlink for name in ("origin", "a/copy")] == [
        1,
        3 if has_links else 1,
    ]


def test_manifests_from_file_tree_match_manifests_from_table(
    spark, data_dirs, tmp_path
):
    table_store = Tables(spark, data_dirs["awkward"]).backup_files()
    tree = FileTree(spark, str(tmp_path / "tree"), table_store.root)
    tree.write(table_store.rows)
    manifests_df = quarantine_corrupt(
        read_manifests(tree), str(tmp_path / "quarantine")
    )
    assert collect_sorted_rows(
        explode_manifest_entries(manifests_df)
    ) == collect_sorted_rows(explode_manifest_entries(read_manifests(table_store)))
    corrupt_rows = collect_sorted_rows(
        read_manifests(table_store).filter(~col("sound")), "path", "content"
    )
    assert (
        corrupt_rows
        and collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine")))
        == corrupt_rows
    )


def make_listing_page(*clusters):
    return json.dumps(
        {
            "clusters": [
                {"cluster_id": cluster_id, "cluster_name": name}
                for cluster_id, name in clusters
            ]
        }
    )
