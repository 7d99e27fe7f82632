"""End-to-end CLI tests, from export to restore."""

import json
from pathlib import Path

import pytest

from fleetsnap.cli import main
from fleetsnap.restore.outbox import Outbox
from tests.support import (
    at,
    document,
    entry,
    read_all_files,
    collect_sorted_rows,
    write_files,
    write_tables,
)


def test_export_then_restore_and_install(spark, tmp_path):
    entries = [
        entry({"whl": "dbfs:/libs/my pkg.whl"}),
        entry({"cran": {"package": "plot"}}),
    ]
    write_tables(
        tmp_path,
        {
            "clusters": [("c1", "Team A"), ("c2", "B")],
            "status_docs": [document(1, "c1", entries)],
        },
    )
    write_files(tmp_path / "store", {"libs/my pkg.whl": b"wheel"})
    tables_arg = f"--tables={tmp_path}"
    tree_arg = f"--tree={tmp_path}/tree"
    outbox_arg = f"--outbox={tmp_path}/outbox"

    mount_arg = f"--mount=dbfs:={tmp_path}/store"
    main(
        [
            "export",
            tables_arg,
            tree_arg,
            mount_arg,
            "--date=2024-03-01",
            f"--log-table={tmp_path}/log",
        ]
    )
    main(
        [
            "restore",
            tables_arg,
            tree_arg,
            outbox_arg,
            "--verify",
            "--one",
            "1",
            "Team A",
            "B",
            "2024-03-01",
        ]
    )
    main(
        [
            "install",
            tables_arg,
            outbox_arg,
            "--one",
            "2",
            "B",
            "--spec",
            '{"pypi": "pkg"}',
        ]
    )

    requests = collect_sorted_rows(
        Outbox(spark, f"{tmp_path}/outbox").requests.read(), "request_id", "libraries"
    )
    (wheel, package), install_specs = (
        json.loads(libraries) for _, libraries in requests
    )
    assert Path(wheel["whl"]).read_bytes() == b"wheel"
    assert (package, install_specs) == (
        {"cran": {"package": "plot"}},
        [{"pypi": {"package": "pkg"}}],
    )
    log_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/log"), "source_cluster", "type"
    )
    assert log_rows == [
        (None, None),
        ("B", None),
        ("Team A", None),
        ("Team A", "JSON"),
        ("Team A", "LIBRARY"),
    ]


def test_export_landed_json_then_restore_and_track_to_completion(
    spark, tmp_path, capsys
):
    entries = [
        {"library": {"jar": f"dbfs:/{name}"}, "unknown": [1.5]}
        for name in ("a.jar", "lost.jar")
    ]
    status_json = json.dumps(
        {"cluster_id": "c1", "extra": {"é": None}, "library_statuses": entries},
        indent=4,
    ).encode()
    page = {"clusters": [{"cluster_id": "c1", "cluster_name": "Team A"}]}
    # The truncated page and document are synthetic.
    write_files(
        tmp_path / "pages",
        {"1.json": json.dumps(page).encode(), "2.json": b'{"clusters": ['},
    )
    write_files(
        tmp_path / "docs",
        {
            "1.json": b'{"cluster_id": "c1"}',
            "2.json": status_json,
            "3.json": status_json[:-9],
        },
    )
    write_files(
        tmp_path, {"store/a.jar": b"new", "tree/Team_A/2024-02-29/a.jar": b"old"}
    )
    write_tables(tmp_path, {"clusters": [("c2", "B")]})
    tables_arg = f"--tables={tmp_path}"
    tree_arg = f"--tree={tmp_path}/tree"
    outbox_arg = f"--outbox={tmp_path}/o"
    landing_args = [
        f"--listings={tmp_path}/pages",
        f"--documents={tmp_path}/docs",
        f"--quarantine={tmp_path}/bad",
    ]
    log_arg = f"--log-table={tmp_path}/log"

    with pytest.raises(SystemExit, match="1 files could not be saved"):
        main(
            [
                "export-landed",
                *landing_args,
                tree_arg,
                f"--mount=dbfs:={tmp_path}/store",
                "--date=2024-03-01",
            ]
        )
    assert "saved 1 manifests and 1 files; 1 copy_failed" in capsys.readouterr().out
    expected_files = {
        "2024-02-29/a.jar": b"old",
        "2024-03-01/a.jar": b"new",
        "2024-03-01/Team_A.json": status_json,
    }
    assert (
        read_all_files(tmp_path / "tree/Team_A") == expected_files
        and spark.read.parquet(f"{tmp_path}/bad").count() == 2
    )
    main(["list-saved", tree_arg])
    assert "dbfs:/lost.jar" in capsys.readouterr().out
    main(
        [
            "prune",
            tables_arg,
            tree_arg,
            f"--journal={tmp_path}/journal",
            "--recent-days=1",
            f"--output={tmp_path}/expired",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/expired"), "path") == [
        (f"{tmp_path}/tree/Team_A/2024-02-29/a.jar",)
    ]

    main(
        [
            "restore",
            tables_arg,
            tree_arg,
            outbox_arg,
            log_arg,
            "--verify",
            "--one",
            "5",
            "Team A",
            "B",
            "2024-03-01",
        ]
    )
    write_tables(tmp_path, {"install_polls": [(5, "c2", at(), 0, None, "INSTALLED")]})
    main(["follow", tables_arg, outbox_arg, log_arg, f"--state={tmp_path}/state"])
    log_df = spark.read.parquet(f"{tmp_path}/log")
    assert {("INSTALLATION STARTED",), ("COMPLETED",)} < set(
        collect_sorted_rows(log_df, "message")
    )
    assert (
        log_df.select("load_id", "source_cluster", "target_cluster", "import_date")
        .distinct()
        .count()
        == 1
    )


def test_load_documents_converts_json_lines_to_parquet(spark, tmp_path):
    record = {
        "doc_id": 1,
        "cluster_id": "c",
        "snapshot_date": "2024-03-01",
        "fetched_at": "2024-03-01T00:00:00Z",
    }
    write_files(tmp_path / "in", {"1.json": json.dumps(record).encode()})
    main(
        [
            "load-documents",
            f"--documents={tmp_path}/in",
            f"--quarantine={tmp_path}/bad",
            f"--output={tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "cluster_id", "fetched_at"
    ) == [("c", at())]


def test_install_rejects_spec_without_target():
    with pytest.raises(SystemExit):
        main(["install", "--tables=unused", "--outbox=unused", "--spec", "{}"])


def test_check_fails_on_missing_backup_tree(spark, tmp_path):
    with pytest.raises(SystemExit, match="no backup tree"):
        main(["check", f"--tree={tmp_path}/mistyped"])
