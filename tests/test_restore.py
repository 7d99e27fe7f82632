"""Test restores and manual installs from request to outbox and audit log. All names and specs are synthetic."""

import json
from urllib.request import urlopen

import pytest

from fleetsnap.audit.log import AuditLog
from fleetsnap.audit.reports import compute_import_metrics
from fleetsnap.restore.jobs import submit_install_lists, restore_backups
from fleetsnap.restore.outbox import Outbox
from fleetsnap.restore.requests import build_install_request, build_restore_request
from fleetsnap.sources.file_stores import FileTree
from tests.support import DAY, at, collect_sorted_rows, table, write_files

MAVEN_DESCRIPTOR = {"maven": {"coordinates": "g:a:1", "exclusions": ["é"]}}
MANIFEST_ENTRIES = [
    ({"jar": "dbfs:/one/a.jar", "note": "dropped"}, "INSTALLED"),
    ({"whl": "s3://b/my pkg.whl"}, "PENDING"),
    ({"jar": "abfss://c@s/two/a.jar"}, "INSTALLED"),
    ({"jar": "dbfs:/bad.jar"}, "Failed"),
    (MAVEN_DESCRIPTOR, "FAILED"),
    ({}, "INSTALLED"),
    (None, "INSTALLED"),
]
BACKUP_FOLDER = "/backup/Team_A/2024-03-01"


@pytest.fixture
def clusters(spark):
    return table(
        spark,
        "clusters",
        [("c1", "Team A"), ("c2", "B's"), ("c3", "twin"), ("c4", "twin")],
    )


@pytest.fixture
def outbox(spark, tmp_path):
    return Outbox(spark, str(tmp_path / "outbox"))


@pytest.fixture
def tree(spark, tmp_path):
    manifest = json.dumps(
        {
            "library_statuses": [
                {"library": library, "status": status}
                for library, status in MANIFEST_ENTRIES
            ]
        },
        indent=4,
    )
    write_files(
        tmp_path / BACKUP_FOLDER[1:],
        {"Team_A.json": manifest.encode(), "a.jar": b"two", "my pkg.whl": b"wheel"},
    )
    return FileTree(spark, str(tmp_path / "backup"), "/backup")


def get_submitted_requests(outbox):
    rows = collect_sorted_rows(
        outbox.requests.read(), "request_id", "target_cluster_id", "libraries"
    )
    return [
        (request_id, target, json.loads(libraries))
        for request_id, target, libraries in rows
    ]


def test_restore_is_idempotent_and_rejects_invalid_requests(
    spark, clusters, tree, outbox
):
    request_params = [
        ("Team A", "B's", "2024-03-01"),
        ("Team A", "B's", "2024-03-02"),
        ("Team_A", "twin", "2024-03-01"),
    ]
    requests_df = table(
        spark,
        "restore_requests",
        [(n, at(), *params) for n, params in enumerate(request_params)],
    )
    for _ in range(2):
        restore_backups(requests_df, clusters, tree, outbox)
    files = [
        {"jar": f"dbfs:{BACKUP_FOLDER}/a.jar"},
        {"whl": f"s3:{BACKUP_FOLDER}/my_pkg.whl"},
        {"jar": f"abfss:{BACKUP_FOLDER}/a.jar"},
    ]
    assert get_submitted_requests(outbox) == [
        (0, "c2", [*files, {"jar": f"dbfs:{BACKUP_FOLDER}/bad.jar"}, MAVEN_DESCRIPTOR])
    ]
    assert collect_sorted_rows(outbox.rejected.read(), "request_id", "outcome") == [
        (1, "no_snapshot"),
        (2, "ambiguous_cluster"),
    ]
    assert collect_sorted_rows(outbox.rejected_entries.read()) == [
        ("restore", 0, 5, "{}", "malformed")
    ]


def test_verified_restore_references_only_existing_files(spark, clusters, tree, outbox):
    restore_backups(
        build_restore_request(spark, 1, "Team A", "B's", "2024-03-01"),
        clusters,
        tree,
        outbox,
        verify=True,
    )
    assert get_submitted_requests(outbox) == [
        (
            1,
            "c2",
            [
                {"whl": f"{BACKUP_FOLDER}/my pkg.whl"},
                {"jar": f"{BACKUP_FOLDER}/a.jar"},
                MAVEN_DESCRIPTOR,
            ],
        )
    ]
    rejected = collect_sorted_rows(
        outbox.rejected_entries.read(), "pos", "reject_reason"
    )
    assert rejected == [(0, "superseded"), (3, "not_exported"), (5, "malformed")]


def test_reused_request_id_with_different_payload_conflicts_only_within_origin(
    spark, clusters, tree, outbox
):
    restore_backups(
        build_restore_request(spark, 1, "Team A", "B's", "2024-03-01"),
        clusters,
        tree,
        outbox,
    )
    install_requests = [
        build_install_request(spark, 1, "B's", [{"pypi": package}])
        for package in ("a", "b")
    ]
    assert [
        submit_install_lists(request_df, clusters, outbox).first().outcome
        for request_df in install_requests
    ] == ["submitted", "conflicting_id"]
    assert collect_sorted_rows(outbox.requests.read(), "origin", "n_libraries") == [
        ("list", 1),
        ("restore", 5),
    ]
    assert collect_sorted_rows(
        outbox.rejected.read(), "origin", "request_id", "outcome"
    ) == [("list", 1, "conflicting_id")]


def test_duplicate_request_is_logged_once(spark, clusters, tree, outbox, tmp_path):
    log = AuditLog(spark, str(tmp_path / "log"), "import_date")
    log_snapshots = []
    for _ in range(2):
        restore_backups(
            build_restore_request(spark, 1, "Team A", "B's", "2024-03-01"),
            clusters,
            tree,
            outbox,
            log,
        )
        log_snapshots.append(collect_sorted_rows(log.read()))
    assert log_snapshots[0] == log_snapshots[1] != []


def test_restore_from_uri_root_submits_readable_uris(
    spark, clusters, tree, outbox, tmp_path
):
    uri_tree = FileTree(spark, (tmp_path / "backup").as_uri())
    restore_backups(
        build_restore_request(spark, 1, "Team A", "B's", "2024-03-01"),
        clusters,
        uri_tree,
        outbox,
    )
    with urlopen(get_submitted_requests(outbox)[0][2][0]["jar"]) as file:
        assert file.read() == b"two"


def test_rejected_request_succeeds_on_retry_once_target_cluster_exists(
    spark, clusters, tree, outbox
):
    request_df = build_restore_request(spark, 1, "Team A", "new", "2024-03-01")
    for clusters_df in (clusters, table(spark, "clusters", [("c9", "new")])):
        restore_backups(request_df, clusters_df, tree, outbox)
    assert collect_sorted_rows(outbox.outcomes(), "outcome", "target_cluster_id") == [
        ("submitted", "c9")
    ]


def test_restore_logs_locations_and_progress_in_order(
    spark, clusters, tree, outbox, tmp_path
):
    requests_df = table(
        spark, "restore_requests", [(1, at(0.5, days=3), "Team A", "B's", "2024-03-01")]
    )
    statuses_by_poll = [
        ["PENDING", "SKIPPED"],
        ["FAILED", "INSTALLED"],
        ["INSTALLED", "INSTALLED"],
    ]
    polls = [
        (run_id, "c2", at(10 * poll_index + 1, days=3), pos, None, status)
        for run_id in (1, 2)
        for poll_index, statuses in enumerate(statuses_by_poll)
        for pos, status in enumerate(statuses)
    ]
    log = AuditLog(spark, str(tmp_path / "log"), "import_date")
    for _ in range(2):
        restore_backups(
            requests_df,
            clusters,
            tree,
            outbox,
            log,
            table(spark, "install_polls", polls),
        )
    messages = [
        message
        for *_, message in collect_sorted_rows(
            log.read(), "record_timestamp", "unique_identifier", "message"
        )
    ]
    final_progress = ["1/2 have installed", "1/2 have failed"]
    assert messages[:2] == [
        "INSTALLATION STARTED",
        f"IMPORT_LOCATION : jar->dbfs:{BACKUP_FOLDER}/a.jar",
    ]
    assert messages[6:8] == ["0/1 have installed", "0/1 have failed"]
    assert messages[8:] == [
        *final_progress,
        "COMPLETED",
        *final_progress,
        "Import Activity Finished",
    ]
    assert set(collect_sorted_rows(log.read(), "import_date", "action")) == {
        (DAY, "IMPORT")
    }
    metrics_df = compute_import_metrics(log.read()).drop("started_at", "ended_at")
    assert collect_sorted_rows(metrics_df) == [
        (at(days=3), "Team A", "B's", 4, 1, 1, 2, 1)
    ]


def test_manual_install_list_is_expanded_and_submitted_once(spark, clusters, outbox):
    specs = [
        {"maven": "g:a:1"},
        {" PyPI ": "pkg>=1,<2"},
        "not JSON",
        {"cran": "plot", "repo": "x"},
        {" WHL": "s3://w"},
    ]
    request_df = build_install_request(spark, 7, "B's", specs)
    log = AuditLog(spark, "install_log", "import_date")
    for _ in range(2):
        submit_install_lists(request_df, clusters, outbox, log)
    expanded = [
        {"maven": {"coordinates": "g:a:1"}},
        {"pypi": {"package": "pkg>=1,<2"}},
        {"cran": {"package": "plot"}},
    ]
    assert get_submitted_requests(outbox) == [(7, "c2", [*expanded, specs[4]])]
    assert collect_sorted_rows(outbox.rejected_entries.read()) == [
        ("list", 7, 2, "not JSON", "malformed")
    ]
    log_rows = collect_sorted_rows(spark.table("install_log"), "target_cluster", "type")
    assert log_rows == [("B's", " WHL")] + [("B's", "REMOTE_REPO")] * 3
