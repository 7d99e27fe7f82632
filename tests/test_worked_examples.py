"""Test each report's edge cases on small synthetic tables against hand-computed expected rows."""

import json
from datetime import date

import pytest

from fleetsnap.catalog import discover_queries
from tests.support import (
    DAY,
    at,
    compact,
    document,
    entry,
    collect_sorted_rows,
    table,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        discover_queries()[name](spark, write_tables(tmp_path, tables))
    )


def lines(action, *messages):
    return [
        (n, at(), action, message, at(), None, None, None)
        for n, message in enumerate(messages)
    ]


def manifest(slug, day, libraries, cluster_id="c1"):
    body = {
        "cluster_id": cluster_id,
        "library_statuses": [{"library": library} for library in libraries],
    }
    return (
        f"/backup/{slug}/2024-03-{day:02}/{slug}.json",
        at(),
        json.dumps(body).encode(),
    )


def make_poll_rows(run_id, entries_by_second, cluster_id="c"):
    return [
        (run_id, cluster_id, at(s), pos, *library_status)
        for s, entries in entries_by_second.items()
        for pos, library_status in enumerate(entries)
    ]


def pypi(requirement):
    return {"pypi": {"package": requirement}}


def test_parse_export_log(run):
    log_rows = lines(
        "EXPORT",
        " a:b->c : JSON_EXPORT : Json Exported to -> s3://x->y ",
        "a : LIBRARY_EXPORT : Library Exported",
        "a : LIBRARY_EXPORT : Library Export Failed becuase of -> denied: 403",
        "a : Export of Jar Failed with reason:\nx -> y",
        "a : Export of Libraries Started",
        "a : Export of Libraries Finished",
        None,
    )
    assert run(
        "parse_export_log",
        log_lines=[
            *log_rows,
            log_rows[0],
            (9, at(), "export", "", at(), None, None, None),
        ],
    ) == [
        (0, "manifest", "a:b->c", "s3://x->y", None),
        (1, "copied", "a", None, None),
        (2, "copy_failed", "a", None, "denied: 403"),
        (3, "library_failed", "a", None, None),
        (4, "started", "a", None, None),
        (5, "finished", None, None, None),
        (6, "unknown", None, None, None),
    ]


def test_parse_import_log(run):
    count_messages = [
        "007/999999999 have installed",
        "1/2 have failed\n",
        "1/1000000000 have failed",
        "1/-2 have failed",
    ]
    other_messages = [
        "IMPORT_LOCATION : jar ->s3://a->b",
        "IMPORT_LOCATION : jar",
        "INSTALLATION STARTED\n",
        "completed",
    ]
    assert run(
        "parse_import_log", log_lines=lines("IMPORT", *count_messages, *other_messages)
    ) == [
        (0, "installed_count", None, None, 7, 999_999_999),
        (1, "failed_count", None, None, 1, 2),
        (2, "unknown", None, None, None, None),
        (3, "unknown", None, None, None, None),
        (4, "location", "jar", "s3://a->b", None, None),
        (5, "unknown", None, None, None, None),
        (6, "started", None, None, None, None),
        (7, "unknown", None, None, None, None),
    ]


def test_restore_as_of(run):
    files = [
        manifest("a_b", 2, [pypi("x"), None]),
        manifest("a_b", 4, []),
        manifest("a_b", 5, [pypi("x")]),
    ]
    days = ["2024-03-01", "2024-03-02", "2024-03-04", "2024-3-4", "2024-02-30"]
    requests = [(n, at(), "a b", None, day) for n, day in enumerate(days)]
    assert run("restore_as_of", restore_requests=requests, backup_files=files) == [
        (0, "no_snapshot", None, None, None, None),
        (1, "exact", files[0][0], date(2024, 3, 2), 0, 2),
        (2, "earlier", files[0][0], date(2024, 3, 2), 2, 2),
        (3, "bad_date", None, None, None, None),
        (4, "bad_date", None, None, None, None),
    ]


def test_restore_delta(run):
    target_entries = [
        entry({"jar": "s3://elsewhere/a.jar"}, "FAILED"),
        entry({"whl": "dbfs:/a.jar"}),
        entry("{}"),
    ]
    assert run(
        "restore_delta",
        clusters=[("c", "B")],
        backup_files=[manifest("A", 1, [{"jar": "dbfs:/x/a.jar"}])],
        restore_requests=[
            (1, at(9), "A", "B", "2024-03-01"),
            (2, at(10), "A", "B", "2024-03-01"),
        ],
        status_docs=[
            document(7, "c", target_entries, seconds=10),
            document(8, "c", [], seconds=11),
        ],
    ) == [
        (1, "jar/a.jar", "missing", None),
        (2, "jar/a.jar", "present", 7),
        (2, "whl/a.jar", "extra", 7),
    ]


def test_restore_lineage(run):
    def make_restore_row(restore_id, timestamp, source, target, day):
        return (
            restore_id,
            timestamp,
            source,
            target,
            date(2024, 3, day),
            None,
            None,
            "INSTALLATION STARTED",
            at(),
            "IMPORT",
        )

    log_rows = [
        make_restore_row("a", at(-1, days=1), "X", "Y", 1),
        make_restore_row("b", at(days=1), "W", "Y", 1),
        make_restore_row("c", at(days=5), "Y", "Z", 2),
        make_restore_row("d", at(days=5), "Z", "X", 9),
        make_restore_row("e", at(1, days=5), "Z", "X", 9),
    ]
    assert run("restore_lineage", import_log=log_rows + log_rows) == [
        ("a", None, "a", "X", 0),
        ("b", None, "b", "W", 0),
        ("c", "a", "a", "X", 1),
        ("d", None, "d", "Z", 0),
        ("e", "c", "a", "X", 2),
    ]


def test_stalled_installs(run):
    a, b, c = ((library, "Pending") for library in "abc")
    poll_rows = make_poll_rows(
        1,
        {
            0: [a, b, c],
            0.5: [a, ("a", "FAILED"), c],
            1: [a, b, c],
            120: [a, b, ("c", "INSTALLED")],
        },
    )
    assert run("stalled_installs", install_polls=poll_rows + poll_rows) == [
        (1, "a", at(), at(120), 4, 120.0)
    ]


def test_overlapping_installs(run):
    intervals = {1: (0, 10), 2: (10, 20), 3: (15, 15), 4: (21, 30)}
    poll_rows = [
        row
        for run_id, bounds in intervals.items()
        for row in make_poll_rows(run_id, dict.fromkeys(bounds, [(None, None)]))
    ]
    actual = run(
        "overlapping_installs",
        install_polls=poll_rows + make_poll_rows(5, {10: [(None, None)]}, "elsewhere"),
    )
    assert [(row[0], *row[4:]) for row in actual] == [
        (1, 1, 0),
        (2, 2, 1),
        (3, 1, 1),
        (4, 0, 0),
        (5, 0, 0),
    ]


def test_failed_libraries(run):
    a = entry("a", "FAILED")
    b = entry("b", "failed", [None])
    latest_entries = [
        entry("a", "FAILED", ["one", None, " two"]),
        b,
        entry("c", "FAILED"),
        entry("c"),
    ]
    documents = [
        document(1, "c", [a, b]),
        document(2, "c", None, 1),
        document(3, "c", [a], 1),
    ]
    actual = run(
        "failed_libraries",
        status_docs=[*documents, document(4, "c", latest_entries, 5)],
    )
    assert actual == [
        ("c", "a", "one\n two", DAY, 3),
        ("c", "b", None, date(2024, 3, 6), 1),
    ]


def test_flapping_libraries(run):
    statuses = [
        ("INSTALLED", "INSTALLED"),
        ("FAILED", "FAILED"),
        ("PENDING", " INSTALLED"),
        ("installed", "FAILED"),
    ]
    documents = [
        document(n, "c", [entry("a", a), entry("b", b)], seconds=n)
        for n, (a, b) in enumerate(statuses)
    ]
    assert run("flapping_libraries", status_docs=documents + documents) == [
        ("c", "a", 3, 1, 2, at(3), "installed")
    ]


def test_backup_coverage(run):
    entries = [entry('{"pypi": {"package": "x"}}'), entry(pypi("x")), entry("{}")]
    files = [
        manifest("A", 1, [pypi("x")]),
        manifest("A", 2, [], "c9"),
        manifest("B", 1, [pypi("y")], "c2"),
    ]
    assert run(
        "backup_coverage",
        clusters=[("c1", "A"), ("c2", "B"), ("c3", "A"), ("c4", "D")],
        status_docs=[document(n, f"c{n}", entries) for n in (1, 2, 3)],
        backup_files=files,
    ) == [
        ("c1", DAY, 1, 0, "current"),
        ("c2", DAY, 1, 1, "stale"),
        ("c3", None, 1, 1, "never_saved"),
        ("c4", None, 0, 0, "empty"),
    ]


def test_version_spread_and_conflicts(run):
    maven = entry({"maven": {"coordinates": "g:a:1:tests"}})
    documents = [
        document(
            1,
            "c1",
            [entry(pypi("My_pkg==2"), "Failed"), entry(pypi("my.pkg<2")), maven, maven],
        ),
        document(2, "c2", [entry(pypi("old==1"))]),
        document(
            3, "c2", [entry(pypi("my-pkg")), entry({"PyPI": {"package": "my-pkg==3"}})]
        ),
    ]
    expected_spread = [
        ("maven", "g:a", 1, 1, "g:a:1:tests", 1),
        ("pypi", "my-pkg", 2, 3, "My_pkg==2", 1),
    ]
    assert run("version_spread", status_docs=documents) == expected_spread
    assert run("version_conflicts", status_docs=documents) == [
        ("c1", "pypi", "my-pkg", 2, "My_pkg==2\nmy.pkg<2", True)
    ]


def test_install_reconciliation(run):
    a, b = compact(pypi("a")), compact(pypi("b"))
    specs = [
        (1, at(), "B", pos, spec)
        for pos, spec in enumerate(['{" PYPI": "a"}', '{"pypi": "b"}', "{}"])
    ]
    assert run(
        "install_reconciliation",
        library_specs=[*specs, (2, at(), "B", 0, '{"pypi": "a"}')],
        install_polls=make_poll_rows(
            1, {1: [(b, "INSTALLED")], 2: [(a, "INSTALLED"), (a, "RESOLVING")]}
        ),
    ) == [
        (1, 0, a, at(2), "other"),
        (1, 1, b, at(2), "absent"),
        (2, 0, a, None, "not_polled"),
    ]


def test_restore_reconciliation(run):
    original = {"jar": "s3://b/my a.jar"}
    restored = compact({"jar": "s3:/backup/A/2024-03-01/my_a.jar"})
    assert run(
        "restore_reconciliation",
        clusters=[("c", "B")],
        backup_files=[manifest("A", 1, [None, original])],
        restore_requests=[
            (n, at(), "A", target, "2024-03-01")
            for n, target in enumerate(["B", "B", "nobody"])
        ],
        install_polls=make_poll_rows(0, {1: [(restored, "FAILED")]})
        + make_poll_rows(1, {1: [(compact(original), "INSTALLED")]}),
    ) == [(0, 1, restored, at(1), "failed"), (1, 1, restored, at(1), "absent")]
