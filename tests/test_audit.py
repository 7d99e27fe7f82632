"""Tests for the audit table and log ingestion. All log lines are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from fleetsnap.audit.lines import append_log_lines, to_audit_rows
from fleetsnap.audit.log import AuditLog, merge_audit_logs
from fleetsnap.sources.tables import Tables
from tests.support import at, collect_sorted_rows, table


def line(line_id, action, message):
    return line_id, at(-line_id), action, message, at(), None, None, None


def test_audit_rows_follow_existing_table_conventions(spark):
    cases = [
        ("EXPORT", "eu:Team A : Export of Libraries Started", ("eu", None, None)),
        (
            "EXPORT",
            "A : JSON_EXPORT : Json Exported to -> /b/A.json",
            ("A", " /b/A.json", "JSON"),
        ),
        (
            "EXPORT",
            "A : LIBRARY_EXPORT : Library Export Failed becuase of -> io: a -> b",
            ("A", " io: a ", "LIBRARY"),
        ),
        ("EXPORT", "Export of Libraries Finished", (None, None, None)),
        (
            "IMPORT",
            "IMPORT_LOCATION : jar->dbfs:/b/a.jar",
            (None, "dbfs/b/a.jar", "jar"),
        ),
        (
            "IMPORT",
            'IMPORT_LOCATION : REMOTE_REPO->{"cran": "x"}',
            (None, '{"cran" "x"}', "REMOTE_REPO"),
        ),
        ("IMPORT", "INSTALLATION STARTED\n", (None, None, None)),
    ]
    audit_df = to_audit_rows(
        table(spark, "log_lines", [line(n, *case[:2]) for n, case in enumerate(cases)])
    )
    assert collect_sorted_rows(
        audit_df, "line_id", "source_cluster", "path", "type"
    ) == [(n, *case[2]) for n, case in enumerate(cases)]


def test_append_log_lines_deduplicates_and_sorts_by_timestamp(spark, tmp_path):
    log = AuditLog(spark, str(tmp_path / "log"), "export_date")
    quarantine_path = str(tmp_path / "quarantine")
    lines = [line(n, "EXPORT", f"message {n}") for n in range(20)] + [
        line(20, "EXPORT", None),
        line(21, "IMPORT", "x"),
    ]
    assert (
        append_log_lines(
            table(spark, "log_lines", lines[5:] * 2), "EXPORT", log, quarantine_path
        ).count()
        == 15
    )
    assert pq.read_table(tmp_path / "log")["record_timestamp"].to_pylist() == [
        at(n) for n in range(-19, -4)
    ]
    appended_df = append_log_lines(
        table(spark, "log_lines", lines), "EXPORT", log, quarantine_path
    )
    assert collect_sorted_rows(appended_df, "line_id") == [(n,) for n in range(5)]
    assert (log.read().count(), pq.read_table(tmp_path / "log").num_columns) == (20, 10)
    assert collect_sorted_rows(spark.read.parquet(quarantine_path)) == [lines[20]]


@pytest.mark.parametrize("column", ["unique_identifier", "record_timestamp"])
def test_append_rejects_null_id_or_timestamp(spark, tmp_path, column):
    log = AuditLog(spark, str(tmp_path / "log"))
    audit_df = to_audit_rows(
        table(spark, "log_lines", [line(n, "EXPORT", "x") for n in range(2)])
    )
    with pytest.raises(PySparkException, match=column):
        log.append(audit_df.withColumn(column, when(col("line_id") == 0, col(column))))
    assert log.read().count() == 0


def test_merge_audit_logs_is_idempotent(spark, data_dirs, tmp_path):
    tables = Tables(spark, data_dirs["awkward"])
    logs = tables.read("export_log"), tables.read("import_log")
    assert collect_sorted_rows(
        merge_audit_logs(*logs, str(tmp_path / "log"))
    ) == collect_sorted_rows(merge_audit_logs(*logs, str(tmp_path / "log")))
    timestamps = pq.read_table(tmp_path / "log")["record_timestamp"].to_pylist()
    assert len(timestamps) == 600 and timestamps == sorted(timestamps)
