"""Check that streaming jobs match batch results despite out-of-order rows, duplicates and a crash."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor

from fleetsnap.audit.log import AuditLog
from fleetsnap.catalog import STREAMS
from fleetsnap.expected_sql import load_sql_statements
from fleetsnap.restore.jobs import submit_install_lists
from fleetsnap.restore.outbox import Outbox
from fleetsnap.sources.stored_tables import Table
from fleetsnap.sources.tables import SCHEMAS, Tables
from fleetsnap.streaming.buckets import BucketedTable
from fleetsnap.streaming.installs import RecentInstallMonitor
from fleetsnap.streaming.progress_log import ProgressLog
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    document,
    entry,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    table,
)

EQUIVALENT_BATCH_QUERIES = {
    "progress": "monitor_installs",
    "completion": "stream_install_completion",
    "alerts": "stream_failure_alerts",
    "pickups": "stream_request_pickup",
    "inventory": "stream_inventory_upsert",
    "dispatch": "stream_restore_dispatch",
    "audit": "stream_audit_ingest",
    "copy-failures": "stream_export_failures",
}
STATIC_TABLES = ("clusters", "backup_files")


def write_input_batch(input_dir, table_name, arrow_table):
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def crash_before_commit(job):
    original_process = job.process

    def process_then_raise(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.process = process_then_raise
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up()


@pytest.mark.parametrize("stream", EQUIVALENT_BATCH_QUERIES)
def test_stream_matches_batch(spark, data_dirs, tmp_path, stream):
    def create_job():
        return STREAMS[stream](
            Tables(spark, str(tmp_path / "in")), str(tmp_path / "state")
        )

    def write_input_slice(start_fraction, end_fraction):
        for name in SCHEMAS:
            rows = pq.read_table(f"{data_dirs['awkward']}/{name}.parquet")
            shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
            if name not in STATIC_TABLES:
                write_input_batch(
                    tmp_path / "in",
                    name,
                    rows.take(
                        shuffled_indices[
                            int(start_fraction * len(rows)) : int(
                                end_fraction * len(rows)
                            )
                        ]
                    ),
                )
            elif start_fraction == 0:
                write_input_batch(tmp_path / "in", name, rows)

    write_input_slice(0, 0.4)
    create_job().catch_up()
    write_input_slice(0.3, 0.8)
    crash_before_commit(create_job())
    write_input_slice(0.7, 1)
    assert_same_rows(
        create_job().catch_up(),
        run_sql(
            data_dirs["awkward"],
            load_sql_statements()[EQUIVALENT_BATCH_QUERIES[stream]],
        ),
    )


def test_stale_document_does_not_repopulate_emptied_inventory(spark, tmp_path):
    row_counts = []
    for doc_id, entries in [
        (2, [entry("a"), entry("b")]),
        (3, [entry("a")]),
        (4, None),
        (1, [entry("a")]),
    ]:
        write_input_batch(
            tmp_path,
            "status_docs",
            make_arrow_table("status_docs", [document(doc_id, "c", entries)]),
        )
        row_counts.append(
            STREAMS["inventory"](Tables(spark, str(tmp_path)), str(tmp_path / "state"))
            .catch_up()
            .count()
        )
    assert row_counts == [2, 1, 0, 0]


def test_future_dated_and_late_polls_do_not_cause_data_loss(spark, tmp_path):
    for run_id, poll_ts in [(1, at(days=400)), (2, at(10)), (2, at(days=-30))]:
        write_input_batch(
            tmp_path,
            "install_polls",
            make_arrow_table(
                "install_polls", [(run_id, "c", poll_ts, 0, None, "INSTALLED")]
            ),
        )
        monitor = RecentInstallMonitor(
            Tables(spark, str(tmp_path)).stream("install_polls"),
            str(tmp_path / "state"),
        )
        windows_df = monitor.catch_up()
    assert collect_sorted_rows(windows_df, "window_start", "done") == [
        (at(days=-30), True),
        (at(10), True),
        (at(days=400), True),
    ]
    assert monitor.read(since=at(10)).count() == 2


@pytest.mark.parametrize("batches_per_bucket, most_files", [(5, 3), (40, 7)])
def test_input_file_count_per_batch_is_bounded(
    spark, tmp_path, batches_per_bucket, most_files
):
    bucket_expr = floor(col("id") / batches_per_bucket)
    bucketed_table = BucketedTable(
        Table(spark, str(tmp_path / "ledger"), "id bigint"), bucket_expr
    )
    file_counts = []
    for batch_id in range(40):
        buckets = [batch_id // batches_per_bucket]
        file_counts.append(
            len(bucketed_table.read(buckets, before=batch_id).inputFiles())
        )
        bucketed_table.append(spark.range(batch_id, batch_id + 1), buckets, batch_id)
    assert max(file_counts) == most_files and collect_sorted_rows(
        bucketed_table.read()
    ) == [(n,) for n in range(40)]
    bucketed_table.append(spark.range(39, 40), buckets, 39)
    assert collect_sorted_rows(bucketed_table.read().distinct()) == [
        (n,) for n in range(40)
    ]


def test_late_polls_update_and_retract_progress_lines_after_crash(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    log = AuditLog(spark, str(tmp_path / "log"), "import_date")
    specs_df = table(spark, "library_specs", [(1, at(0.5), "B", 0, '{"pypi": "a"}')])
    submit_install_lists(specs_df, table(spark, "clusters", [("c", "B")]), outbox)

    def write_polls_and_create_job(*polls):
        rows = [
            (run_id, "c", at(second), pos, None, status)
            for second, pos, status in polls
            for run_id in (1, 2)
        ]
        write_input_batch(
            tmp_path, "install_polls", make_arrow_table("install_polls", rows)
        )
        return ProgressLog(
            Tables(spark, str(tmp_path)).stream("install_polls"),
            outbox,
            log,
            str(tmp_path / "state"),
        )

    assert (
        write_polls_and_create_job(
            (10, 0, "SKIPPED"), (20, 0, "INSTALLED"), (20, 1, "FAILED")
        )
        .catch_up()
        .count()
        == 6
    )
    crash_before_commit(write_polls_and_create_job((10, 1, "PENDING")))
    progress_df = write_polls_and_create_job((30, 0, "INSTALLED")).catch_up()
    final_progress = ["1/2 have installed", "1/2 have failed"]
    expected_messages = [
        "0/1 have installed",
        "0/1 have failed",
        *final_progress,
        "COMPLETED",
        *final_progress,
        "Import Activity Finished",
    ]
    assert [
        message for *_, message in collect_sorted_rows(progress_df)
    ] == expected_messages
    log_rows = collect_sorted_rows(
        log.read(),
        "record_timestamp",
        "unique_identifier",
        "load_id",
        "action",
        "message",
    )
    assert [row[2:] for row in log_rows] == [
        (at(), "IMPORT", message) for message in expected_messages
    ]


def test_recent_install_monitor_matches_batch_on_backlog(spark, data_dirs, tmp_path):
    windows_df = STREAMS["recent-progress"](
        Tables(spark, data_dirs["awkward"]), str(tmp_path)
    ).catch_up()
    assert_same_rows(
        windows_df,
        run_sql(data_dirs["awkward"], load_sql_statements()["monitor_installs"]),
    )


def test_micro_batches_run_with_adaptive_execution(spark, data_dirs, tmp_path):
    job = STREAMS["completion"](Tables(spark, data_dirs["awkward"]), str(tmp_path))
    aqe_flags = []
    job.process = lambda batch_df, batch_id: aqe_flags.append(
        "AdaptiveSparkPlan" in get_query_plan(job.summarize(batch_df))
    )
    job.catch_up()
    assert aqe_flags == [True]
