"""Tests for the two completion rules, install attempts, and quantile sketch accuracy against exact ranks."""

import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fleetsnap.expected_sql import with_shared_ctes
from fleetsnap.installs import attempts
from fleetsnap.installs.progress import track_progress
from fleetsnap.installs.queries import approx_install_quantiles, library_install_times
from tests.support import at, get_query_plan, collect_sorted_rows, run_sql, table


def test_completion_rules_differ_only_when_library_count_changes(spark):
    runs = [
        (
            [["PENDING", "PENDING"], ["installed", "PENDING"], ["INSTALLED", "FAILED"]],
            at(2),
            at(2),
        ),
        ([["PENDING", "SKIPPED"], ["INSTALLED", "SKIPPED"]], at(1), at(1)),
        ([["INSTALLING"], ["INSTALLED"]], at(0), at(0)),
        ([["PENDING"], ["INSTALLED", "PENDING"]], None, at(1)),
        ([["PENDING"], ["INSTALLED", "INSTALLED"]], at(1), None),
        ([["PENDING", "PENDING"], ["INSTALLED"]], at(1), None),
    ]
    rows = [
        (run_id, "c", at(second), pos, None, status)
        for run_id, (polls, *_) in enumerate(runs)
        for second, statuses in enumerate(polls)
        for pos, status in enumerate(statuses)
    ]
    completion_aggs = (
        F.min(when(col(rule), col("poll_ts"))) for rule in ("done", "frozen_done")
    )
    actual_df = (
        track_progress(table(spark, "install_polls", rows * 2))
        .groupBy("run_id")
        .agg(*completion_aggs)
    )
    assert collect_sorted_rows(actual_df) == [
        (run_id, *completion_times)
        for run_id, (_, *completion_times) in enumerate(runs)
    ]


def test_library_install_times_finds_attempts_in_one_shuffle_without_sorting_polls(
    spark, data_dirs, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        attempts, "checkpoint", lambda df: plans.append(get_query_plan(df)) or df
    )
    library_install_times(spark, data_dirs["small"])
    operators = re.findall(r"^\(\d+\) (Exchange|Sort)\b", plans[0], re.MULTILINE)
    assert operators[0] == "Exchange" and operators.count("Exchange") == 1


def test_attempts_order_polls_by_timestamp_then_position_with_nulls_first(spark):
    int_min = -(2**31)
    int_max = 2**31 - 1
    pre_epoch_days = -30_000
    rows = [
        (1, "c", at(0), int_max, "tie", "PENDING"),
        (1, "d", at(1e-6), int_min, "tie", "INSTALLED"),
        (1, "c", at(1e-6), int_min + 1, "tie", "FAILED"),
        (2, "c", at(0), 0, "tie", "PENDING"),
        (2, "c", at(0), 0, "tie", "FAILED"),
        (1, "c", None, 3, "no time", "pending"),
        (1, "c", at(0), 0, "no time", "FAILED"),
        (None, None, at(0), None, "no position", "PENDING"),
        (None, "c", at(0), int_min, "no position", None),
        (1, "c", at(0), 0, "no status", None),
        (1, "c", at(0), 1, "no status", "PENDING"),
        (1, "d", at(0, pre_epoch_days), -1, "", "PENDING"),
        (1, "c", at(0, pre_epoch_days), 4, "", "Pending"),
        (1, "c", at(2.5, pre_epoch_days), 4, "", "FAILED"),
        (1, "c", at(0), 0, None, "PENDING"),
    ]
    polls_df = table(spark, "install_polls", rows * 2)
    assert collect_sorted_rows(attempts.find_attempts(polls_df)) == [
        (None, "no position", None, None, at(0), None, None, None),
        (1, "", "d", -1, at(0, pre_epoch_days), at(2.5, pre_epoch_days), True, 2.5),
        (1, "no time", "c", 3, None, at(0), True, None),
        (1, "tie", "c", int_max, at(0), at(1e-6), False, 1e-6),
    ]
    assert collect_sorted_rows(attempts.compute_install_durations(polls_df)) == [
        ("", 1, 0, 1, 0, 2.5, 2.5),
        ("no position", 1, 0, 0, 1, None, None),
        ("no time", 1, 0, 1, 0, None, None),
        ("tie", 1, 1, 0, 0, 1e-6, 1e-6),
    ]
    assert attempts.compute_install_durations(
        table(spark, "install_polls", [])
    ).isEmpty()


@pytest.mark.parametrize("tables", ["awkward", "large"])
def test_quantile_rank_error_is_within_half_a_percent(spark, data_dirs, tables):
    exact_sql = "SELECT kind, list(seconds ORDER BY seconds) FROM attempts JOIN descriptors USING (library)"
    durations = dict(
        collect_sorted_rows(
            run_sql(
                data_dirs[tables],
                with_shared_ctes(f"{exact_sql} WHERE seconds >= 0 GROUP BY ALL"),
            )
        )
    )
    actual = collect_sorted_rows(approx_install_quantiles(spark, data_dirs[tables]))
    assert [(kind, n) for kind, n, *_ in actual] == [
        (kind, len(values)) for kind, values in durations.items()
    ]
    for kind, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert (
                durations[kind][min_rank - 1]
                <= estimate
                <= durations[kind][max_rank - 1]
            )
