"""Tests for history table merges under different load orders, and sketch accuracy against exact counts."""

import random

import pytest
from pyspark.sql import functions as F

from fleetsnap.expected_sql import load_sql_statements, with_shared_ctes
from fleetsnap.inventory import queries
from fleetsnap.inventory.changes import LibraryHistory
from fleetsnap.inventory.failures import estimate_top_failures
from fleetsnap.sources.stored_tables import KeyedTable
from fleetsnap.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    document,
    entry,
    collect_sorted_rows,
    run_sql,
    table,
)


@pytest.mark.parametrize(
    "loads",
    [
        ("day < 4", "day = 4", "day = 4", "day > 4"),
        ("doc_id % 3 = 0", "day > 6", "true"),
    ],
)
def test_history_is_independent_of_load_order(spark, data_dirs, tmp_path, loads):
    docs_df = (
        Tables(spark, data_dirs["awkward"])
        .read("status_docs")
        .withColumn("day", F.day("snapshot_date"))
    )
    history = LibraryHistory(spark, str(tmp_path))
    for condition in loads:
        history.merge(docs_df.filter(condition))
    assert_same_rows(
        history.read(),
        run_sql(data_dirs["awkward"], load_sql_statements()["library_history"]),
    )


def test_history_recovers_from_interrupted_merge(
    spark, data_dirs, tmp_path, monkeypatch
):
    docs_df = Tables(spark, data_dirs["awkward"]).read("status_docs")
    history = LibraryHistory(spark, str(tmp_path))
    history.merge(docs_df.filter("doc_id % 2 = 0"))
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable,
            "upsert",
            lambda self, df: self is history.periods and self.table.append(df),
        )
        history.merge(docs_df)
    history.merge(docs_df)
    assert_same_rows(
        history.read(),
        run_sql(data_dirs["awkward"], load_sql_statements()["library_history"]),
    )


@pytest.mark.parametrize("tables", ["awkward", "large"])
def test_cardinality_estimates_are_within_five_percent(spark, data_dirs, tables):
    exact_sql = """
        SELECT d.snapshot_date,
               count(DISTINCT library) FILTER (e.snapshot_date = d.snapshot_date) AS day_libraries,
               count(DISTINCT cluster_id) FILTER (e.snapshot_date = d.snapshot_date) AS day_clusters,
               count(DISTINCT library) AS week_libraries, count(DISTINCT cluster_id) AS week_clusters
        FROM (SELECT DISTINCT snapshot_date FROM raw_entries WHERE library IS NOT NULL) d
        JOIN raw_entries e ON d.snapshot_date - e.snapshot_date BETWEEN 0 AND 6 AND library IS NOT NULL GROUP BY ALL"""
    expected = collect_sorted_rows(
        run_sql(data_dirs[tables], with_shared_ctes(exact_sql))
    )
    assert [
        (day, counts)
        for day, *counts in collect_sorted_rows(
            queries.approx_fleet_cardinality(spark, data_dirs[tables])
        )
    ] == [(day, pytest.approx(counts, rel=0.05)) for day, *counts in expected]


def test_top_failures_stay_within_error_bounds_when_sketch_capacity_is_exceeded(spark):
    counts = {"hot": 12_000, "at the bar": 200, "between": 150, "below": 99}
    libraries = [library for library, n in counts.items() for _ in range(n)]
    libraries += [f"rare {n}" for n in range(40_000 - len(libraries))]
    random.Random(3).shuffle(libraries)
    rows = [
        document(
            n, f"c{n}", [entry(library, "FAILED") for library in libraries[n::400]]
        )
        for n in range(400)
    ]
    estimates = dict(
        collect_sorted_rows(estimate_top_failures(table(spark, "status_docs", rows)))
    )
    assert estimates.keys() - {"between"} == {"hot", "at the bar"}
    assert all(
        abs(estimate - counts[library]) <= 100
        for library, estimate in estimates.items()
    )
