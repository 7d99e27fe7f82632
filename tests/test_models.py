"""Evaluate the models against held-out data and simple baselines."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetsnap.expected_sql import with_shared_ctes
from fleetsnap.models import queries
from fleetsnap.models.error_templates import extract_errors, learn_templates
from fleetsnap.models.install_outcomes import (
    HierarchicalMeanEstimator,
    backtest_failures,
)
from fleetsnap.models.profiles import learn_profiles
from fleetsnap.models.recommendations import recommend
from tests.support import at, document, entry, collect_sorted_rows, run_sql, table


@pytest.mark.parametrize(("tables", "least_area"), [("medium", 0.62), ("large", 0.75)])
def test_failure_predictions_meet_minimum_auc(spark, data_dirs, tables, least_area):
    holdout_pdf = queries.predict_install_failure(spark, data_dirs[tables]).toPandas()
    n_failed = holdout_pdf.failed.sum()
    n_installed = (~holdout_pdf.failed).sum()
    auc = (
        holdout_pdf.p_fail.rank()[holdout_pdf.failed].sum()
        - n_failed * (n_failed + 1) / 2
    ) / (n_failed * n_installed)
    assert holdout_pdf.p_fail.between(0, 1).all() and auc >= least_area


def test_duration_mae_beats_median_baseline(spark, data_dirs):
    holdout_pdf = queries.predict_install_duration(
        spark, data_dirs["medium"]
    ).toPandas()
    actual = holdout_pdf.actual_seconds
    predicted = holdout_pdf.predicted_seconds
    assert (predicted >= 0).all()
    assert (actual - predicted).abs().mean() <= 0.9 * (
        actual - actual.median()
    ).abs().mean()


def test_backtest_does_not_leak_outcomes_after_cutoff(spark):
    def get_predictions(post_cutoff_outcome):
        attempts = [(at(0), at(9), "FAILED"), (at(1), at(9), "INSTALLED")]
        attempts += [
            (at(2), at(days=7), post_cutoff_outcome),
            (at(days=7), at(days=10), post_cutoff_outcome),
        ]
        rows = [
            (run_id, "c", poll_ts, 0, "same library", status)
            for run_id, (start, end, outcome) in enumerate(attempts)
            for poll_ts, status in ((start, "PENDING"), (end, outcome))
        ]
        return collect_sorted_rows(
            backtest_failures(table(spark, "install_polls", rows)), "run_id", "p_fail"
        )

    assert get_predictions("FAILED") == get_predictions("INSTALLED") == [(3, 0.5)]


def test_backtests_cover_exactly_the_recent_completed_attempts(spark, data_dirs):
    recent_attempts_sql = """
        SELECT run_id, library, ending = 'failed' AS failed, seconds FROM attempts a
        WHERE ending IS NOT NULL
            AND (SELECT epoch(min(poll_ts)) FROM install_polls WHERE run_id = a.run_id AND library = a.library)
                >= (SELECT epoch(max(poll_ts)) - 72 * 3600 FROM install_polls)"""
    expected = run_sql(data_dirs["awkward"], with_shared_ctes(recent_attempts_sql))
    failures_df = queries.predict_install_failure(spark, data_dirs["awkward"])
    durations_df = queries.predict_install_duration(spark, data_dirs["awkward"])
    joined_df = failures_df.join(durations_df, ["run_id", "library"]).where(
        "p_fail BETWEEN 0 AND 1 AND predicted_seconds >= 0"
    )
    assert (
        collect_sorted_rows(joined_df, "run_id", "library", "failed", "actual_seconds")
        == collect_sorted_rows(expected)
        != []
    )


def test_hierarchical_means_shrink_and_fall_back_to_parent_mean(spark):
    schema = "kind string, library string, y double"
    train_df = spark.createDataFrame(
        [("jar", "a", 1.0), ("jar", "b", 1.0), (None, "c", 0.0), (None, "c", 0.0)],
        schema,
    )
    model = HierarchicalMeanEstimator.fit(
        train_df, ["kind", "library"], col("y"), prior_weight=2
    )
    test_rows = [
        ("jar", "a", 2.5 / 3),
        ("jar", "new", 0.75),
        ("egg", "new", 0.5),
        (None, "c", 0.125),
    ]
    predictions_df = model.predict(spark.createDataFrame(test_rows, schema))
    assert all(
        estimate == pytest.approx(y)
        for y, estimate in collect_sorted_rows(predictions_df, "y", "estimate")
    )


def get_library_sets(data_dir, documents_relation):
    select_sql = f"SELECT cluster_id, list(library) FROM raw_entries SEMI JOIN {documents_relation} USING (doc_id)"
    rows = collect_sorted_rows(
        run_sql(
            data_dir,
            with_shared_ctes(f"{select_sql} WHERE library IS NOT NULL GROUP BY ALL"),
        )
    )
    return {cluster_id: set(libraries) for cluster_id, libraries in rows}


def test_recommendations_beat_popularity_baseline(spark, data_dirs):
    week_old_sql = """(FROM documents WHERE snapshot_date <= (SELECT max(snapshot_date) - 7 FROM documents)
                   QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY fetched_at DESC, doc_id DESC) = 1)"""
    train_sets = get_library_sets(data_dirs["large"], week_old_sql)
    latest_sets = get_library_sets(data_dirs["large"], "latest")
    popularity = Counter(
        library for libraries in train_sets.values() for library in libraries
    )
    ranking = sorted(popularity, key=lambda library: (-popularity[library], library))
    baseline = [
        (c, library)
        for c, libraries in train_sets.items()
        for library in [x for x in ranking if x not in libraries][:5]
    ]

    actual = collect_sorted_rows(queries.recommend_libraries(spark, data_dirs["large"]))
    assert [row[:2] for row in actual] == [
        (cluster_id, rank) for cluster_id in sorted(train_sets) for rank in range(1, 6)
    ]
    assert all(
        library in popularity and library not in train_sets[cluster_id]
        for cluster_id, _, library, _ in actual
    )
    assert all(a[3] >= b[3] for a, b in zip(actual, actual[1:]) if a[0] == b[0])
    hits = sum(
        library in latest_sets.get(cluster_id, ())
        for cluster_id, _, library, _ in actual
    )
    assert hits >= 1.25 * sum(
        library in latest_sets.get(cluster_id, ()) for cluster_id, library in baseline
    )


def make_documents_df(spark, *library_lists):
    return table(
        spark,
        "status_docs",
        [
            document(n, f"c{n}", [*map(entry, libraries)])
            for n, libraries in enumerate(library_lists)
        ],
    )


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    result_df = recommend(make_documents_df(spark, "abcdefgh", "abcdef", "z", [None]))
    assert Counter(cluster_id for cluster_id, *_ in collect_sorted_rows(result_df)) == {
        "c0": 1,
        "c1": 3,
        "c2": 5,
    }


@pytest.mark.parametrize("tables", ["awkward", "medium", "large"])
def test_profile_clustering_converges_and_reduces_variance(spark, data_dirs, tables):
    library_sets = get_library_sets(data_dirs[tables], "latest")
    popularity = Counter(
        library for libraries in library_sets.values() for library in libraries
    )
    common_libraries = [
        library
        for library, n in popularity.items()
        if n >= max(2, len(library_sets) / 100)
    ]
    actual = collect_sorted_rows(queries.cluster_profiles(spark, data_dirs[tables]))
    ids, n_common, profiles, distances = map(np.array, zip(*actual))
    assert list(ids) == sorted(
        cluster_id
        for cluster_id, libraries in library_sets.items()
        if libraries.intersection(common_libraries)
    )

    has_library = np.array(
        [
            [library in library_sets[cluster_id] for library in common_libraries]
            for cluster_id in ids
        ]
    )
    assert (has_library.sum(axis=1) == n_common).all() and set(profiles) <= set(
        range(8)
    )
    vectors = has_library / np.sqrt(n_common)[:, None]
    centroid_distances = {
        p: ((vectors - vectors[profiles == p].mean(axis=0)) ** 2).sum(axis=1)
        for p in set(profiles)
    }
    assert distances == pytest.approx(
        [centroid_distances[profile][n] for n, profile in enumerate(profiles)], abs=1e-9
    )
    assert (
        distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9
    ).mean() >= 0.95
    assert distances.sum() <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_uniform_fleet_has_one_profile(spark):
    actual = collect_sorted_rows(
        learn_profiles(make_documents_df(spark, "abx", "aby", "ba")),
        "profile",
        "distance",
    )
    assert actual == [(0, pytest.approx(0))] * 3


def test_errors_with_same_cause_share_a_template(spark):
    rng = random.Random(1)

    def random_name():
        return "".join(rng.choices("abcdefghij-", k=8))

    # The errors and stack traces are synthetic.
    message_factories = {
        "Access to <*> was refused": lambda: f"Access to {random_name()} was refused",
        "Access denied by site policy": lambda: "Access denied by site policy",
        "Copy of <*> to <*> was cut off after <*> ms": lambda: f"Copy of {random_name()} to {random_name()} was cut off after 12 ms",
        "Crashed\nat <*>": lambda: "Crashed"
        + "".join(
            f"\n\tat {random_name()}.run:{n}" for n in range(rng.randint(1, 300))
        ),
    }
    rows = [
        ("install", at(), make_message())
        for make_message in message_factories.values()
        for _ in range(25)
    ]
    result_df = learn_templates(
        spark.createDataFrame(rows, ["origin", "seen_at", "message"])
    )
    assert collect_sorted_rows(result_df, "template", "n_messages") == sorted(
        (template, 25) for template in message_factories
    )


def test_extracts_deduplicated_errors_from_documents_and_logs(spark):
    # The errors and log messages are synthetic.
    entries = [
        entry("a", "FAILED", [" no room ", None, "\n"]),
        entry("b", "INSTALLED", ["not an error"]),
        None,
    ]
    messages = [
        "x->y : LIBRARY_EXPORT : Library Export Failed becuase of -> refused: a -> b",
        "x : Export of Jar Failed with reason:\n['one\\ntwo', None, \"it's gone\"]",
        "x : Export of Jar Failed with reason:\nplain text",
        "x : Export of Jar Failed with reason:\n[]",
        None,
    ]
    log_rows = [
        (str(n), at(), *[None] * 5, message, None, None)
        for n, message in enumerate(messages)
    ]
    documents_df = table(spark, "status_docs", [document(1, "c", entries)] * 2)
    assert collect_sorted_rows(
        extract_errors(documents_df, table(spark, "export_log", log_rows * 2)),
        "origin",
        "message",
    ) == [
        ("copy", "refused: a -> b"),
        *(
            ("install", message)
            for message in ("it's gone", "no room", "one\ntwo", "plain text")
        ),
    ]
