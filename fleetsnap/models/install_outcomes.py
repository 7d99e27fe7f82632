"""Predict the failure probability and duration of pending library installs.

Most libraries have few install attempts and new versions appear daily, so each library's mean is shrunk towards the
estimate for its family (all versions of a package or file), which is in turn shrunk towards the estimate for its kind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    regexp_replace,
    regr_slope,
    timestamp_micros,
    unix_micros,
)

from fleetsnap.functions.descriptors import (
    canonical,
    kind_of,
    extract_package_name,
    extract_requirement,
)
from fleetsnap.installs.attempts import find_attempts
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.workspace import checkpoint

HIERARCHY_LEVELS = ("kind", "family", "library")


@dataclass(frozen=True)
class HierarchicalMeanEstimator:
    """Empirical Bayes estimator of nested group means. Fitting takes one aggregation; prediction, one join per level."""

    levels: Sequence[str]
    totals: DataFrame
    overall: float
    prior_weight: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        levels: Sequence[str],
        target: Column,
        prior_weight: float = 4.0,
    ) -> HierarchicalMeanEstimator:
        """Fit on ``levels``, ordered from coarse to fine. ``prior_weight`` is the parent estimate's pseudo-count."""
        totals = checkpoint(
            df.groupBy(*levels).agg(F.sum(target).alias("total"), count("*").alias("n"))
        )
        global_mean = totals.agg(F.sum("total") / F.sum("n")).first()[0]
        return cls(levels, totals, global_mean or 0.0, prior_weight)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` column. Unseen groups fall back to their parent's estimate."""
        df = df.withColumn("estimate", lit(self.overall))
        smoothed_mean = (col("total") + self.prior_weight * col("estimate")) / (
            col("n") + self.prior_weight
        )
        for depth in range(1, len(self.levels) + 1):
            keys = self.levels[:depth]
            group_totals = self.totals.groupBy(*keys).agg(
                F.sum("total").alias("total"), F.sum("n").alias("n")
            )
            df = (
                skew_safe_join(df, group_totals, keys)
                .withColumn("estimate", coalesce(smoothed_mean, "estimate"))
                .drop("total", "n")
            )
        return df


def with_family(attempts: DataFrame) -> DataFrame:
    """Add ``kind`` and ``family``. The family is the unversioned package name, or the descriptor with numbers masked."""
    package_name = extract_package_name(col("kind"), col("requirement"))
    return (
        attempts.withColumn("descriptor", canonical(col("library")))
        .withColumns(
            {
                "kind": kind_of(col("descriptor")),
                "requirement": extract_requirement(col("descriptor")),
            }
        )
        .withColumn(
            "family", coalesce(package_name, regexp_replace("library", "[0-9]+", "#"))
        )
        .drop("descriptor", "requirement")
    )


def _train_test_split(
    polls: DataFrame, holdout_hours: int
) -> tuple[DataFrame, DataFrame]:
    """Split completed attempts into train (ended before the last ``holdout_hours``) and test (started within them)."""
    latest_poll_micros = polls.agg(unix_micros(F.max("poll_ts"))).first()[0] or 0
    cutoff = timestamp_micros(lit(latest_poll_micros - holdout_hours * 3_600_000_000))
    completed = checkpoint(
        with_family(find_attempts(polls).dropna(subset=["settled_at"]))
    )
    return completed.filter(col("settled_at") < cutoff), completed.filter(
        col("started_at") >= cutoff
    )


def backtest_failures(polls: DataFrame, holdout_hours: int = 72) -> DataFrame:
    """Return holdout attempts with their ``failed`` label and the probability ``p_fail`` learned from earlier ones."""
    train_df, test_df = _train_test_split(polls, holdout_hours)
    predictions = HierarchicalMeanEstimator.fit(
        train_df, HIERARCHY_LEVELS, col("failed").cast("double")
    ).predict(test_df)
    return predictions.select(
        "run_id", "library", "failed", col("estimate").alias("p_fail")
    )


def backtest_durations(polls: DataFrame, holdout_hours: int = 72) -> DataFrame:
    """Return holdout attempts with their actual and predicted durations in seconds.

    A library waits for those listed before it, so a trend on list position is fitted first, and the hierarchical means
    model the residuals. The log transform keeps hung installs from dominating the fit.
    """
    train_df, test_df = _train_test_split(polls, holdout_hours)
    log_duration = log1p("seconds")
    log_position = log1p(greatest("pos", lit(0)))
    trend = log_position * (
        train_df.agg(regr_slope(log_duration, log_position)).first()[0] or 0.0
    )
    predictions = HierarchicalMeanEstimator.fit(
        train_df, HIERARCHY_LEVELS, log_duration - trend
    ).predict(test_df)
    predicted_seconds = greatest(expm1(col("estimate") + trend), lit(0.0)).alias(
        "predicted_seconds"
    )
    return predictions.select(
        "run_id", "library", col("seconds").alias("actual_seconds"), predicted_seconds
    )
