"""Install progress per poll. A poll is the set of rows sharing a ``run_id`` and ``poll_ts``.

There are two completion criteria. ``done`` means that nothing is pending. ``frozen_done``, used by the audit log,
compares the finished entries with the size of the run's first poll. They differ only when the list size changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    max_by,
    min_by,
    unix_micros,
    when,
)

from fleetsnap.functions.dates import seconds_between
from fleetsnap.functions.statuses import BUCKETS, bucket_of, in_bucket
from fleetsnap.operators.bitmaps import count_set_bits, to_bitmaps
from fleetsnap.operators.keyed import get_latest_per_key, skew_safe_join
from fleetsnap.workspace import checkpoint

POLL_KEY = ("run_id", "poll_ts")
COUNT_COLUMNS = tuple(f"n_{bucket}" for bucket in BUCKETS)


def with_bucket(polls_df: DataFrame) -> DataFrame:
    return polls_df.withColumn("bucket", bucket_of(col("status")))


def build_poll_bitmaps(polls_df: DataFrame) -> DataFrame:
    """Build bitmaps of list positions per poll and status bucket. Duplicate rows set the same bit."""
    return to_bitmaps(
        with_bucket(polls_df),
        POLL_KEY,
        "pos",
        **{column: in_bucket(bucket) for column, bucket in zip(COUNT_COLUMNS, BUCKETS)},
    )


def with_totals(counts_df: DataFrame) -> DataFrame:
    """Add the ``n``, ``tracked`` and ``done`` columns, derived from the four bucket counts."""
    key_columns = [
        column for column in counts_df.columns if column not in COUNT_COLUMNS
    ]
    total = sum(col(column) for column in COUNT_COLUMNS)
    return counts_df.select(
        *key_columns,
        total.alias("n"),
        *COUNT_COLUMNS,
        (total - col("n_other")).alias("tracked"),
        (col("n_pending") == 0).alias("done"),
    )


def count_statuses(polls_df: DataFrame) -> DataFrame:
    """Return one row per poll with its entry counts by status bucket."""
    return with_totals(count_set_bits(build_poll_bitmaps(polls_df), POLL_KEY))


def with_frozen_total(counts_df: DataFrame) -> DataFrame:
    """Add ``started_at``, ``frozen_tracked`` and ``frozen_done``, based on each run's first poll."""
    first_polls_df = counts_df.groupBy("run_id").agg(
        F.min("poll_ts").alias("started_at"), min_by("n", "poll_ts").alias("total")
    )
    n_tracked = col("total") - col("n_other")
    frozen_columns = {
        "frozen_tracked": n_tracked,
        "frozen_done": col("n_installed") + col("n_failed") == n_tracked,
    }
    return (
        skew_safe_join(counts_df, first_polls_df, "run_id")
        .withColumns(frozen_columns)
        .drop("total")
    )


def track_progress(polls_df: DataFrame) -> DataFrame:
    """Return the status counts and both completion flags for every poll."""
    return with_frozen_total(checkpoint(count_statuses(polls_df)))


def truncate_at_completion(progress_df: DataFrame, done_column: str) -> DataFrame:
    """Drop each run's polls after ``completed_at``, when ``done_column`` is first true. Incomplete runs keep all polls."""
    completions_df = (
        progress_df.filter(done_column)
        .groupBy("run_id")
        .agg(F.min("poll_ts").alias("completed_at"))
    )
    return skew_safe_join(progress_df, completions_df, "run_id").filter(
        col("poll_ts") <= coalesce("completed_at", "poll_ts")
    )


def summarize_runs(polls_df: DataFrame) -> DataFrame:
    """Summarise each run as of its first poll with nothing pending, or its latest poll if it is incomplete."""
    return (
        truncate_at_completion(checkpoint(count_statuses(polls_df)), "done")
        .groupBy("run_id")
        .agg(
            F.min("poll_ts").alias("started_at"),
            F.min("completed_at").alias("completed_at"),
            count("*").alias("n_polls"),
            *(
                max_by(column, "poll_ts").alias(column)
                for column in ("n_installed", "n_failed", "n_other", "n_pending")
            ),
            seconds_between(F.min("poll_ts"), F.max("poll_ts")).alias(
                "elapsed_seconds"
            ),
        )
    )


def get_run_states(counts_df: DataFrame) -> DataFrame:
    """Return each run's state: ``completed`` as of its first ``frozen_done`` poll, else ``waiting`` as of its latest."""
    poll_micros = unix_micros("poll_ts")
    states_df = with_frozen_total(counts_df).select(
        "run_id",
        when(col("frozen_done"), "completed").otherwise("waiting").alias("state"),
        col("poll_ts").alias("as_of"),
        "n_installed",
        "n_failed",
        col("frozen_tracked").alias("tracked"),
        "frozen_done",
        when(col("frozen_done"), -poll_micros)
        .otherwise(poll_micros)
        .alias("precedence"),
    )
    return get_latest_per_key(
        states_df, ["run_id"], ["frozen_done", "precedence"]
    ).drop("frozen_done", "precedence")
