"""Detect stalled and overlapping installs, and reconcile requested libraries with polled statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, posexplode, when

from fleetsnap.functions.dates import seconds_between
from fleetsnap.functions.statuses import PENDING, in_bucket
from fleetsnap.installs.attempts import RUN_LIBRARY_KEY
from fleetsnap.installs.progress import POLL_KEY, with_bucket
from fleetsnap.operators.keyed import get_latest_per_key, skew_safe_join
from fleetsnap.operators.ordered import with_row_number, with_running_sums
from fleetsnap.workspace import checkpoint


def _find_stall_candidates(observations_df: DataFrame, min_seconds: float) -> DataFrame:
    """Find libraries pending in their run's latest poll and first pending at least ``min_seconds`` earlier, ignoring gaps."""
    last_polls_df = observations_df.groupBy("run_id").agg(
        F.max("poll_ts").alias("last_poll_ts")
    )
    pending_spans_df = (
        observations_df.dropna()
        .groupBy(*RUN_LIBRARY_KEY)
        .agg(F.min("poll_ts").alias("since"), F.max("poll_ts").alias("last_poll_ts"))
        .filter(seconds_between("since", "last_poll_ts") >= min_seconds)
    )
    return skew_safe_join(
        pending_spans_df, last_polls_df, ["run_id", "last_poll_ts"], "semi"
    ).select(*RUN_LIBRARY_KEY)


def _get_latest_pending_streak(pending_df: DataFrame) -> DataFrame:
    """Return each library's latest streak of consecutive ``poll_no`` values (gaps and islands, without a sort).

    Each pending row emits a marker for its own poll and the next, so a poll with only its own marker starts a streak.
    """
    is_own_poll = col("ahead") == 0
    is_streak_start = col("n_marks") == 1
    return (
        pending_df.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(*RUN_LIBRARY_KEY, (col("poll_no") + col("ahead")).alias("poll_no"))
        .agg(
            F.max(when(is_own_poll, col("poll_ts"))).alias("poll_ts"),
            count("*").alias("n_marks"),
        )
        .dropna(subset=["poll_ts"])
        .groupBy(*RUN_LIBRARY_KEY)
        .agg(
            F.max(when(is_streak_start, col("poll_ts"))).alias("pending_since"),
            F.max("poll_ts").alias("last_poll_ts"),
            (F.max("poll_no") - F.max(when(is_streak_start, col("poll_no"))) + 1).alias(
                "n_polls"
            ),
        )
    )


def find_stalled_libraries(polls_df: DataFrame, min_seconds: float = 120) -> DataFrame:
    """Find libraries that have been continuously pending for at least ``min_seconds`` as of their run's latest poll."""
    # Non-pending entries are deduplicated into one row with a null library, so every poll is still represented.
    pending_library = when(in_bucket(PENDING), col("library")).alias("library")
    observations_df = checkpoint(
        with_bucket(polls_df).select(*POLL_KEY, pending_library).distinct()
    )
    candidates_df = checkpoint(_find_stall_candidates(observations_df, min_seconds))

    run_polls_df = skew_safe_join(
        observations_df.select(*POLL_KEY).distinct(),
        candidates_df.select("run_id").distinct(),
        "run_id",
        "semi",
    )
    pending_df = skew_safe_join(
        observations_df.dropna(), candidates_df, RUN_LIBRARY_KEY, "semi"
    )
    return (
        _get_latest_pending_streak(
            skew_safe_join(
                pending_df,
                with_row_number(run_polls_df, ["run_id"], ["poll_ts"], "poll_no"),
                POLL_KEY,
            )
        )
        .withColumn("pending_seconds", seconds_between("pending_since", "last_poll_ts"))
        .filter(col("pending_seconds") >= min_seconds)
    )


def count_overlapping_runs(polls_df: DataFrame) -> DataFrame:
    """For each run, count the other runs on its cluster that overlap it and those that were active when it started.

    A sweep line over each cluster's start and end events avoids a self-join: the runs overlapping an interval are
    those that started by its end, minus those that ended before its start.
    """
    intervals_df = polls_df.groupBy("run_id", "cluster_id").agg(
        F.min("poll_ts").alias("started_at"), F.max("poll_ts").alias("ended_at")
    )
    # Timestamp ties are ordered as start events, then probes that sample the counts at each start, then end events.
    is_start, is_probe, is_end = (col("phase") == phase for phase in range(3))
    events_df = intervals_df.select(
        "run_id",
        "cluster_id",
        posexplode(array("started_at", "started_at", "ended_at")).alias("phase", "at"),
    )
    running_counts_df = with_running_sums(
        events_df,
        ["cluster_id"],
        ["at", "phase", "run_id"],
        n_started=is_start.cast("int"),
        n_ended=is_end.cast("int"),
    )
    n_ended_before_start = F.max(when(is_probe, col("n_ended")))
    return running_counts_df.groupBy("run_id", "cluster_id").agg(
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        (F.max("n_started") - n_ended_before_start - 1).alias("n_overlapping"),
        (F.max(when(is_probe, col("n_started"))) - n_ended_before_start - 1).alias(
            "n_active_at_start"
        ),
    )


def reconcile(requested_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Return the outcome of each requested ``(request_id, pos, library_json)`` as of its run's latest poll."""
    requested_df = requested_df.select("request_id", "pos", "library_json").dropna(
        subset=["library_json"]
    )
    polls_df = polls_df.withColumnsRenamed(
        {"run_id": "request_id", "library": "library_json"}
    )
    last_polls_df = polls_df.groupBy("request_id").agg(
        F.max("poll_ts").alias("last_poll_ts")
    )
    observations_df = polls_df.groupBy(
        "request_id", "library_json", "pos", "status"
    ).agg(F.max("poll_ts").alias("poll_ts"))
    last_seen_df = with_bucket(
        get_latest_per_key(
            observations_df, ["request_id", "library_json"], ["poll_ts", "pos"]
        )
    ).drop("pos")
    outcome = (
        when(col("last_poll_ts").isNull(), "not_polled")
        .when(col("poll_ts") == col("last_poll_ts"), col("bucket"))
        .otherwise("absent")
    )
    joined_df = skew_safe_join(
        skew_safe_join(requested_df, last_polls_df, "request_id"),
        last_seen_df,
        ["request_id", "library_json"],
    )
    return joined_df.select(
        "request_id", "pos", "library_json", "last_poll_ts", outcome.alias("outcome")
    )
