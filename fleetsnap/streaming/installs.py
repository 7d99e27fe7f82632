"""Streaming jobs that monitor library installs from status polls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, window

from fleetsnap.functions.dates import seconds_between
from fleetsnap.functions.statuses import FAILED
from fleetsnap.installs.attempts import (
    RUN_LIBRARY_KEY,
    earliest_observation,
    get_first_observations,
)
from fleetsnap.installs.progress import (
    COUNT_COLUMNS,
    POLL_KEY,
    build_poll_bitmaps,
    get_run_states,
    with_totals,
)
from fleetsnap.operators.bitmaps import count_set_bits, merge_bitmaps
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.streaming.jobs import IncrementalTable, MergeableStateJob

POLL_INTERVAL = "10 seconds"

_WINDOW_KEYS = ("window_start", "run_id")


def _build_window_facts(polls: DataFrame) -> DataFrame:
    return build_poll_bitmaps(polls).withColumn(
        "window_start", window("poll_ts", POLL_INTERVAL)["start"]
    )


def _aggregate_window_counts(partial_aggs: DataFrame) -> DataFrame:
    windows = merge_bitmaps(partial_aggs, [*POLL_KEY, "window_start"]).groupBy(
        "run_id", "window_start"
    )
    count_exprs = (F.sum(bit_count(column)).alias(column) for column in COUNT_COLUMNS)
    return with_totals(
        windows.agg(F.min("poll_ts").alias("first_poll_ts"), *count_exprs)
    )


class InstallMonitor(IncrementalTable):
    """Counts each run's entries by status over tumbling windows of one poll interval."""

    keys = _WINDOW_KEYS

    def summarize(self, df: DataFrame) -> DataFrame:
        return _build_window_facts(df)

    def conclude(self, partial_aggs: DataFrame) -> DataFrame:
        return _aggregate_window_counts(partial_aggs)

    def read(self) -> DataFrame:
        df = super().read()
        return df.select("run_id", *df.drop("run_id").columns)


class RecentInstallMonitor(MergeableStateJob):
    """A variant of ``InstallMonitor`` for dashboards that need short trigger intervals.

    Micro-batches only store partial aggregates, and the requested windows are aggregated on read. There is no
    watermark, so a late or future-dated row affects only its own window.
    """

    keys = _WINDOW_KEYS

    def summarize(self, df: DataFrame) -> DataFrame:
        return _build_window_facts(df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.record(batch_df, batch_id)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Return counts for windows starting at or after ``since``. Defaults to all windows."""
        partial_aggs = self.ledger.read()
        return _aggregate_window_counts(
            partial_aggs
            if since is None
            else partial_aggs.filter(col("window_start") >= since)
        )


class InstallStates(IncrementalTable):
    """Tracks whether each run is completed or still waiting. A late poll can change the state in either direction."""

    keys = ("run_id",)

    def summarize(self, df: DataFrame) -> DataFrame:
        return build_poll_bitmaps(df)

    def conclude(self, partial_aggs: DataFrame) -> DataFrame:
        return get_run_states(
            with_totals(count_set_bits(merge_bitmaps(partial_aggs, POLL_KEY), POLL_KEY))
        )


class FailureAlerts(IncrementalTable):
    """Produces one alert per library that transitions to failed during a run, excluding pre-existing failures."""

    keys = RUN_LIBRARY_KEY

    def summarize(self, df: DataFrame) -> DataFrame:
        libraries = get_first_observations(df).groupBy(*self.keys)
        return libraries.agg(
            earliest_observation().alias("first"),
            earliest_observation(FAILED).alias("failure"),
        )

    def conclude(self, partial_aggs: DataFrame) -> DataFrame:
        # Keep rows for pre-existing failures so that a late poll can retract an earlier alert.
        return (
            partial_aggs.groupBy(*self.keys)
            .agg(F.min("first").alias("first"), F.min("failure").alias("failure"))
            .dropna(subset=["failure"])
            .select(
                *self.keys,
                "failure.cluster_id",
                col("first.poll_ts").alias("first_seen_at"),
                col("failure.poll_ts").alias("failed_at"),
                (col("first.bucket") != FAILED).alias("raised"),
            )
        )

    def read(self) -> DataFrame:
        return super().read().filter("raised").drop("raised")


class RequestPickupMonitor(IncrementalTable):
    """Tracks whether each restore request was first polled within ``max_wait_seconds``.

    Requests and polls may arrive in either order, with any delay between them.
    """

    keys = ("request_id",)

    def __init__(
        self,
        requests: DataFrame,
        polls: DataFrame,
        folder: str,
        max_wait_seconds: float = 300,
        format: str = "parquet",
    ) -> None:
        self.max_wait_seconds = max_wait_seconds
        poll_events = polls.select(col("run_id").alias("request_id"), "poll_ts")
        events = requests.select("request_id", "requested_at").unionByName(
            poll_events, allowMissingColumns=True
        )
        super().__init__(events, folder, format)

    def summarize(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def conclude(self, partial_aggs: DataFrame) -> DataFrame:
        requests = partial_aggs.select("request_id", "requested_at").dropna().distinct()
        is_on_time = seconds_between("requested_at", "poll_ts").between(
            0, self.max_wait_seconds
        )
        on_time_polls = skew_safe_join(
            partial_aggs.select("request_id", "poll_ts"),
            requests,
            "request_id",
            "inner",
        ).filter(is_on_time)
        first_poll_ts = F.min("poll_ts")
        return (
            requests.unionByName(on_time_polls, allowMissingColumns=True)
            .groupBy("request_id", "requested_at")
            .agg(
                first_poll_ts.isNotNull().alias("picked_up"),
                first_poll_ts.alias("first_poll_ts"),
                seconds_between("requested_at", first_poll_ts).alias("wait_seconds"),
            )
        )
