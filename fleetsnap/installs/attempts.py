"""Install attempts. An attempt tracks a library first observed as pending in a run until it installs or fails."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    map_from_arrays,
    nullif,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetsnap.functions.dates import seconds_between
from fleetsnap.functions.descriptors import canonical, kind_of
from fleetsnap.functions.statuses import BUCKETS, FAILED, INSTALLED, PENDING, in_bucket
from fleetsnap.installs.progress import with_bucket
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.operators.ordered import with_row_number
from fleetsnap.workspace import checkpoint

RUN_LIBRARY_KEY = ("run_id", "library")
# The rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000

_CLUSTER_KEY = ("cluster_id",)
_POS_STEP = Decimal("1e-10")
# Sentinel values below any valid timestamp or position, so that nulls sort first.
_NO_TIME, _NO_POS = -(2**63), -(2**32)


def _place() -> Column:
    """Encode ``(poll_ts, pos)`` as an exact decimal sort key: epoch microseconds, offset by less than 0.5 for ``pos``.

    Spark computes the minimum of a number with a hash aggregate, whereas a struct would require sorting all rows.
    """
    return (
        coalesce(unix_micros("poll_ts"), lit(_NO_TIME))
        + coalesce("pos", lit(_NO_POS)) * _POS_STEP
    )


def _decode_time_and_position(sort_key: Column) -> dict[str, Column]:
    micros = F.round(sort_key)
    pos = (sort_key - micros) * int(1 / _POS_STEP)
    return {
        "poll_ts": timestamp_micros(nullif(micros.cast("bigint"), lit(_NO_TIME))),
        "pos": nullif(pos.cast("bigint"), lit(_NO_POS)).cast("int"),
    }


def get_first_observations(
    polls_df: DataFrame, details: Sequence[str] = _CLUSTER_KEY
) -> DataFrame:
    """Return the earliest row per run, library, status bucket and any additional grouping columns in ``details``.

    Most rows repeat the previous poll. A hash aggregate deduplicates them before any sort, and shuffles each library
    descriptor once for all its buckets. ``ever_pending`` indicates whether those buckets include pending.
    """
    keyed_df = with_bucket(polls_df.filter(col("library").isNotNull())).withColumn(
        "place", _place()
    )
    first_seen_df = keyed_df.groupBy(*RUN_LIBRARY_KEY, *details).agg(
        *(
            F.min(when(in_bucket(bucket), col("place"))).alias(bucket)
            for bucket in BUCKETS
        )
    )
    # Unlike ``unpivot``, ``explode`` preserves the partitioning for the next aggregation.
    per_bucket = explode(map_from_arrays(lit(list(BUCKETS)), array(*BUCKETS))).alias(
        "bucket", "place"
    )
    ever_pending = col(PENDING).isNotNull().alias("ever_pending")
    observations_df = first_seen_df.select(
        *RUN_LIBRARY_KEY, *details, ever_pending, per_bucket
    ).dropna(subset=["place"])
    return observations_df.withColumns(_decode_time_and_position(col("place"))).drop(
        "place"
    )


def earliest_observation(
    *buckets: str, details: Sequence[str] = _CLUSTER_KEY
) -> Column:
    """Aggregate to the earliest ``(poll_ts, pos, bucket, *details)`` struct, restricted to ``buckets`` if given."""
    observation = struct("poll_ts", "pos", "bucket", *details)
    return F.min(when(in_bucket(*buckets), observation) if buckets else observation)


def find_attempts(
    polls_df: DataFrame, details: Sequence[str] = _CLUSTER_KEY
) -> DataFrame:
    """Return one row per attempt. ``settled_at``, ``failed`` and ``seconds`` are null if it never installed or failed.

    ``details`` lists additional columns to take from the attempt's first row. Including any adds a second shuffle.
    """
    observations_df = get_first_observations(polls_df, details)
    if not details:
        # Only safe without details: a never-pending group can still precede or complete an attempt in another group.
        observations_df = observations_df.filter("ever_pending")
    return (
        observations_df.groupBy(*RUN_LIBRARY_KEY)
        .agg(
            earliest_observation(details=details).alias("first"),
            earliest_observation(INSTALLED, FAILED, details=details).alias("settled"),
        )
        .filter(col("first.bucket") == PENDING)
        .select(
            *RUN_LIBRARY_KEY,
            *(f"first.{column}" for column in details),
            "first.pos",
            col("first.poll_ts").alias("started_at"),
            col("settled.poll_ts").alias("settled_at"),
            (col("settled.bucket") == FAILED).alias("failed"),
            seconds_between("first.poll_ts", "settled.poll_ts").alias("seconds"),
        )
    )


def compute_install_durations(polls_df: DataFrame) -> DataFrame:
    """Compute attempt counts by outcome and the exact median and maximum duration for each library."""
    attempts_df = checkpoint(
        find_attempts(polls_df, details=()).select(
            "run_id", "library", "failed", "seconds"
        )
    )
    outcomes_df = attempts_df.groupBy("library").agg(
        count("*").alias("n_attempts"),
        count_if(~col("failed")).alias("n_installed"),
        count_if("failed").alias("n_failed"),
        count_if(col("failed").isNull()).alias("n_unsettled"),
        F.max("seconds").alias("max_seconds"),
    )
    # The built-in median would hold all durations of a popular library in one task's memory.
    ranked_df = with_row_number(
        attempts_df.dropna(subset=["seconds"]),
        ["library"],
        ["seconds", "run_id"],
        "rank",
    )
    median_rank = (col("n_installed") + col("n_failed") + 1) / 2
    median_ranks_df = outcomes_df.withColumn(
        "rank", explode(array(floor(median_rank), ceil(median_rank)))
    )
    return (
        skew_safe_join(
            median_ranks_df,
            ranked_df.select("library", "rank", "seconds"),
            ["library", "rank"],
        )
        .groupBy("library", "n_attempts", "n_installed", "n_failed", "n_unsettled")
        .agg(
            avg("seconds").alias("median_seconds"),
            F.max("max_seconds").alias("max_seconds"),
        )
    )


def estimate_quantiles(polls_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 durations of finished attempts per library kind, using mergeable sketches."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        find_attempts(polls_df)
        .dropna(subset=["seconds"])
        # Drop malformed descriptors with explode, since a filter would be pushed down and run on every poll row.
        .withColumn(
            "descriptor", explode(array_compact(array(canonical(col("library")))))
        )
        .groupBy(kind_of(col("descriptor")).alias("kind"))
        .agg(
            count("*").alias("n_attempts"),
            *(
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
