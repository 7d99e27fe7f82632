"""Library changes between consecutive daily snapshots of each cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from fleetsnap.functions.text import after, before, joined
from fleetsnap.operators.keyed import get_latest_per_key
from fleetsnap.operators.snapshots import (
    FETCH_ORDER,
    get_daily_snapshots,
    last_entry_per_library,
    library_set,
)
from fleetsnap.sources.stored_tables import KeyedTable, Table
from fleetsnap.workspace import checkpoint


def diff_snapshots(documents: DataFrame) -> DataFrame:
    """Return libraries that were added, removed or changed status bucket since the cluster's previous snapshot.

    Consecutive snapshots are compared as arrays, so only the differences are exploded into rows.
    """
    date_window = Window.partitionBy("cluster_id").orderBy("snapshot_date")
    states = transform(
        last_entry_per_library(), lambda e: joined(e["bucket"], " ", e["library"])
    )
    removed = transform(
        array_except("old", "new"),
        lambda s: struct(s.alias("state"), lit(False).alias("is_new")),
    )
    added = transform(
        array_except("new", "old"),
        lambda s: struct(s.alias("state"), lit(True).alias("is_new")),
    )
    bucket = before(col("state"), " ")
    change_type = (
        when(col("old_bucket").isNull(), "added")
        .when(col("new_bucket").isNull(), "removed")
        .otherwise("status_changed")
    )
    return (
        get_daily_snapshots(documents, "library", "status")
        .select("cluster_id", "snapshot_date", coalesce(states, array()).alias("new"))
        .withColumns(
            {
                "old": lag("new").over(date_window),
                "previous_date": lag("snapshot_date").over(date_window),
            }
        )
        .select(
            "cluster_id",
            "snapshot_date",
            "previous_date",
            inline(concat(removed, added)),
        )
        .groupBy(
            "cluster_id",
            "snapshot_date",
            after(col("state"), " ").alias("library"),
            "previous_date",
        )
        .agg(
            F.max(when(~col("is_new"), bucket)).alias("old_bucket"),
            F.max(when(col("is_new"), bucket)).alias("new_bucket"),
        )
        .withColumn("change", change_type)
        .select(
            "cluster_id",
            "snapshot_date",
            "library",
            "previous_date",
            "change",
            "old_bucket",
            "new_bucket",
        )
    )


def _merge_adjacent_periods(intervals: DataFrame) -> DataFrame:
    """Merge contiguous validity intervals for each cluster and library (gaps and islands)."""
    library_window = Window.partitionBy("cluster_id", "library").orderBy("valid_from")
    is_period_start = ~col("valid_from").eqNullSafe(
        lag("valid_to").over(library_window)
    )
    return (
        intervals.withColumn("opens", is_period_start)
        .withColumn("period", count_if("opens").over(library_window))
        .groupBy("cluster_id", "library", "period")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("n_snapshots").alias("n_snapshots"),
        )
        .drop("period")
    )


class LibraryHistory:
    """Persisted SCD Type 2 history of the libraries on each cluster, along with its source snapshots."""

    _PERIOD = ("cluster_id", "library", "valid_from")
    _SNAPSHOT = ("cluster_id", "snapshot_date")

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        period_schema = "cluster_id string, library string, valid_from date, valid_to date, n_snapshots bigint, merge_no int"
        snapshot_schema = "cluster_id string, snapshot_date date, fetched_at timestamp, doc_id bigint, libraries array<string>"
        self.periods = KeyedTable(
            Table(spark, f"{base_dir}/periods", period_schema),
            self._PERIOD,
            ["merge_no", "n_snapshots"],
        )
        self.snapshots = KeyedTable(
            Table(spark, f"{base_dir}/snapshots", snapshot_schema),
            self._SNAPSHOT,
            FETCH_ORDER,
        )

    def read(self) -> DataFrame:
        return self.periods.read().filter(col("n_snapshots") > 0).drop("merge_no")

    def merge(self, documents: DataFrame) -> None:
        """Idempotently upsert daily snapshots in any order. A later fetch of a loaded day supersedes the earlier one.

        Each cluster is replayed from its earliest changed day. Periods that closed before then are not rewritten.
        """
        incoming = (
            get_daily_snapshots(documents, "library")
            .withColumn("libraries", library_set())
            .drop("library_statuses")
        )
        changed = checkpoint(self.snapshots.newer(incoming))
        merge_no = self.periods.next_number("merge_no")
        periods = (
            self._replay(changed)
            if merge_no
            else _merge_adjacent_periods(self._sightings(changed))
        )
        # Write snapshots last: if the job fails between the upserts, a retry still sees them as changed and replays.
        self.periods.upsert(periods.withColumn("merge_no", lit(merge_no)))
        self.snapshots.upsert(changed)

    @staticmethod
    def _sightings(snapshots: DataFrame) -> DataFrame:
        next_date = lead("snapshot_date").over(
            Window.partitionBy("cluster_id").orderBy("snapshot_date")
        )
        return snapshots.withColumn("valid_to", next_date).selectExpr(
            "cluster_id",
            "explode(libraries) AS library",
            "snapshot_date AS valid_from",
            "valid_to",
            "1 AS n_snapshots",
        )

    def _replay(self, changed: DataFrame) -> DataFrame:
        stored = self.snapshots.table.read()
        snapshot_date = col("snapshot_date")
        replay_start = col("since")
        cluster_dates = checkpoint(
            changed.select(*self._SNAPSHOT, snapshot_date.alias("since"))
            .unionByName(stored.select(*self._SNAPSHOT), allowMissingColumns=True)
            .groupBy("cluster_id")
            .agg(
                F.min("since").alias("since"), collect_set(snapshot_date).alias("days")
            )
            .dropna(subset=["since"])
        )
        recent = stored.filter(
            snapshot_date >= changed.agg(F.min(snapshot_date)).scalar()
        ).unionByName(changed)
        affected = recent.join(cluster_dates.drop("days"), "cluster_id").filter(
            snapshot_date >= replay_start
        )
        intervals = self._sightings(
            get_latest_per_key(affected, self._SNAPSHOT, FETCH_ORDER)
        )

        # Truncate periods that overlap or touch the replay range. Those that start inside it are soft-deleted
        # (n_snapshots = 0) and restored only if the replay produces them again.
        overlapping = (
            self.read()
            .join(cluster_dates, "cluster_id")
            .filter(coalesce("valid_to", replay_start) >= replay_start)
        )
        n_prior_snapshots = size(
            F.filter("days", lambda d: (d >= col("valid_from")) & (d < replay_start))
        )
        truncated = overlapping.select(
            *self._PERIOD,
            replay_start.alias("valid_to"),
            n_prior_snapshots.alias("n_snapshots"),
        )
        is_empty = col("valid_from") >= col("valid_to")
        return _merge_adjacent_periods(
            intervals.unionByName(truncated.filter(~is_empty))
        ).unionByName(truncated.filter(is_empty))
