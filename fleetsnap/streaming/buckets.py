"""A bucketed table that micro-batches can append to without listing or scanning its full history."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, from_json, lit

from fleetsnap.sources.stored_tables import Table
from fleetsnap.workspace import list_partition_values

N_BUCKETS = 4096
_COMPACTION_FAN_IN = 4


@dataclass(frozen=True)
class BucketedTable:
    """A table partitioned as ``bucket=N/part=TIER-BATCH``, with tiered compaction.

    The ``bucket`` expression must evaluate to less than ``N_BUCKETS``. A batch writes one part to each affected bucket.
    Every fourth part in a tier is compacted with the previous three using ``merge`` and promoted to the next tier.
    This keeps few parts active per bucket and rewrites each row only a logarithmic number of times.

    A batch's reads and writes depend only on earlier batches, so replays are deterministic. Readers must tolerate
    duplicate rows.
    """

    table: Table
    bucket: Column
    merge: Callable[[DataFrame], DataFrame] = lambda df: df

    def buckets_of(self, df: DataFrame) -> list[int]:
        return [row[0] for row in df.select(self.bucket).distinct().collect()]

    def _current_parts(self, bucket: int, before: float) -> list[tuple[int, int]]:
        """Return ``(batch_id, tier)`` for parts not superseded by compaction, among batches earlier than ``before``."""
        part_names = list_partition_values(
            self.table.spark, f"{self.table.location}/bucket={bucket}", "part"
        )
        active_parts = []
        for batch_id, tier in sorted(
            (tuple(map(int, name.split("-")[::-1])) for name in part_names),
            reverse=True,
        ):
            if batch_id < before and (not active_parts or tier >= active_parts[-1][1]):
                active_parts.append((batch_id, tier))
        return active_parts

    def _load(self, parts: Iterable[tuple[int, int, int]]) -> DataFrame:
        return self.table.read_folders(
            [
                f"bucket={bucket}/part={tier}-{batch_id}"
                for bucket, batch_id, tier in parts
            ]
        )

    def read(
        self, buckets: Sequence[int] | None = None, before: float = float("inf")
    ) -> DataFrame:
        """Read the rows written to ``buckets`` by batches with an ID less than ``before``. Defaults to all rows."""
        if buckets is None:
            buckets = [
                int(name)
                for name in list_partition_values(
                    self.table.spark, self.table.location, "bucket"
                )
            ]
        return self._load(
            (bucket, *part)
            for bucket in buckets
            for part in self._current_parts(bucket, before)
        )

    def append(self, df: DataFrame, buckets: Sequence[int], batch_id: int) -> None:
        """Append a batch and compact any full tiers. Every row of ``df`` must belong to one of ``buckets``."""
        target_tiers, parts_to_compact = {}, []
        for bucket in buckets:
            parts = self._current_parts(bucket, batch_id)
            tier_counts = Counter(tier for _, tier in parts)
            target_tiers[bucket] = min(
                tier
                for tier in range(len(parts) + 1)
                if tier_counts[tier] < _COMPACTION_FAN_IN - 1
            )
            parts_to_compact += [
                (bucket, part_batch_id, tier)
                for part_batch_id, tier in parts
                if tier < target_tiers[bucket]
            ]
        df = self.table.conform(df)
        if parts_to_compact:
            df = self.merge(df.union(self._load(parts_to_compact)))
        tier = from_json(lit(json.dumps(target_tiers)), "map<string, int>")[
            self.bucket.cast("string")
        ]
        self.table.append_to_folders(
            df, bucket=self.bucket, part=concat_ws("-", tier, lit(batch_id))
        )
