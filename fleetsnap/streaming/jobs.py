"""Base classes for the streaming jobs.

Rows can arrive days late and must still be counted. A watermark would drop them, and a state store without one would
grow without bound. These jobs therefore keep their state in tables and make every micro-batch idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from fleetsnap.functions.dates import utc_day
from fleetsnap.operators.keyed import (
    get_latest_per_key,
    skew_safe_join,
    prefilter_by_range,
)
from fleetsnap.sources.stored_tables import Table
from fleetsnap.streaming.buckets import N_BUCKETS, BucketedTable
from fleetsnap.workspace import checkpoint

_ID_BITS_PER_BUCKET = 16


class StreamJob(ABC):
    """Consumes ``stream`` into tables under ``folder``. Restarting with the same folder resumes from the checkpoint."""

    def __init__(self, stream: DataFrame, folder: str, format: str = "parquet") -> None:
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder
        self.format = format

    def table(self, name: str, schema: str | StructType) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, self.format)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background with an optional trigger, e.g. ``processingTime="10 seconds"``."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self.process)
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


class MergeableStateJob(StreamJob):
    """A job that stores its state as partial aggregates, such as minima or bitmaps.

    Merging these aggregates must be idempotent and order-independent.
    """

    keys: Sequence[str]
    """The first key must be a timestamp or an ID that increases over time. State is bucketed by day or ID range."""

    def __init__(self, stream: DataFrame, folder: str, format: str = "parquet") -> None:
        super().__init__(stream, folder, format)
        schema = self.summarize(stream).schema
        first_key = col(self.keys[0])
        is_timestamp = isinstance(schema[self.keys[0]].dataType, TimestampType)
        range_index = (
            unix_date(utc_day(first_key))
            if is_timestamp
            else shiftright(first_key, _ID_BITS_PER_BUCKET)
        )
        self.ledger = BucketedTable(
            self.table("ledger", schema), pmod(range_index, lit(N_BUCKETS))
        )

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Compute mergeable partial aggregates for ``df``, including the key columns."""

    def record(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, list[int]]:
        """Append a batch's partial aggregates to the ``ledger`` state table and return them with their buckets."""
        partial_aggs = checkpoint(self.summarize(batch_df))
        buckets = self.ledger.buckets_of(partial_aggs)
        self.ledger.append(partial_aggs, buckets, batch_id)
        return partial_aggs, buckets

    def earlier(
        self,
        table: BucketedTable,
        partial_aggs: DataFrame,
        buckets: Sequence[int],
        batch_id: int,
    ) -> DataFrame:
        """Read the rows that earlier batches wrote to ``table`` for the keys in ``partial_aggs``."""
        previous_state = table.read(buckets, before=batch_id)
        if batch_id == 0:
            return previous_state
        return skew_safe_join(
            prefilter_by_range(previous_state, partial_aggs, self.keys[0]),
            partial_aggs.select(*self.keys).distinct(),
            self.keys,
            "semi",
        )


class IncrementalTable(MergeableStateJob):
    """Maintains a table with one row per key. Each micro-batch recomputes only the affected keys."""

    def __init__(self, stream: DataFrame, folder: str, format: str = "parquet") -> None:
        super().__init__(stream, folder, format)
        table = self.table(
            "rows", with_batch_id(self.conclude(self.ledger.read([])), 0).schema
        )
        self.rows = BucketedTable(
            table,
            self.ledger.bucket,
            lambda df: get_latest_per_key(df, self.keys, ["batch_id"]),
        )

    @abstractmethod
    def conclude(self, partial_aggs: DataFrame) -> DataFrame:
        """Merge all partial aggregates for each key into at most one result row."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs, buckets = self.record(batch_df, batch_id)
        history = partial_aggs.unionByName(
            self.earlier(self.ledger, partial_aggs, buckets, batch_id)
        )
        self.rows.append(
            with_batch_id(self.conclude(history), batch_id), buckets, batch_id
        )

    def read(self) -> DataFrame:
        return self.rows.merge(self.rows.read()).drop("batch_id")
