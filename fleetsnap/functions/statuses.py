"""Classification of library statuses into four buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, when

PENDING, INSTALLED, FAILED, OTHER = BUCKETS = (
    "pending",
    "installed",
    "failed",
    "other",
)


def bucket_of(status: Column) -> Column:
    """Map a status to its bucket, ignoring case. Unknown, whitespace-padded and null statuses map to ``other``."""
    lowercase_status = lower(status)
    return when(
        lowercase_status.isin(PENDING, INSTALLED, FAILED), lowercase_status
    ).otherwise(OTHER)


def in_bucket(*buckets: str) -> Column:
    """Return whether the ``bucket`` column is one of ``buckets``."""
    return col("bucket").isin(*buckets)
