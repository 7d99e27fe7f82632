"""Ingestion jobs over a folder of input tables. Persisted output goes to a new scratch path in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsnap.operators.snapshots import FETCH_ORDER
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.sources.tables import Tables
from fleetsnap.workspace import new_scratch_path
