"""Build request table rows for single ad hoc requests. Duplicate requests are not resubmitted or logged again."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetsnap.sources.tables import SCHEMAS


def build_restore_request(
    spark: SparkSession, request_id: int, source: str, target: str, backup_date: str
) -> DataFrame:
    """Build a request to restore the ``source`` backup from ``backup_date`` (yyyy-MM-dd) to ``target``.

    The request is timestamped with the current time.
    """
    row = (request_id, datetime.now(timezone.utc), source, target, backup_date)
    return spark.createDataFrame([row], SCHEMAS["restore_requests"])


def build_install_request(
    spark: SparkSession, request_id: int, target: str, specs: Sequence[Mapping | str]
) -> DataFrame:
    """Build a request to install ``specs`` such as ``{"pypi": "name==1.2"}``, given as mappings or JSON strings.

    The request is timestamped with the current time.
    """
    now = datetime.now(timezone.utc)
    json_specs = (spec if isinstance(spec, str) else json.dumps(spec) for spec in specs)
    rows = [
        (request_id, now, target, pos, spec_json)
        for pos, spec_json in enumerate(json_specs)
    ]
    return spark.createDataFrame(rows, SCHEMAS["library_specs"])
