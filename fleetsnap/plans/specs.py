"""Normalize manual install lists, whose specs may use shorthand such as ``{"pypi": "name==1.2"}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    json_object_keys,
    lower,
    size,
    when,
)

from fleetsnap.functions.descriptors import (
    REPOSITORY_FIELDS,
    canonical,
    kind_of,
    value_json,
)
from fleetsnap.functions.text import joined, strip


def normalize(specs: DataFrame) -> DataFrame:
    """Deduplicate specs and add the full descriptor as ``library_json``, with a ``warning`` for problematic specs.

    Repository kinds are matched ignoring case and surrounding whitespace. Their value is wrapped unchanged and any
    additional keys are dropped. All other well-formed specs pass through intact.
    """
    spec = col("spec")
    kind = col("kind")
    value = col("value")
    field = coalesce(
        *(when(kind == name, field) for name, field in REPOSITORY_FIELDS.items())
    )
    is_shorthand = kind.isin(*REPOSITORY_FIELDS)
    warning = (
        when(spec.isNull(), "malformed")
        .when(~is_shorthand, when(kind != kind_of(spec), "odd_key"))
        .when(~value.startswith('"'), "not_text")
        .when(size(json_object_keys(spec)) > 1, "keys_lost")
    )
    descriptor = when(
        is_shorthand, joined('{"', kind, '":{"', field, '":', value, "}}")
    ).otherwise(spec)
    return (
        specs.dropDuplicates(["request_id", "pos"])
        .withColumn("spec", explode(array(canonical(col("spec_json")))))
        .withColumns({"kind": lower(strip(kind_of(spec))), "value": value_json(spec)})
        .select(
            *specs.columns, descriptor.alias("library_json"), warning.alias("warning")
        )
    )
