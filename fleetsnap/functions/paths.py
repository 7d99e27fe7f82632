"""Path helpers for the backup tree, where ``ROOT/SLUG/DATE/`` holds the manifest ``SLUG.json`` and the copied files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace, substring_index

from fleetsnap.functions.dates import parse_day
from fleetsnap.functions.text import joined

DEFAULT_ROOT = "/backup"


def slugify(name: Column) -> Column:
    return replace(name, lit(" "), lit("_"))


def basename(uri: Column) -> Column:
    return substring_index(uri, "/", -1)


def build_file_path(
    root: str, slug: Column, snapshot_date: Column, file_name: Column
) -> Column:
    return joined(root, "/", slug, "/", snapshot_date, "/", file_name)


def manifest_path(root: str, slug: Column, snapshot_date: Column) -> Column:
    return build_file_path(root, slug, snapshot_date, joined(slug, ".json"))


def parse_path_columns(root: str, path: Column) -> dict[str, Column]:
    """Parse a path into ``slug``, ``snapshot_date`` and ``is_manifest``. The date is null outside a dated folder."""
    path_pattern = rf"\A{re.escape(root)}/([^/]+)/([^/]+)/[^/]+\z"
    slug = regexp_extract(path, path_pattern, 1)
    snapshot_date = parse_day(regexp_extract(path, path_pattern, 2))
    is_manifest = (
        path.endswith(".json")
        & snapshot_date.isNotNull()
        & (basename(path) == joined(slug, ".json"))
    )
    return {"slug": slug, "snapshot_date": snapshot_date, "is_manifest": is_manifest}
