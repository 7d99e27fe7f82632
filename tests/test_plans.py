"""Test physical plan properties that cannot be verified from query results alone."""

import pytest

from fleetsnap.catalog import discover_queries
from fleetsnap.sources.stored_tables import Table
from tests.support import get_query_plan


def extract_read_schemas(plan):
    return " ".join(line for line in plan.splitlines() if line.startswith("ReadSchema"))


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("flatten_libraries", "messages"),
        ("identical_environments", "status:"),
        ("count_install_status", "library"),
    ],
)
def test_unused_fields_are_pruned(spark, data_dirs, name, unread):
    read_schemas = extract_read_schemas(
        get_query_plan(discover_queries()[name](spark, data_dirs["small"]))
    )
    assert read_schemas and unread not in read_schemas


def test_action_filter_is_pushed_down(spark, data_dirs):
    assert "EqualTo(action,EXPORT)" in get_query_plan(
        discover_queries()["parse_export_log"](spark, data_dirs["small"])
    )


def test_manifest_is_parsed_once_despite_downstream_filters(spark, data_dirs):
    assert (
        get_query_plan(
            discover_queries()["restore_as_of"](spark, data_dirs["small"])
        ).count('"read_to_end":true')
        == 1
    )


def test_existing_key_lookup_skips_older_ids_in_each_sequence(spark, tmp_path):
    target_table = Table(spark, str(tmp_path / "ids"), "id bigint")
    target_table.append(spark.range(100).union(spark.range(10**9, 10**9 + 100)))
    incoming_df = spark.range(90, 110).union(spark.range(10**9 + 95, 10**9 + 110))
    assert "GreaterThanOrEqual(id,90)" in get_query_plan(
        target_table.unseen(incoming_df, ["id"])
    )
    assert target_table.read_around(incoming_df, "id").count() == 15


def test_first_append_skips_join(spark, tmp_path):
    assert "Join" not in get_query_plan(
        Table(spark, str(tmp_path / "ids"), "id bigint").unseen(spark.range(9), ["id"])
    )
