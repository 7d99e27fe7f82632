from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from fleetsnap.llm import expected_sql, queries
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.rotated_chats, expected_sql.ROTATED_CHATS),
        (queries.repeated_passages, expected_sql.REPEATED_PASSAGES),
        (queries.near_duplicate_documents, expected_sql.NEAR_DUPLICATE_DOCUMENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql(spark, data_dirs, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.read_parquet(
                f"{data_dirs['medium']}/{name}.parquet"
            ).create_view(name)
        expected = pa.table(connection.sql(statement))
    actual_df = query(spark, data_dirs["medium"])
    assert actual_df.columns == expected.column_names and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected)
