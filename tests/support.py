"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import json
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsnap.session import build_session
from fleetsnap.sources.tables import SCHEMAS

DAY = date(2024, 3, 1)
MIDNIGHT = datetime(2024, 3, 1, tzinfo=timezone.utc)


def start_spark(warehouse_dir: Path) -> SparkSession:
    """Start a local Spark session with a large UTC offset to expose time zone dependencies."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def at(seconds: float = 0, days: int = 0) -> datetime:
    return MIDNIGHT + timedelta(days=days, seconds=seconds)


def compact(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def entry(
    library: dict | str | None,
    status: str | None = "INSTALLED",
    messages: list | None = None,
) -> dict:
    descriptor = compact(library) if isinstance(library, dict) else library
    return {"library": descriptor, "status": status, "messages": messages}


def document(
    doc_id: int,
    cluster_id: str,
    entries: list | None,
    day_offset: int = 0,
    seconds: float = 0,
) -> tuple:
    return (
        doc_id,
        cluster_id,
        None,
        DAY + timedelta(days=day_offset),
        at(seconds, day_offset),
        entries,
    )


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table to ``directory`` as Parquet. Tables not in ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, files: Mapping[str, bytes]) -> None:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)


def read_all_files(directory: Path) -> dict[str, bytes]:
    return {
        str(file.relative_to(directory)): file.read_bytes()
        for file in directory.rglob("*")
        if file.is_file()
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_shuffle_bytes(executed_df: DataFrame) -> int:
    """Return the total shuffle data size, in bytes, of the DataFrame's last execution."""

    def sum_shuffle_bytes(node) -> int:
        name = node.getClass().getSimpleName()
        if name.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if name == "ShuffleExchangeExec"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_shuffle_bytes(
        executed_df._jdf.queryExecution().executedPlan().executedPlan()
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first and timestamps in UTC."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    rows = (result.select(columns) if columns else result).to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    def count_row_occurrences(result: pa.Table) -> Counter:
        rows = result.to_pylist()
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row.values())
            for row in rows
        )

    assert actual.columns == expected.column_names
    actual_counts = count_row_occurrences(actual.toArrow())
    expected_counts = count_row_occurrences(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
