from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_fleet import generate_edge_case_tables
from tests.support import start_spark, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_spark(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory) -> dict[str, str]:
    """Map each dataset name to its directory of input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
