from __future__ import annotations

import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.sources.warehouse import Warehouse
from tests.hostile import generate_adversarial_tables
from tests.support import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # A large UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session", params=["sample", "hostile", "empty"])
def export(request, data_dir, tmp_path_factory) -> Path:
    """Return a directory of exported tables: the sample data, a small adversarial dataset, or empty tables."""
    if request.param == "sample":
        return data_dir / "sf0.01"
    export_dir = tmp_path_factory.mktemp(request.param)
    tables = generate_adversarial_tables()
    write_export(
        export_dir,
        tables if request.param == "hostile" else {name: [] for name in tables},
    )
    return export_dir
