from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql.udf import UserDefinedFunction

from skyledger.llm.tokenizer import Tokenizer
from skyledger.sources.scratch import scratch_scope
from tests.llm.support import BYTE_LEVEL


@pytest.fixture(autouse=True)
def tidy_scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture(scope="session")
def byte_level(spark) -> Tokenizer:
    return Tokenizer.load(spark, BYTE_LEVEL)


@pytest.fixture(scope="session")
def sample_root(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def no_python_on_executors():
    with mock.patch.object(
        UserDefinedFunction,
        "__init__",
        side_effect=AssertionError("A Python function was used"),
    ):
        yield
