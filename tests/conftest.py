"""Shared fixtures for the Spark session and landing directories."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.session import build_session
from tests.landing import generate_dirty_tables, generate_valid_tables, write_landing


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "tallystar-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Short runs gain nothing from the optimizing JIT compiler, and it competes for CPU.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/New_York",
            # Planning dominates on tiny tables, so keep plan descriptions short and cache generated code.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and tuples, using Arrow to avoid Python workers."""

    def create_df(schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        records = [dict(zip(schema.names, values, strict=True)) for values in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session's configuration for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(overrides: Mapping[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sound_dir(tmp_path_factory) -> str:
    """Create a landing directory that passes every data quality check."""
    return write_landing(tmp_path_factory.mktemp("sound"), generate_valid_tables())


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a landing directory with nulls, duplicates, ties and malformed strings in every table."""
    return write_landing(tmp_path_factory.mktemp("odd"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a landing directory of empty tables."""
    return write_landing(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def landing(tmp_path_factory):
    """Return a factory that writes rows to a landing directory. Omitted tables are empty and omitted columns null."""
    return lambda **tables: write_landing(tmp_path_factory.mktemp("landing"), tables)
