"""Shared pytest fixtures for the Spark session and test directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import InputTables
from tillwatch.session import start_session
from tillwatch.sources.tables import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Start a local session in a time zone far from UTC, since results must not depend on it."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing a small but complete set of input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def inputs(spark: SparkSession, tmp_path: Path) -> InputTables:
    """Create empty input tables for the test to populate."""
    return InputTables(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides the Spark config, and restore it after the test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def crash_at() -> Callable:
    """Return a context manager that injects and expects a crash before or after a table commit."""

    @contextmanager
    def inject_crash(table_name: str, after_commit: bool = False) -> Iterator[None]:
        original_commit = Table._commit

        def commit_or_crash(table: Table, *args) -> None:
            is_target = table.path.endswith(f"/{table_name}")
            if after_commit or not is_target:
                original_commit(table, *args)
            if is_target:
                raise OSError("staged crash")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="staged crash"
        ):
            patch.setattr(Table, "_commit", commit_or_crash)
            yield

    return inject_crash
