import os
from pathlib import Path

import pytest

from tallymill.operators import joins
from tallymill.session import build_session, sql_settings
from tests.datasets import build_edge_case_tables, write_dataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "4g",
        # Tiny inputs run faster with small memory pages, cached codegen and no optimising JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": 2_000,
        "spark.sql.codegen.useIdInClassName": False,
        "spark.sql.artifact.isolation.enabled": False,
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Reduce Spark UI overhead: the suite runs thousands of queries whose plan descriptions are never used.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": 10,
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a generated dataset of a few thousand pages, visits and posts."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return the path to an edge-case dataset with nulls, duplicates, ties and malformed lines."""
    return write_dataset(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return the path to a dataset whose tables are all empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def text_file(tmp_path):
    """Return a function that writes lines to a named temporary file and returns its path."""

    def write(name: str, *lines: str) -> str:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        return str(path)

    return write


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def tiny_slices(monkeypatch):
    """Treat any key with more than three rows as a hot key, so that small inputs exercise skew handling."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 3)


@pytest.fixture
def other_time_zone(spark):
    """Use a session time zone with a fractional-hour UTC offset and daylight saving time."""
    with sql_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield
