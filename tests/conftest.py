import os
from pathlib import Path

import duckdb
import pytest

from stayatlas.schemas import INPUT_SCHEMAS
from stayatlas.session import build_session
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.plain_crawl import ReferenceCrawl
from tests.support.tables import read_rows, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="mixed",
        help="what whole jobs run on: 'mixed' (sf0.01 and odd rows), 'empty', "
        "or a folder under TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Dates and windows must use UTC regardless of the session time zone (here UTC+05:45).
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(root_dir)


@pytest.fixture(scope="session")
def data_dir(request, data_root, tmp_path_factory) -> str:
    dataset = request.config.getoption("--tables", "mixed")
    if dataset == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    if dataset != "mixed":
        return str(data_root / dataset)
    edge_cases = generate_edge_case_tables()
    rows = {
        name: read_rows(data_root / "sf0.01", name) + edge_cases[name]
        for name in INPUT_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **rows)


@pytest.fixture(scope="session")
def sql(data_dir):
    """Return a function that runs DuckDB SQL over the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return lambda query: connection.sql(query).to_arrow_table()


@pytest.fixture(scope="session")
def plain(data_dir) -> ReferenceCrawl:
    return ReferenceCrawl(read_rows(data_dir, "fetches"))
