import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rackwatt.operators.ordered import SPLIT_SETTING
from rackwatt.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.rows import settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny jobs, for which the JVM's C2 JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(params=["never", "always"])
def either_split(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: once without series splitting and once with every series split into blocks."""
    with settings(spark, {SPLIT_SETTING: request.param}):
        yield
