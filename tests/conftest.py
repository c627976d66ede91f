import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tengen.session import settings
from tests import awkward


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="folder of sample tables, below TEST_DATA_DIR, to check on",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # This time zone has a fractional-hour UTC offset and a DST transition within the data. No result may depend on it.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_root() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(request, samples_root) -> str:
    return os.path.join(samples_root, request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def training_dir(request, samples_root) -> str:
    """Return a directory of sample tables large enough for model training."""
    return os.path.join(
        samples_root, request.config.getoption("--scale").replace("sf0.001", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing so that small data runs with large-data plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample tables with default settings and the edge-case tables with large-data settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def stop_leftover_queries(spark) -> Iterator[None]:
    yield
    for query in spark.streams.active:
        query.stop()
