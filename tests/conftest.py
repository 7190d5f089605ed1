import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.datasets import Dataset, write_empty_dataset
from tests.support.hostile import write_adversarial_dataset
from tickwright.operators.cuts import MIN_SLICE_ROWS
from tickwright.session import settings
from tickwright.storage import location
from tickwright.storage.location import Location

# Exercise large-scale code paths on small data: many slices and batches, and no broadcast joins.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}
# Most generated code runs only once in tests, so skip the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="hostile,sf0.01",
        help="data sets for the tests of whole jobs: hostile, empty or folders of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data", metafunc.config.getoption("data").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "8")
        # Results must not depend on the session time zone; use one with a half-hour offset and DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.ui.retainedExecutions", "5")
        # Some tests repeatedly remove a stage's input, forcing many consecutive retries.
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def side_table(spark, folder, tmp_path, monkeypatch):
    """Return a function that reads a workspace table written during the test, by glob pattern."""

    def read_side_table(pattern):
        (table_path,) = (tmp_path / "shared").glob(pattern)
        return spark.read.parquet(str(table_path), recursiveFileLookup=True)

    monkeypatch.setattr(location, "shared_folder", lambda _: folder / "shared")
    return read_side_table


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample data sets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_root):
    return Dataset(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile(typical, tmp_path_factory):
    return write_adversarial_dataset(tmp_path_factory.mktemp("hostile"), like=typical)


@pytest.fixture(scope="session")
def empty(typical, tmp_path_factory):
    return write_empty_dataset(tmp_path_factory.mktemp("empty"), like=typical)


@pytest.fixture
def data(request, data_root):
    if request.param == "hostile":
        request.getfixturevalue("as_if_large")
    if request.param in ("hostile", "empty"):
        return request.getfixturevalue(request.param)
    return Dataset(data_root / request.param)
