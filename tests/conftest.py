import os
from pathlib import Path

import pytest

from skyledger.session import build_local_session
from skyledger.sources.warehouse import Warehouse
from tests import awkward
from tests.helpers import write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        6,
        {
            # Retry failed tasks once to mimic task retries on a cluster.
            "spark.master": "local[6, 2]",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, which are faster with the JVM's C1 compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with a DST gap on 2024-03-10 to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_datasets()
    )


@pytest.fixture(scope="session")
def data_dirs(awkward_dir) -> dict[str, Path]:
    """Return the directories of the edge-case datasets and, if TEST_DATA_DIR is set, the smallest sample."""
    root = os.environ.get("TEST_DATA_DIR")
    return {"awkward": awkward_dir} | (
        {"sample": Path(root, "sf0.001")} if root else {}
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_dirs) -> Path:
    if request.param == "sample":
        request.getfixturevalue("data_root")
    return data_dirs[request.param]


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query entry point on datasets passed as lists of rows."""
    return lambda query, **datasets: query(
        spark, str(write_datasets(tmp_path, **datasets))
    )
