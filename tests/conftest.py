import os
from pathlib import Path

import pytest

from loanlens import Warehouse, build_session
from tests.awkward import write_edge_case_extract
from tests.example import write_example_extract
from tests.support import large_data_plans, write_extract

# The tests run thousands of tiny plans, so the optimizing JIT compiler is not worth its overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_plans(spark):
    with large_data_plans(spark):
        yield


@pytest.fixture(params=["small-data plan", "large-data plan"])
def either_plan(request):
    if request.param == "large-data plan":
        request.getfixturevalue("large_plans")


def get_extract_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_extract():
    return get_extract_path("sf0.001")


@pytest.fixture(scope="session")
def medium_extract():
    return get_extract_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    return write_edge_case_extract(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def example_extract(tmp_path_factory):
    return write_example_extract(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def example_warehouse(spark, example_extract, tmp_path):
    return Warehouse.over_extract(spark, str(tmp_path / "warehouse"), example_extract)


@pytest.fixture
def awkward_warehouse(spark, awkward_extract, tmp_path):
    return Warehouse.over_extract(spark, str(tmp_path / "warehouse"), awkward_extract)
