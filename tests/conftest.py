import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from heliofleet import Store, build_session
from tests.awkward_fleet import write_edge_case_fleet
from tests.helpers import CLUSTER_SCALE_CONF, session_options


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # The test data spans a DST transition in this zone, which exposes any dependence on the session time zone.
    options = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(params=["small", "cluster_sized"])
def at_any_size(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run the test twice: with default settings, and with thresholds low enough to force the large-scale code paths."""
    with session_options(
        spark, CLUSTER_SCALE_CONF if request.param == "cluster_sized" else {}
    ):
        yield
