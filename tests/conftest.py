import os

import pytest

from forgepulse.scratch import SHARED_FOLDER_SETTING
from forgepulse.session import build_session
from tests.awkward_data import EdgeCaseDataGenerator, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession that retries failed tasks, as a cluster would.

    The session time zone is far from UTC and observes DST, neither of which should affect results.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "forgepulse-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            SHARED_FOLDER_SETTING: str(temp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory containing the datasets for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_data(data_root):
    """Return the dataset directory for scale factor 0.01."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), EdgeCaseDataGenerator(1).data_sets()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample_data", "awkward_data", "empty_data"])
def any_data(request):
    """Parametrize a test over the sample, edge-case and empty dataset directories."""
    return request.getfixturevalue(request.param)
