import os

import pytest

from skyledger.session import build_session
from tests.support.awkward import write_edge_case_tables, write_empty_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large, fractional-hour UTC offset to expose any time zone dependence."""
    settings = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Without native libraries Hadoop starts a process for every file, so checksum files would double that cost.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("skyledger-tests", local_cores=4, **settings)


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(folder)
    return folder


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    write_empty_tables(folder)
    return folder
