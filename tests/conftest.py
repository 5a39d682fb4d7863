from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from parqline.operators.skew import DEFAULT_GROUP_ROWS, GROUP_ROWS_SETTING
from parqline.session import build_session, session_setting
from parqline.sources.job_log import JobLog
from tests.awkward import EdgeCaseTables, write_empty_tables
from tests.support import ConcurrentQueryRunner, data_dir

# Maps each test dataset to its row-count threshold for splitting skewed groups.
TABLE_SETS = {
    "typical": str(DEFAULT_GROUP_ROWS),
    "awkward": "5",
    "empty": str(DEFAULT_GROUP_ROWS),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session that retries failed tasks once, in a time zone with DST and a half-hour UTC offset."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def split_small_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small tables exercise the skew-handling code path."""
    with session_setting(spark, GROUP_ROWS_SETTING, "5"):
        yield


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def typical_tables() -> str:
    return data_dir("sf0.01")


@pytest.fixture(params=TABLE_SETS)
def tables(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield the directory of each of the three test datasets."""
    with session_setting(spark, GROUP_ROWS_SETTING, TABLE_SETS[request.param]):
        yield request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="module", params=TABLE_SETS)
def runs(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[ConcurrentQueryRunner]:
    """For each test dataset, yield a runner that provides the results of the module's `query` test parameters."""
    dataset_dir = request.getfixturevalue(f"{request.param}_tables")
    with ConcurrentQueryRunner(
        request, spark, dataset_dir, TABLE_SETS[request.param]
    ) as runner:
        yield runner


@pytest.fixture
def log(spark: SparkSession, tmp_path) -> JobLog:
    return JobLog(spark, tmp_path / "log")
