import pytest
from pyspark.sql import SparkSession

from nightload.sources.store import TableStore
from tests.support import data_folder, local_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder inside TEST_DATA_DIR to run queries on",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return data_folder(request.config.getoption("--tables"))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "landing"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
