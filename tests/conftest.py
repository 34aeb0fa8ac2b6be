"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from feedclean.plans.capture import InputDataset
from feedclean.session import build_session
from feedclean.sources.archive import Archive
from feedclean.sources.jdbc import JdbcTable
from feedclean.sources.tables import FolderTable, Table
from feedclean.sources.topics import FolderTopic
from feedclean.streaming.running import Progress
from tests.captures import write_edge_case_dataset, write_empty_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    log_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "feedclean tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(log_dir / "derby.log")
    )
    return session


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(data_root, "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir"])
def capture_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def database_url() -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in the test JVM."""
    return "jdbc:derby:memory:feedclean;create=true"


@pytest.fixture
def new_table(spark: SparkSession, tmp_path: Path) -> Callable[[], FolderTable]:
    return lambda: FolderTable(spark, str(tmp_path / uuid4().hex))


@pytest.fixture(params=["folder", "database"])
def any_table(request: pytest.FixtureRequest, spark, new_table, database_url) -> Table:
    if request.param == "folder":
        return new_table()
    return JdbcTable(spark, database_url, f"t_{uuid4().hex[:8]}")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, awkward_dir: str) -> InputDataset:
    return InputDataset(spark, awkward_dir)


@pytest.fixture
def archive(spark: SparkSession, tmp_path: Path) -> Archive:
    return Archive(spark, str(tmp_path / "archive"))


@pytest.fixture
def topic(spark: SparkSession, tmp_path: Path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def progress(tmp_path: Path) -> Progress:
    return Progress(str(tmp_path / "progress"))
