import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.session import build_session
from riskloom.sources.topics import FolderTopic
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with two attempts per task and a daylight saving time zone that exposes UTC assumptions."""
    session = build_session(
        "riskloom tests",
        {
            "spark.master": "local[4, 2]",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, which benefit from fast, cached compilation and fewer JVM calls.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_slices(configure):
    for name, value in awkward.MULTI_PARTITION_CONF.items():
        configure(name, value)


@pytest.fixture(scope="module")
def pool():
    """Yield a thread pool. Tiny queries mostly plan and wait, so running them concurrently is much faster."""
    with ThreadPoolExecutor(5) as executor:
        yield executor


@pytest.fixture
def topic(tmp_path):
    """Create an empty topic that delivers each ``append_to_feed`` call as a separate micro-batch."""
    return FolderTopic(f"{tmp_path}/topic", files_per_batch=1)


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    tables = {
        name: rows if name == "saved_models" else []
        for name, rows in awkward.generate_tables().items()
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def filled_dir(request):
    """Parametrize over a typical dataset large enough for statistics and the edge-case dataset."""
    return request.getfixturevalue(request.param)
