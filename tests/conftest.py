import os
from pathlib import Path

import pytest

from daytally.operators import skew
from daytally.session import get_spark_session
from daytally.streaming.feed import Feed
from tests.tables import make_edge_case_tables, write_data_folder

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and an unusual time zone; neither should affect results."""
    session = get_spark_session(
        "daytally tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Jobs on tiny tables are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def spread_hot_keys_of_any_size():
    """Remove the skew-handling size threshold so small tables use the same code paths as large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_ROWS_TO_SPREAD", 0)
        yield


def _get_shared_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_shared_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def path(tmp_path):
    """Return a function that builds a path under the test's temp directory without creating it."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def feed(spark, path):
    """Create a feed with an empty landing directory and its own checkpoint."""
    Path(path("landing")).mkdir()
    return Feed(spark, path("landing"), path("checkpoint"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
