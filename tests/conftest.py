import os

import pytest

from dayloom.session import build_session, session_settings
from dayloom.sources.sizing import MAX_WHOLE_BYTES_SETTING, PART_BYTES_SETTING
from dayloom.workspace import Workspace
from tests.odd_tables import make_edge_case_tables, write_data_folder

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session with task retries and a non-UTC time zone to expose UTC assumptions."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "dayloom tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.default.parallelism": "3",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def work(spark):
    return Workspace(spark)


@pytest.fixture
def tiny_parts(spark):
    """Lower the size thresholds so that nearly every file is treated as large."""
    with session_settings(
        spark, {PART_BYTES_SETTING: "9", MAX_WHOLE_BYTES_SETTING: "9"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["odd", "sample", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
