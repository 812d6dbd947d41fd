import os
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest
from pyspark.sql import SparkSession

from tests import fronts
from tests.support import LARGE_DATA_CONF, settings, write_tables

# The tests run thousands of tiny jobs, for which the JVM's optimising JIT only adds overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

MAX_CONCURRENT_TESTS = 6
TEST_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem):
    """Run all cases of a ``side_by_side`` test concurrently, sharing the first case's fixtures.

    A single tiny job leaves most cores idle. Each case is still reported individually.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if TEST_FUTURE_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        fixtures = {
            name: pyfuncitem.funcargs[name] for name in signature(test_func).parameters
        }
        with ThreadPoolExecutor(MAX_CONCURRENT_TESTS) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[TEST_FUTURE_KEY] = pool.submit(
                        test_func, **fixtures | item.callspec.params
                    )
    pyfuncitem.stash[TEST_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone with midnight DST transitions, to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """The directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def fronts_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("fronts"), **fronts.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield
