import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from lakeshift.operators import joins
from lakeshift.session import VFORK_JVM_OPTION, build_session
from tests.awkward import build_edge_case_warehouse

LOCAL_CONF = {
    "spark.master": "local[*]",
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m {VFORK_JVM_OPTION}"
    ),
}

# On tiny inputs, code generation and adaptive query execution (AQE) cost more than they save.
TINY_INPUT_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.adaptive.enabled": "false",
}

# A small Spark job uses only one core. Tests that depend only on these fixtures and their own
# tmp_path share no mutable state, so they run concurrently.
SHAREABLE_FIXTURES = {
    "spark",
    "compiling_spark",
    "shuffling_spark",
    "data_root",
    "awkward_dir",
}


def clone_session(spark, conf: dict):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def compiling_spark(tmp_path_factory):
    """Return a production-like session with code generation and AQE enabled."""
    dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(LOCAL_CONF | dir_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark(compiling_spark):
    return clone_session(compiling_spark, TINY_INPUT_CONF)


@pytest.fixture(scope="session")
def shuffling_spark(compiling_spark):
    """Return a session with automatic broadcast joins disabled and a non-UTC time zone."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return clone_session(compiling_spark, TINY_INPUT_CONF | conf)


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def probed(monkeypatch) -> list:
    """Record the DataFrames scanned for hot keys during the test. Each entry is a separate scan."""
    scanned_dfs = []
    frequent_keys = joins.frequent_keys

    def frequent_keys_spy(df, key):
        scanned_dfs.append(df)
        return frequent_keys(df, key)

    monkeypatch.setattr(joins, "frequent_keys", frequent_keys_spy)
    return scanned_dfs


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sample data at scale factors sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(compiling_spark, tmp_path_factory) -> str:
    return build_edge_case_warehouse(1).write(tmp_path_factory.mktemp("awkward"))


def _get_parametrize_args(test) -> dict:
    """Return the arguments supplied by the test's own ``parametrize`` marks."""
    mark_argnames = [mark.args[0] for mark in test.iter_markers("parametrize")]
    names = [
        name
        for argnames in mark_argnames
        for name in ([argnames] if isinstance(argnames, str) else argnames)
    ]
    return {name: test.callspec.params[name] for name in names}


def _get_fixture_names(test) -> set[str]:
    return set(inspect.signature(test.function).parameters) - set(
        _get_parametrize_args(test)
    )


def _uses_only_shareable_fixtures(test) -> bool:
    return set() < _get_fixture_names(test) - {"tmp_path"} <= SHAREABLE_FIXTURES


@pytest.fixture(scope="session")
def side_by_side(request, tmp_path_factory) -> dict:
    """Concurrently run all selected tests that can share the session and return their futures."""

    def resolve_fixture(name: str):
        return (
            request.getfixturevalue(name)
            if name in SHAREABLE_FIXTURES
            else tmp_path_factory.mktemp("t")
        )

    tests_dir = Path(__file__).parent
    local_tests = [
        test for test in request.session.items if test.path.is_relative_to(tests_dir)
    ]
    fixtures_by_test = {
        test: {name: resolve_fixture(name) for name in _get_fixture_names(test)}
        for test in filter(_uses_only_shareable_fixtures, local_tests)
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            test: pool.submit(test.function, **_get_parametrize_args(test), **fixtures)
            for test, fixtures in fixtures_by_test.items()
        }


@pytest.fixture(autouse=True)
def outcome(request):
    """Return this test's future if it ran concurrently, or None if it runs serially."""
    test = request.node
    return (
        request.getfixturevalue("side_by_side")[test]
        if _uses_only_shareable_fixtures(test)
        else None
    )


def pytest_pyfunc_call(pyfuncitem):
    """Report the result of a test that already ran concurrently instead of rerunning it."""
    if pyfuncitem.funcargs["outcome"] is None:
        return None
    pyfuncitem.funcargs["outcome"].result()
    return True
