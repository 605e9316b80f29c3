import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from siptally.lexicon import Lexicon
from siptally.plans.catalog import QUERIES
from siptally.session import build_session
from tests import awkward_tables
from tests.helpers import TERMS, collect_rows


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with midnight DST changes, which must not affect results."""
    settings = {
        "spark.driver.memory": "3g",
        # Test jobs are too short for the optimising JIT compiler to be worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(autouse=True)
def few_state_stores(request):
    """Use fewer shuffle partitions in streaming tests.

    Every micro-batch opens one state store per partition, regardless of its row count.
    """
    if "stream" in request.node.nodeid:
        request.getfixturevalue("configure")({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Create a data directory in which every table except the lexicon is empty."""
    lexicon = {"drink_terms": awkward_tables.build_tables()["drink_terms"]}
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), lexicon)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def query_runs():
    """Cache query futures by query name and data directory, so that each runs only once."""
    return {}


@pytest.fixture(scope="module")
def query_result(request, spark, query_runs):
    """Return a function that gets the columns and rows for a query ``name`` and data directory.

    Small queries spend most of their time waiting, so the first call for a directory runs the
    queries of all selected tests in the module concurrently. A query failure is raised only in
    the test for that query.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    tests = [item for item in tests if "query_result" in item.fixturenames]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def run_query(name, input_dir):
        df = QUERIES[name](spark, input_dir)
        return df.columns, collect_rows(df)

    def get_result(name, input_dir):
        with ThreadPoolExecutor(6) as pool:
            for query_name in query_names:
                if (query_name, input_dir) not in query_runs:
                    query_runs[query_name, input_dir] = pool.submit(
                        run_query, query_name, input_dir
                    )
        return query_runs[name, input_dir].result()

    return get_result


@pytest.fixture(scope="session")
def lexicon(spark):
    return Lexicon.from_rows(spark, TERMS)
