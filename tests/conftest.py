import os
from contextlib import ExitStack

import pytest

from starclean.operators.staging import create_literal_df
from starclean.session import build_session, override_conf
from tests.warehouses import RawFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema given as keyword arguments."""
    return lambda rows, **schema: create_literal_df(spark, rows, schema)


@pytest.fixture
def raw(spark, tmp_path):
    return RawFolder(spark, tmp_path)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark setting, by key or ``ConfigurableLimit``, for one test."""
    with ExitStack() as stack:
        yield lambda setting, value: stack.enter_context(
            override_conf(spark, getattr(setting, "key", setting), value)
        )
