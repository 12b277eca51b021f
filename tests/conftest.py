import os
from contextlib import contextmanager

import pytest
from pyspark import cloudpickle

import tests
from deedmill.session import build_session
from tests.odd_rows import write_sample_with_edge_cases

# Pickle by value so fake services and clients run in Spark tasks from any working directory.
cloudpickle.register_pickle_by_value(tests)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the jobs on this folder of TEST_DATA_DIR, not on sf0.01 plus odd rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "deedmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    root = os.environ["TEST_DATA_DIR"]
    if dataset_name := request.config.getoption("--tables"):
        return os.path.join(root, dataset_name)
    sample_dir = str(tmp_path_factory.mktemp("tables"))
    write_sample_with_edge_cases(os.path.join(root, "sf0.01"), sample_dir)
    return sample_dir


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark config value."""

    @contextmanager
    def override_conf(key, value):
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)

    return override_conf
