"""Fixtures for a shared Spark session and the sample loan books under ``TEST_DATA_DIR``."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from loantide.session import build_session
from tests.helpers import write_inputs
from tests.messy_book import write_messy_book
from tests.sample_book import SampleBook


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = build_session("local[*, 2]", config)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def open_book(spark, tmp_path_factory):
    """Return a loader for sample books by name. Tests of the same book share its output directory and saved stages."""
    books = {}

    def load_book(name):
        folder = Path(os.environ["TEST_DATA_DIR"]) / name
        if name not in books:
            books[name] = SampleBook(spark, folder, tmp_path_factory.mktemp("output"))
        return books[name]

    return load_book


@pytest.fixture(scope="session", params=["sf0.001", "sf0.01"])
def any_book(request, open_book):
    return open_book(request.param)


@pytest.fixture(scope="session")
def small_book(open_book):
    return open_book("sf0.001")


@pytest.fixture(scope="session")
def medium_book(open_book):
    return open_book("sf0.01")


@pytest.fixture(scope="session")
def large_book(open_book):
    return open_book("sf0.1")


@pytest.fixture(scope="session")
def messy_book(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("messy")
    write_messy_book(folder)
    return SampleBook(spark, folder, tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="session")
def empty_book(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_inputs(folder)
    return SampleBook(spark, folder, tmp_path_factory.mktemp("output"))


@pytest.fixture
def session_setting(spark):
    """Yield a function that overrides a Spark setting for the duration of one test."""
    with ExitStack() as stack:

        def set_conf(name, value):
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)

        yield set_conf
