"""Shared test fixtures for the Spark session and sample tables."""

import os

import pytest

from tests.support import LARGE_DATA_CONF, settings
from tests.variants import roughen, write_variant
from wardlens.session import build_session
from wardlens.sources.hospital import Hospital


def data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Disable the optimising JIT compiler, since test runs are too short to benefit from it.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Match cluster behaviour: tasks cannot import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def tiny_folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def rough_folder(tiny_folder, tmp_path_factory):
    return write_variant(tiny_folder, tmp_path_factory.mktemp("rough"), roughen)


@pytest.fixture(scope="session")
def empty_folder(tiny_folder, tmp_path_factory):
    return write_variant(
        tiny_folder, tmp_path_factory.mktemp("empty"), lambda name, rows: []
    )


@pytest.fixture(scope="session")
def sample_folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def hospital(spark, sample_folder):
    return Hospital(spark, sample_folder)


@pytest.fixture(scope="session")
def large_hospital(spark):
    return Hospital(spark, data_folder("sf0.1"))
