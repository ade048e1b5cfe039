"""Shared pytest fixtures for the Spark session and test datasets."""

import os

import pytest

from linksieve.plans.inputs import DataFolder
from linksieve.scratch import SHARED_FOLDER_SETTING
from linksieve.session import build_session
from tests.brute_force.dataset import Dataset
from tests.odd_tables import combine_tables, generate_edge_case_tables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        help="the datasets to compare queries on: a folder in TEST_DATA_DIR, 'built', 'empty' or '<folder>+built'",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        extra_datasets = [
            name
            for marker in metafunc.definition.iter_markers("also_on")
            for name in marker.args
        ]
        datasets_option = metafunc.config.getoption("datasets")
        names = (
            datasets_option.split(",")
            if datasets_option
            else ["sf0.01+built", *extra_datasets]
        )
        metafunc.parametrize("dataset", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a half-hour UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def built(spark, tmp_path_factory):
    """Provide the edge-case tables generated by :mod:`tests.odd_tables`."""
    folder = tmp_path_factory.mktemp("built")
    write_tables(folder, generate_edge_case_tables())
    return DataFolder(spark, str(folder))


@pytest.fixture(scope="session")
def given(spark):
    """Provide the supplied tables at a scale factor large enough to measure model quality."""
    return DataFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def dataset(request, built, tmp_path_factory):
    """Provide each dataset used to compare query results with the reference implementation."""
    name, _, extra_dataset = request.param.partition("+")
    folder = (
        built.folder
        if name == "built"
        else os.path.join(os.environ["TEST_DATA_DIR"], name)
    )
    if name == "empty":
        write_tables(folder := tmp_path_factory.mktemp("empty"), {})
    if not os.path.isdir(folder):
        pytest.skip(f"TEST_DATA_DIR has no folder {name}")
    if extra_dataset:
        combine_tables(
            folder, built.folder, folder := tmp_path_factory.mktemp("combined")
        )
    return Dataset(folder)
