"""Shared pytest fixtures for the Spark session and test data directories."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter

from cratewise.session import build_session
from cratewise.sources.dataset import Dataset
from cratewise.sources.warehouse import Warehouse
from tests.awkward_tables import CONFIGURATION, make_edge_case_tables
from tests.support import (
    sample_folder,
    scanned_tables,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), CONFIGURATION)


@pytest.fixture
def namespace(spark, tmp_path):
    """Create a unique namespace in the test's temporary directory and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    Warehouse(spark, name, location=str(tmp_path / "it's a warehouse"))
    return name


@pytest.fixture
def data_folder(tmp_path_factory):
    """Return a factory that writes the given tables and the test configuration to a new data directory."""

    def make_data_dir(**tables):
        return write_tables(
            tmp_path_factory.mktemp("tables"), {**CONFIGURATION, **tables}
        )

    return make_data_dir


@pytest.fixture
def run(spark, data_folder):
    """Return a function that runs a job on the given tables and collects its rows as sorted tuples."""
    return lambda job, tables: collect_sorted_tuples(job(spark, data_folder(**tables)))


@pytest.fixture
def scans(spark, monkeypatch):
    """Return a list that records the tables scanned by each collect, count or write action."""
    table_names = []

    def patch_action(target_class, action, get_df):
        original_action = getattr(target_class, action)

        def wrapper(self, *args, **kwargs):
            table_names.extend(scanned_tables(get_df(self)))
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(target_class, action, wrapper)

    for action in ("collect", "count"):
        patch_action(type(spark.range(0)), action, lambda df: df)
    for action in ("parquet", "saveAsTable"):
        patch_action(DataFrameWriter, action, lambda writer: writer._df)
    return table_names
