import os

import pytest
from pyspark.sql import SparkSession

from keymood.session import prepare_for_json
from keymood.sources.tables import read_word_lists
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession with a non-UTC time zone, so that jobs that depend on the session time zone fail."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    prepare_for_json(session)
    return session


@pytest.fixture(scope="session")
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables():
    """Path to a dataset with enough comments to train a model."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables():
    """Path to a dataset with enough comments to train the neural network."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory):
    """Path to a copy of the small dataset with added edge-case rows and hot keys."""
    tables_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(small_tables, tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def lists(spark, odd_tables):
    return read_word_lists(spark, odd_tables)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
