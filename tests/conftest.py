import os
from pathlib import Path

import pytest

from moodmix.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import append_input_file, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Deliberately use a non-UTC session time zone: results must not depend on it.
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("moodmix tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory containing two weeks of realistic input data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_dir():
    """Directory containing ten times as much data as ``sample_dir``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory containing a small dataset with many ties, nulls, duplicates and edge cases."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def delivered_dir(tmp_path_factory):
    """The ``awkward_dir`` rows split into three files per table with overlapping time ranges."""
    input_dir = tmp_path_factory.mktemp("delivered")
    for table, rows in generate_edge_case_tables().items():
        for offset in range(3):
            append_input_file(input_dir, table, rows[::-1][offset::3])
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which all ten input tables are empty."""
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output_dir(tmp_path):
    """Output path for a job's tables. The directory is not created."""
    return str(tmp_path / "output")
