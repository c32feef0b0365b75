import os
from pathlib import Path

import pytest

from eventweir.session import get_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "eventweir tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Far from UTC, with a DST transition in the test data. Results must not depend on it.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dirs() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_dirs, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    awkward.copy_tables_with_edge_cases(sample_dirs / "sf0.001", tables_dir)
    return str(tables_dir)
