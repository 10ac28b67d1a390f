import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hustings.session import build_session, session_settings
from hustings.sources.store import ElectionStore
from tests.builders import write_dataset
from tests.unruly_election import generate_dirty_tables


def folder_from_environment(env_var: str, description: str) -> str:
    """Return the directory set in ``env_var``. Fail the test if the variable is unset or empty."""
    if not os.environ.get(env_var):
        pytest.fail(
            f"Set {env_var} to the folder that holds {description}", pytrace=False
        )
    return os.environ[env_var]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.log.level": "OFF",
        }
    )
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(work_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the sample dataset, which has a few thousand rows per table."""
    return folder_from_environment("TEST_DATA_DIR", "sf0.01") + "/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of a dataset with tens of thousands of rows, enough to evaluate estimates and models."""
    return folder_from_environment("TEST_DATA_DIR", "sf0.1") + "/sf0.1"


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dirty dataset with ties, hot keys, duplicates, nulls and out-of-order records."""
    return write_dataset(
        tmp_path_factory.mktemp("unruly"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> ElectionStore:
    return ElectionStore(spark, str(tmp_path / "store"))


@pytest.fixture
def large_table_plans(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, so joins are shuffled and salted as they would be on a cluster."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
