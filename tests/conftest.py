import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bonusbook import build_session
from bonusbook.settings import HOT_KEY_ROWS, SMALL_TABLE_BYTES
from tests.support.tables import WORKED_EXAMPLE, generate_dirty_year, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Timestamps are timezone-naive, so an unusual session time zone must not affect results.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """A session that forces large-table plans: no broadcasts and a hot key threshold of 15 rows."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES.name, "0")
    session.conf.set(HOT_KEY_ROWS.name, "15")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def dirty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("dirty"), **generate_dirty_year())


@pytest.fixture(scope="session")
def house_account_dir(spark, tmp_path_factory) -> str:
    """A second year of dirty data, with no hot keys in the targets."""
    return write_tables(
        tmp_path_factory.mktemp("house"), **generate_dirty_year(seed=2, hot_targets=0)
    )


@pytest.fixture(scope="session")
def example_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
