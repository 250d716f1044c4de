import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from faultsmith.session import RECOMMENDED_SETTINGS
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Test queries are too short-lived to benefit from the JVM's optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config(map=RECOMMENDED_SETTINGS)
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        # Stop AQE from coalescing small tables into one partition, so they behave like large ones.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        made_up.awkward_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def shuffled_dir(tmp_path_factory) -> str:
    """The ``awkward_dir`` tables with their rows reordered and split across multiple files."""
    return made_up.write_tables(
        made_up.awkward_tables(), tmp_path_factory.mktemp("shuffled"), files=5
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    static_tables = ("fault_catalog", "forest_nodes")
    tables = {
        name: table if name in static_tables else table[:0]
        for name, table in made_up.awkward_tables().items()
    }
    return made_up.write_tables(tables, tmp_path_factory.mktemp("empty"))
