import os

import pytest
from pyspark.sql import SparkSession

from forecourt.runtime.scratch import temporary_scratch
from forecourt.sources.snapshot import Sandbox


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Retry a failed task once, as a cluster would.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # These two settings let the many small jobs share the codegen cache.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # This zone has a DST gap from 02:00 to 03:00 on 2024-03-10, which must not affect results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(autouse=True)
def own_scratch():
    with temporary_scratch():
        yield


@pytest.fixture
def lake(spark):
    return Sandbox(spark)
