import os
import threading

import pytest
from pyspark.sql import SparkSession

from spokelake.bikeshare import open_lake
from tests.awkward import make_edge_case_tables
from tests.support import NO_BROADCAST_CONF, settings, write_tables

EXECUTOR_LOSS_INTERVAL_SECONDS = 1.5


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Deliberately use a time zone with DST: results must not depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.stage.maxConsecutiveAttempts", "50")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small tables with edge cases and hot keys, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def lake(spark, tmp_path):
    return open_lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def salted(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def losses(spark):
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()
    spark_env = java_context.sc().env()

    def simulate_executor_loss():
        while not stop_event.wait(EXECUTOR_LOSS_INTERVAL_SECONDS):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(java_context.getPersistentRDDs().keys()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    yield
    stop_event.set()
    thread.join()
