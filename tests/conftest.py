import os
import tempfile
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="masque-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("masque-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.extraJavaOptions", "-XX:-DontCompileHugeMethods")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="masque-case-")


@pytest.fixture
def broadcast_limit(spark):
    """Within ``with broadcast_limit("64m")``, a join that broadcasts more than that fails."""
    @contextmanager
    def limit(size):
        name = "spark.sql.maxBroadcastTableSize"
        before = spark.conf.get(name)
        spark.conf.set(name, size)
        try:
            yield
        finally:
            spark.conf.set(name, before)
    return limit
