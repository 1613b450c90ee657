import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.helpers import data_dir, duck_views


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("weft-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Tests run on one machine with no cluster checkpoint folder, so they name their own.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="weft-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_views(sf001)


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="weft-out-", dir="/tmp")
