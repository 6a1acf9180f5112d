import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablescope-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tablescope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    # Tests run without a cluster, so the shared folder is a scratch folder.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
