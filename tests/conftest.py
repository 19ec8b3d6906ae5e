import os

import pytest
from pyspark.sql import SparkSession

from tests.builders import make_tiny_forest
from tests.hostile import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # The tests write thousands of small files, and Hadoop spawns a process for each file and its checksum.
        .config(
            "spark.driver.extraJavaOptions",
            "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC",
        )
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory containing one dataset per scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def hostile_dir(spark, data_dir, tmp_path_factory):
    return write_edge_case_tables(
        spark,
        str(tmp_path_factory.mktemp("tables") / "hostile data"),
        models_from=data_dir,
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def forest():
    return make_tiny_forest()
