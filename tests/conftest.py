import os
from pathlib import Path

import pytest

from crowdtone.session import build_session
from tests import awkward
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with a half-hour offset and daylight saving time exposes any job that does not use UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, so task overhead, checksum files and compilation dominate the runtime.
        "spark.default.parallelism": "2",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write the edge-case corpus to a temporary directory and return its path."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)
