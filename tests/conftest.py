import os
import uuid
from pathlib import Path

import pytest

from bidtrail.session import build_session
from bidtrail.sources.store import Store
from tests import awkward


def pytest_addoption(parser):
    parser.addoption(
        "--awkward-seed", type=int, default=1, help="draws other made-up rows"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Tests run many short jobs, where the JVM's optimizing compiler costs more time than it saves.
    jvm_options = [
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
        f"-Dderby.stream.error.file={tmp_dir}/derby.log",
    ]
    session = build_session(
        "bidtrail tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(jvm_options),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST gap within the test data's range, which must not affect results.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark):
    return Store.scratch(spark)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(data_root, tmp_path_factory, pytestconfig):
    """Return a directory of sf0.001 tables plus synthetic rows with ties, nulls and duplicates."""
    output_dir = tmp_path_factory.mktemp("awkward")
    seed = pytestconfig.getoption("--awkward-seed")
    awkward.write_tables(output_dir, seed, mixed_with=data_root / "sf0.001")
    return str(output_dir)
