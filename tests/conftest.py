import os
import uuid
from pathlib import Path

import pytest

from boardsift.catalog import QUERIES
from boardsift.session import build_session
from tests.awkward import write_tables_with_edge_cases
from tests.support import collect_sorted, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to catch unintended shifts in timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the input tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_tables(data_root, tmp_path_factory) -> str:
    """Return a directory containing the input tables with edge-case rows appended."""
    return write_tables_with_edge_cases(data_root, tmp_path_factory.mktemp("tables"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out put")


@pytest.fixture
def store(spark, tmp_path) -> str:
    """Return a ViewFs URI for `tmp_path` that resolves only through the session's Hadoop configuration."""
    mount_table = f"store{uuid.uuid4().hex}"
    spark.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./bucket", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/bucket"


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a catalog query on the given input tables and collects the sorted rows."""
    return lambda name, **tables: collect_sorted(
        QUERIES[name](spark, write_tables(tmp_path_factory.mktemp("tables"), **tables))
    )
