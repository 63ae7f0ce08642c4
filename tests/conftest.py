from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillstream.runtime import configure, session_builder
from tillstream.streaming.run import Mode, StreamRun

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("tests")
        # Allow four attempts per task, as on a cluster.
        .master("local[*,4]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Let the suite's many short streaming queries share generated code.
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Results must not depend on the session time zone, so test with one that has a half-hour offset and DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("work")))
    session.sparkContext.setLogLevel("OFF")
    yield configure(session)
    session.stop()


@pytest.fixture
def run(tmp_path: Path) -> StreamRun:
    """Return a stream run that stops once caught up and closes batches without waiting for late data."""
    return StreamRun(f"{tmp_path}/checkpoint", Mode.CATCH_UP, lateness_seconds=0)


@pytest.fixture
def drain(run: StreamRun) -> StreamRun:
    """Return the ``run`` fixture in drain mode, which treats the input as complete."""
    return replace(run, mode=Mode.DRAIN)


@pytest.fixture
def source(tmp_path: Path) -> Path:
    return tmp_path / "source"


@pytest.fixture
def output(tmp_path: Path) -> str:
    return f"{tmp_path}/output"
