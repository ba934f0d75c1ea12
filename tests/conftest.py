import os

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from molclaim.runtime.session import (
    BLOCK_ROWS,
    BROADCAST_BYTES,
    TASK_ROWS,
    TILE_ROWS,
    build_session,
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with thresholds low enough that small inputs use the large-scale query plans."""
    session = spark.newSession()
    for limit, value in (
        (BROADCAST_BYTES, 0),
        (TASK_ROWS, 40),
        (TILE_ROWS, 7),
        (BLOCK_ROWS, 150),
    ):
        session.conf.set(limit.setting, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lose_first_attempts(monkeypatch):
    """Return a function that makes every subsequent write task fail once, after computing all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    def create_failing_writer(df):
        return DataFrameWriter(df.mapInArrow(fail_first_attempt, df.schema))

    return lambda: monkeypatch.setattr(
        DataFrame, "write", property(create_failing_writer)
    )


@pytest.fixture
def task_functions(monkeypatch):
    """Capture the functions passed to ``mapInArrow`` so a test can run them in-process."""
    captured_funcs = []
    original_map_in_arrow = DataFrame.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", spy_map_in_arrow)
    return captured_funcs


@pytest.fixture(scope="session")
def data_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR must name the folder of the sample tables"
    )
