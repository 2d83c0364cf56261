"""Shared fixtures, including the Spark session, sample data and a factory for small source tables."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_tables
from tests.plans import get_query_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session tuned for many tiny queries, where compilation takes longer than execution."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A time zone with daylight saving time exposes any step that shifts timezone-naive timestamps.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_source(tmp_path):
    """Return a factory that writes all input tables to a new directory. Unspecified tables are written empty."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"source-{next(counter)}", tables)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame written or collected during a test."""
    df_class = type(spark.range(0))
    captured_plans = []
    original_collect = df_class.collect
    original_write = df_class.write.fget

    def capture_plan(df):
        captured_plans.append(get_query_plan(df))
        return df

    monkeypatch.setattr(
        df_class, "collect", lambda df: original_collect(capture_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(capture_plan(df)))
    )
    return captured_plans
