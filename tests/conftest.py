import os
from pathlib import Path

import pytest

from ratewright import settings
from ratewright.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import session_settings, write_tables

# Forces the large-input code paths on small test data: broadcast joins are disabled, summaries are
# staged and keys with a few dozen rows count as hot keys.
LARGE_INPUT_CONF = {
    settings.SMALL_INPUT_BYTES.key: "0",
    settings.HOT_KEY_ROWS.key: "40",
    settings.HASH_SEGMENTS.key: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "ratewright tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The tests run thousands of tiny jobs, so compilation and startup overhead dominate.
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Use a time zone with DST to verify that local timestamps are never shifted.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> Path:
    return samples / "sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> Path:
    return samples / "sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def in_sections(spark):
    with session_settings(spark, {settings.HASH_SEGMENTS.key: "8"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def get_query_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_query_plan
