import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import write_edge_case_shop
from tillhouse.operators import frames
from tillhouse.session import build_session

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "3g",
    # Use only the C1 JIT compiler, which speeds up a run of thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Share the codegen cache across the many sessions and streams of a test run.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.log.level": "ERROR",
    # A large, fractional-hour UTC offset makes tests fail if a date or hour is computed in local time.
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    return build_session(
        "tillhouse-tests", "local[4]", TEST_SPARK_CONF | warehouse_conf
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[dict[str, str]], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Plan small inputs like large ones by disabling size-based broadcasts and partition coalescing."""
    monkeypatch.setattr(frames, "TASK_BYTES", -1)
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session", params=["odd", "sample"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case tables and the sample tables."""
    return request.getfixturevalue(f"{request.param}_dir")
