import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.feeds import make_edge_case_feeds, write_feeds
from tillhouse.session import BROADCAST_LIMIT_SETTING, build_session
from tillhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")

# Each Hypothesis example runs Spark jobs, so use a few large examples.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries failed tasks, as a cluster does."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """A session that simulates large tables by disabling broadcast joins and partition coalescing.

    It uses a time zone with a large UTC offset and daylight saving time, since results must not depend on either.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("odd"), **make_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))
