from __future__ import annotations

import pytest

from fleetvitals.operators.skew import GROUP_LIMIT_SETTING
from fleetvitals.session import build_session
from tests.messy_fleet import generate_messy_fleet
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, for which the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a half-hour offset with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def cluster_like(configure):
    """Force large-scale code paths on small tables: skew handling, shuffle joins and no partition coalescing."""
    configure(GROUP_LIMIT_SETTING, 5)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def messy_tables():
    return generate_messy_fleet(seed=7)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy_tables):
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables)
