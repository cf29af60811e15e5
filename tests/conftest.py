from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, settings

from loadprism import build_session
from tests.builders import make_run

pytest.register_assert_rewrite("tests.comparison")

settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # Force sorts to spill early, as they would on a large run.
            "spark.shuffle.spill.numElementsForceSpillThreshold": "25000",
            "spark.ui.showConsoleProgress": "false",
            # A UTC offset of +05:45 exposes any time bucketing that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_run(spark):
    """A small run in which script 3 never ran, script 4 always fails, and tx 90 references an unknown script."""
    return make_run(
        spark,
        scripts=[
            (1, "checkout", "Checkout"),
            (2, "search", "Search"),
            (3, "idle"),
            (4, "broken"),
        ],
        tx=[
            (10, 1, 1),
            (11, 1, 1),
            (12, 1, 0, "Timeout"),
            (20, 2, 1),
            (21, 2, 0, "Timeout"),
            (40, 4, 0, "HTTP 500"),
            (90, 9, 1),
        ],
        steps=[
            (10, 1, 1, "Login", 1000, 100),
            (10, 2, 2, "Cart", 250, 10),
            (10, 3, 6, "Pay", 4000, 400),
            (11, 1, 1, "Login", 2000, 200),
            (11, 2, 2, "Cart", None, 15),
            (12, 1, 1, "Login", 9000, 50),
            (20, 1, 1, "Login", 3000, 301),
            (20, 2, 2, "Find", None, None),
            (21, 1, 1, "Login", 8000, 50),
            (40, 1, 1, "Login", 7000, 50),
            (40, 2, 2, "Crash", 500, 5),
            (90, 1, 1, "Login", 6000, 600),
        ],
        requests=[
            (10, 1, "/app/api/auth", "u1", 100, 10),
            (10, 1, "/static/a.js", "u2", 20, 500),
            (10, 3, "/app/api/pay", "u3", 900, 90),
            (11, 1, "/app/api/auth", "u4", 300, 30),
            (11, 1, "/app/api/me", "u5", 400, 40),
            (11, 2, "/app/api/cart", "u6", 50, 5),
            (12, 1, "/app/api/auth", "u7", 5000, 1),
            (20, 2, "/app/api/find", "u8", None, None),
        ],
    )
