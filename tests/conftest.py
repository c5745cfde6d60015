"""Shared fixtures for the Spark session and the test log stores."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from logstencil.folding import fold
from logstencil.matching import map_side
from logstencil.runtime.session import build_session
from tests.support.odd_rows import make_edge_case_tables
from tests.support.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Each query runs on several stores; these settings let it reuse its generated code.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a zone with a half-hour UTC offset to expose time zone dependencies.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> Store:
    """Return a store of realistic sample tables."""
    return Store(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Store:
    """Return a store of small tables with edge-case rows."""
    return Store.create(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Store:
    """Return a store of empty tables."""
    return Store.create(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def store(request) -> Store:
    """Parametrize a test over the sample, edge-case and empty stores."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_slices(monkeypatch) -> None:
    """Lower the minimum slice size so that small inputs exercise the large-input code path."""
    monkeypatch.setattr(fold, "MIN_SLICE_TOKENS", 20)


@pytest.fixture
def large_catalog(monkeypatch) -> None:
    """Lower the template limit so that catalogs are too large for map-side matching."""
    monkeypatch.setattr(map_side, "MAX_TEMPLATES", 1)


@pytest.fixture
def set_conf(spark) -> Iterator:
    """Yield a function that overrides Spark config values, and restore them on teardown."""
    original_values = {}

    def override_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
