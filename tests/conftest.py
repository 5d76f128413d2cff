"""Shared fixtures for the Spark session and input datasets."""

import os
import uuid

import pytest

from tarnworks.session import build_session
from tarnworks.sources.namespace import Namespace
from tests.odd_tables import SMALL_DATASETS, write_edge_case_tables, write_tables

# Test jobs are too short to benefit from the optimising JIT compiler.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with DST exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    """Map dataset names (the sample scale factors, 'odd_rows' and 'no_rows') to directories."""
    edge_case_dir = tmp_path_factory.mktemp("odd_rows")
    empty_dir = tmp_path_factory.mktemp("no_rows")
    write_edge_case_tables(edge_case_dir)
    write_tables(empty_dir, {})
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    sample_dirs = {
        scale: os.path.join(root, scale) for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    return {**sample_dirs, "odd_rows": str(edge_case_dir), "no_rows": str(empty_dir)}


@pytest.fixture(params=SMALL_DATASETS)
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def odd_dir(data_dirs):
    return data_dirs["odd_rows"]


@pytest.fixture
def open_namespace(spark, tmp_path):
    """Open a directory under a new catalog name, simulating a fresh process without a metastore."""

    def create_namespace(folder="my tables", kind=Namespace):
        return kind(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / folder))

    return create_namespace


@pytest.fixture
def target(open_namespace):
    return open_namespace()


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so small shuffles use all partitions, like large ones."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
