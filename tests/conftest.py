"""Shared fixtures for the Spark session, stores and data directories."""

from __future__ import annotations

import os
import uuid

import pytest

from postflow.session import build_session
from postflow.sources.jdbc import JdbcStore
from postflow.sources.store import CatalogStore
from tests import made_up

pytest.register_assert_rewrite("tests.brute_force", "tests.expected")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        # This zone has a DST transition within the test data's date range, exposing time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def store(spark, tmp_path):
    return CatalogStore(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "tables"))


@pytest.fixture
def jdbc_store(spark):
    """Return a JDBC store backed by Spark's bundled Derby, embedded in the driver JVM."""
    return JdbcStore(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


@pytest.fixture(params=["store", "jdbc_store"])
def any_store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def usual_data(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("awkward"), made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return made_up.write_data_folder(tmp_path_factory.mktemp("empty"), {})
