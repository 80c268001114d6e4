from __future__ import annotations

import os

import pytest

from holdfast.session import CHECKPOINT_SETTING, build_session
from holdfast.sources.store import Store
from tests.awkward_data import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "holdfast tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            CHECKPOINT_SETTING: str(tmp_dir / "checkpoints"),
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
            # Keep AQE from coalescing small inputs into a single partition.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset directory: 4,200 orders and a campaign of 4,000 actions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def filled_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def input_of(spark, tmp_path_factory):
    """Return a factory that writes rows to a new input directory: `input_of(shop_orders=[...])`."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("input"), **tables)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))
