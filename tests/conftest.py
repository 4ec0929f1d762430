"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplens.session import build_session
from shoplens.sources.schemas import SHOP_SCHEMAS
from shoplens.sources.tables import ShopTables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        app_name="shoplens-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="shoplens-test-")


def make_tables(spark, customers=(), products=(), shop_orders=(), order_items=()) -> ShopTables:
    """Small shop tables from row tuples, typed with the declared schemas."""
    given = {"customers": customers, "products": products, "shop_orders": shop_orders, "order_items": order_items}
    return ShopTables(**{n: spark.createDataFrame(list(rows), SHOP_SCHEMAS[n]) for n, rows in given.items()})
