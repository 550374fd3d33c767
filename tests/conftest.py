"""Shared fixtures: a Spark session, the sample tables, and small edge-case tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.runtime import build_session
from holdfast.sources.warehouse import Warehouse
from tests import odd_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_table_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    incremental_tables = (
        "invoice_lines",
        "invoice_exports",
        "outlet_exports",
        "customer_snapshots",
        "score_runs",
    )
    empty_tables = dict.fromkeys(incremental_tables, [])
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("empty"),
        odd_tables.generate_table_rows() | empty_tables,
    )


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    """Yield a future per ``query`` in the module's selected tests. Running them serially leaves most cores idle."""
    selected_queries = (
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(query, spark, data_dir)
        for query in dict.fromkeys(selected_queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small data spans multiple partitions, as large data would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
