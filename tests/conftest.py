"""Shared pytest fixtures."""

import pytest

from tests.awkward_data import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, READING_TYPES, make_df, get_sample_data_dir
from wattshed.session import changed_settings, get_spark
from wattshed.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_spark(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with changed_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_scale(request):
    """Run a test with the default config and again with a config that forces the large-table code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def types(spark):
    return make_df(spark, "reading_types", READING_TYPES)


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_tables):
    """Run a test on the smallest sample dataset and again on the edge-case dataset."""
    return (
        get_sample_data_dir("sf0.001") if request.param == "sample" else awkward_tables
    )
