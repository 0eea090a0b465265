import os
from pathlib import Path

import pytest

from fieldbench.plans import health
from fieldbench.session import build_session
from fieldbench.sources.tables import SCHEMAS
from tests.damage import corrupt_rows
from tests.support import cluster_like, append_to_tables, read_table_rows


def get_sample_dir(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs that finish before the JVM's optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the directory containing the sample tables."""
    return str(get_sample_dir("sf0.01"))


@pytest.fixture(scope="session")
def damaged_data(spark, tmp_path_factory) -> str:
    """Write a shuffled copy of the smallest sample tables with edge-case values, nulls and heavily duplicated rows."""
    source_dir = get_sample_dir("sf0.001")
    tables = {
        name: corrupt_rows(name, read_table_rows(source_dir, name)) for name in SCHEMAS
    }
    return append_to_tables(tmp_path_factory.mktemp("damaged"), **tables)


@pytest.fixture(params=["sample_data", "damaged_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return append_to_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture
def like_a_cluster(spark):
    with cluster_like(spark):
        yield


@pytest.fixture
def fewer_trees(monkeypatch):
    """Use a tenth of the trees in the survey jobs' hyperparameter search. Other tests cover the full-size search."""
    monkeypatch.setitem(
        health.SEARCH_SPACE,
        "n_trees",
        [n // 10 for n in health.SEARCH_SPACE["n_trees"]],
    )
