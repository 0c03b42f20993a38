import os
from pathlib import Path

import pytest

from rimeforge.plans.loading import build_release
from rimeforge.session import build_session
from rimeforge.settings import configured
from rimeforge.sources.datasets import publish_existing_tables
from tests import golden
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.support import LARGE_DATA_CONFIG


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.retainedStages": "100000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Force small tables through the code paths used for large tables."""
    with configured(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "target")


@pytest.fixture(scope="session")
def golden_release(spark, tmp_path_factory):
    """Build the golden release once. Tests that modify a release should use ``release``."""
    folder = tmp_path_factory.mktemp("golden")
    return build_release(
        spark, *golden.write_source_files(folder), str(folder / "release")
    )


@pytest.fixture
def release(spark, golden_release, tmp_path):
    table_names = ("syllables", "headwords")
    return publish_existing_tables(
        spark, golden_release.root, table_names, str(tmp_path / "release")
    )
