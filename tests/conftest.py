from __future__ import annotations

import pytest

from shopweave.session import build_session
from shopweave.workspace import Workspace
from tests import awkward_tables
from tests.comparison import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shopweave-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def space(spark):
    return Workspace(spark, "test")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of small source tables with a high rate of edge-case values."""
    source_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_edge_case_tables(source_dir, seed=1)
    return str(source_dir)


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Parametrize end-to-end job tests over the sample and edge-case source directories."""
    return (
        data_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue("awkward")
    )
