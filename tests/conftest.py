import os
from pathlib import Path
from uuid import uuid4

import pytest

from starlot.session import build_session
from starlot.sources.inputs import INPUT_SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            # Fail any test that triggers an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


class DataDirs(dict):
    """Map dataset names to input directories. Generated datasets are resolved lazily."""

    GENERATED = {"generated": "sf0.001", "larger": "sf0.01", "largest": "sf0.1"}

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder of generated tables", pytrace=False
            )
        return str(Path(os.environ["TEST_DATA_DIR"], self.GENERATED[name]))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> DataDirs:
    """Return directories for the generated (three scale factors), edge-case and empty datasets."""
    return DataDirs(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        empty=write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_SCHEMAS, [])
        ),
    )


@pytest.fixture
def prefix() -> str:
    """Return a unique namespace prefix."""
    return f"test_{uuid4().hex[:8]}_"
