import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from showlens.queries.inputs import QueryInputs
from showlens.session import build_session
from showlens.sources.warehouse import Warehouse
from tests.catalogs import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # A fractional-hour UTC offset exposes any accidental use of local time.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as restore:

        def apply_settings(settings: dict[str, str]) -> None:
            for key, value in settings.items():
                original_value = spark.conf.get(key, None)
                if original_value is None:
                    restore.callback(spark.conf.unset, key)
                else:
                    restore.callback(spark.conf.set, key, original_value)
                spark.conf.set(key, value)

        yield apply_settings


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-input code paths on small data: many partitions, hot keys, no broadcast joins."""
    monkeypatch.setattr("showlens.operators.skew.MIN_PIECE_ROWS", 40)
    monkeypatch.setattr("showlens.operators.pinned.MIN_ROWS_PER_PARTITION", 100)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def make_inputs(spark, tmp_path_factory):
    """Return a factory that writes rows to a temporary catalog and opens it as ``QueryInputs``."""
    return lambda **tables: QueryInputs(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
    )


@pytest.fixture(scope="session")
def small_catalog():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_catalog():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_catalog(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_catalog(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
