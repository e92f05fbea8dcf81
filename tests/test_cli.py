"""Tests for the CLI commands that operate on a directory of Parquet tables."""

import pytest

from showlens.cli import main
from showlens.queries.index import all_queries
from showlens.sources.exports import read_export
from tests.catalogs import make_simple_series
from tests.comparison import assert_rows_equal


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    listed_queries = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(all_queries())


def test_query_exports_result(spark, make_inputs, tmp_path):
    data_dir = make_inputs(**make_simple_series()).folder.path
    assert (
        main(["query", "seasons_above", "--data", data_dir, "--output", str(tmp_path)])
        == 0
    )
    assert_rows_equal(read_export(spark, tmp_path, "seasons_above"), [("tt1", 2, 8.8)])


def test_query_writes_tables_to_given_store(make_inputs, warehouse):
    args = ["--data", make_inputs(**make_simple_series()).folder.path]
    args += ["--store", warehouse.folder.path]
    assert main(["query", "episode_facts", *args]) == 0
    assert warehouse.table("facts").read().count() == 6
    with pytest.raises(SystemExit, match="stores no tables"):
        main(["query", "season_averages", *args])


@pytest.mark.parametrize("mode", [[], ["--per-series"]])
def test_check_exits_with_1_on_invalid_data(make_inputs, awkward_catalog, mode):
    assert (
        main(
            ["check", *mode, "--data", make_inputs(**make_simple_series()).folder.path]
        )
        == 0
    )
    assert main(["check", *mode, "--data", awkward_catalog]) == 1


def test_check_exports_all_failures_without_truncation(spark, make_inputs, tmp_path):
    data_dir = make_inputs(
        series_requests=[(f"tt{number}", 2004) for number in range(25)]
    ).folder.path
    assert main(["check", "--data", data_dir, "--output", str(tmp_path)]) == 1
    assert read_export(spark, tmp_path, "validation_log").count() == 25


def test_series_argument_requires_year(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--dumps", "in", "--output", "out", "--series", "tt1"])
    assert "ID:YEAR" in capsys.readouterr().err
