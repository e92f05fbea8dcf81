"""End-to-end tests for the warehouse build and the main job, from gzipped dumps to exports."""

import gzip
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from showlens.cli import main
from showlens.operators.reports import HEADINGS
from showlens.plans.build import TABLES, WarehouseBuild
from showlens.plans.series_run import run_series
from showlens.sources.exports import read_export
from showlens.sources.schemas import SCHEMAS
from showlens.sources.warehouse import Warehouse
from tests.catalogs import make_simple_series, write_dumps
from tests.comparison import assert_rows_equal, rows_of

PUBLISHED_TABLES = ("facts", "rolling", "rolling_curve", "findings")


def make_mixed_quality_tables():
    """Build tt1 (valid), tt2 (invalid rating), tt3 (unknown writer) and tt4 (not requested)."""
    series = [make_simple_series(f"tt{number}") for number in range(1, 5)]
    series[0]["title_ratings"][5] = ("tt106", 9.0, 239)
    series[1]["title_ratings"][0] = ("tt201", 11.0, 3)
    series[2]["title_ratings"][0] = ("tt301", 8.0, 4)
    series[2]["title_crew"][0] = ("tt301", "nm1", "nm3,nm404")
    tables = {
        name: [row for show in series for row in show[name]] for name in series[0]
    }
    return tables | {"name_basics": series[0]["name_basics"]}


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("run")
    request_rows = [("tt1", 2004), ("tt2", 2004), ("tt3", 2004), ("tt404", 2004)]
    requests = spark.createDataFrame(request_rows, SCHEMAS["series_requests"])
    dumps = write_dumps(run_dir / "dumps", make_mixed_quality_tables())
    output = run_dir / "output"
    summary = rows_of(run_series(spark, dumps, requests, str(output)))
    return SimpleNamespace(
        dumps=dumps, requests=requests, output=output, summary=summary
    )


def test_summary_has_status_and_row_counts_per_requested_series(run):
    assert run.summary == [
        ("tt1", "published", 1, 6, 6, 6, 6, 6, 3, 6),
        ("tt2", "failed_facts", 1, 6, 6, 6, 6, 6, 3, 0),
        ("tt3", "failed_crew", 1, 6, 6, 6, 6, 7, 3, 0),
        ("tt404", "failed_facts", 0, 0, 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("name", PUBLISHED_TABLES)
def test_publishes_only_series_passing_both_quality_gates(spark, run, name):
    assert_rows_equal(
        read_export(spark, run.output, name).select("series_id").distinct(), [("tt1",)]
    )


def test_reports_all_failures(spark, run):
    expected = [
        ("tt2", "failed_facts", "rating_range: 1 row(s)"),
        ("tt3", "failed_crew", "credits_resolve: 1 person(s) without a name record"),
        ("tt404", "failed_facts", "cardinality: no series"),
    ]
    assert_rows_equal(read_export(spark, run.output, "failures"), expected)


def test_reports_low_votes_for_series_passing_fact_quality_gate(spark, run):
    warnings_df = read_export(spark, run.output, "low_vote_warnings")
    assert_rows_equal(
        warnings_df.select("episode_id", "votes"), [("tt106", 239), ("tt301", 4)]
    )


def test_rerun_is_idempotent_and_does_not_require_dumps(spark, run, tmp_path):
    outputs = {
        name: rows_of(read_export(spark, run.output, name)) for name in PUBLISHED_TABLES
    }
    mtimes = get_parquet_mtimes(run.output / "warehouse")

    assert_rows_equal(
        run_series(spark, str(tmp_path), run.requests, str(run.output)), run.summary
    )
    assert get_parquet_mtimes(run.output / "warehouse") == mtimes
    for name, rows in outputs.items():
        assert_rows_equal(read_export(spark, run.output, name), rows)


def test_interrupted_build_resumes_without_rewriting_completed_tables(
    spark, make_inputs, warehouse, tmp_path
):
    inputs = make_inputs(**make_mixed_quality_tables())
    partial_build = WarehouseBuild(inputs, warehouse)
    for build_table in (
        partial_build.series,
        partial_build.ratings,
        partial_build.directors,
    ):
        build_table()
    completed_mtimes = get_parquet_mtimes(tmp_path / "warehouse")
    # Simulate the partial output left by a killed write.
    partial_write_dir = tmp_path / "warehouse" / "writers" / "000000-killed"
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-0.parquet").write_bytes(b"PAR1 cut short")

    resumed_build = WarehouseBuild(inputs, warehouse)
    tables = resumed_build.all_tables()
    assert [resumed_build.outcomes[name] for name in TABLES] == ["kept"] * 4 + [
        "built"
    ] * 4
    assert (
        completed_mtimes.items() <= get_parquet_mtimes(tmp_path / "warehouse").items()
    )
    for name, expected_df in (
        WarehouseBuild(inputs, Warehouse(spark)).all_tables().items()
    ):
        assert_rows_equal(tables[name], rows_of(expected_df))


def test_new_input_requires_rebuild_and_next_run_completes_it(make_inputs, warehouse):
    old = make_inputs(**make_simple_series("tt1"))
    new = make_inputs(**make_simple_series("tt2"))

    def get_fact_series_ids(inputs):
        return rows_of(
            WarehouseBuild(inputs, warehouse).facts().select("series_id").distinct()
        )

    assert get_fact_series_ids(old) == get_fact_series_ids(new) == [("tt1",)]
    WarehouseBuild(new, warehouse, rebuild=True).episodes()
    assert get_fact_series_ids(new) == [("tt2",)]


def test_failed_strict_run_exits_with_1_and_publishes_nothing(run, tmp_path):
    args = ["run", "--dumps", run.dumps, "--output", str(tmp_path), "--strict"]
    assert main([*args, "--series", "tt1:2004", "tt2:2004"]) == 1
    assert (tmp_path / "failures.parquet").exists()
    assert not any((tmp_path / f"{name}.parquet").exists() for name in PUBLISHED_TABLES)


def test_processes_full_catalog_when_no_series_requested(spark, run, tmp_path):
    assert main(["run", "--dumps", run.dumps, "--output", str(tmp_path)]) == 0
    published_df = read_export(spark, tmp_path, "summary").filter(
        "status = 'published'"
    )
    assert_rows_equal(published_df.select("series_id"), [("tt1",), ("tt4",)])


def test_report_prints_all_sections_in_order(run, capsys):
    assert main(["report", "tt1", "--output", str(run.output)]) == 0
    parts = [
        part.strip().splitlines() for part in capsys.readouterr().out.split("## ")[1:]
    ]
    assert [heading for heading, *_ in parts] == list(HEADINGS.values())
    sections = {name: lines for name, (_, *lines) in zip(HEADINGS, parts)}
    assert sections["early_late_fixed"] == ["early: 8.50 (6 episodes)", "late: n/a"]
    assert [line.split()[2] for line in sections["season_averages"]] == ["8.20", "8.80"]
    assert (
        sections["lowest_vote_episodes"][0]
        == "tt106: 239 (season 2, episode 3, rated 9.0)"
    )
    outliers = [line.split()[1] for line in sections["season_rating_outliers"]]
    assert outliers == ["-1.00", "+1.00", "-1.00", "+1.00", "+0.00"]
    assert sections["director_ratings"] == ["Ada: 8.40 (4 episodes)"]


def test_facts_are_stored_in_watch_order(run):
    files = sorted(run.output.glob("warehouse/facts/*/*.parquet"))
    episode_ids = [
        id_ for file in files for id_ in pq.read_table(file)["episode_id"].to_pylist()
    ]
    assert len(episode_ids) == 18 and episode_ids == sorted(episode_ids)


# Simulate corruption in columns of the name dump that the job does not use.
@pytest.mark.parametrize(
    ("sound", "damaged", "complaint"),
    [
        ("birthyear", "born", "header does not conform"),
        ("Cy\t\\N\t\\N\twriter\t\\N", "Cy", "not 6 fields"),
        ("Cy\t\\N", "Cy\tabc", "birthyear is no number"),
    ],
)
def test_run_fails_on_malformed_dump(spark, tmp_path, sound, damaged, complaint):
    dumps = write_dumps(tmp_path, make_simple_series())
    names_path = tmp_path / "name.basics.tsv.gz"
    text = gzip.decompress(names_path.read_bytes()).decode().replace(sound, damaged)
    names_path.write_bytes(gzip.compress(text.encode()))
    with pytest.raises(Exception, match=complaint):
        run_series(spark, dumps, None, str(tmp_path / "output"))


def test_sql_command_queries_warehouse(run, capsys):
    statement = """SELECT concat(primaryname, ': ', max(rating)) FROM facts
                   JOIN directors USING (episode_id) JOIN people ON nconst = person_id
                   GROUP BY primaryname"""
    assert main(["sql", statement, "--output", str(run.output)]) == 0
    assert "Ada: 11.0" in capsys.readouterr().out
