"""Test recurring publication, text reports and compaction."""

from functools import partial

import pytest

from showlens.operators.reports import build_report_entries, render_report_text
from showlens.plans.compaction import compact_facts, get_fact_log
from showlens.plans.republish import VersionedPublication
from showlens.queries.deliveries import republish_after_delivery
from showlens.queries.inputs import QueryInputs
from showlens.sources.exports import export_text, read_export
from showlens.sources.warehouse import StoredTable
from tests.catalogs import make_delivery, make_simple_series
from tests.comparison import assert_rows_equal, rows_of


def test_failed_series_keeps_previous_outputs_after_crash_and_replay(
    spark, make_inputs, warehouse, monkeypatch
):
    # The delivery updates tt1, invalidates tt2 and fixes tt3. Its truncated line is synthetic.
    catalogs = [make_simple_series(f"tt{i}") for i in (1, 2, 3)]
    catalogs[2]["title_crew"][0] = ("tt301", "nm1", "nm3,nm4")
    tables = {
        name: [row for catalog in catalogs for row in catalog[name]]
        for name in catalogs[0]
    }
    tables["name_basics"] = catalogs[0]["name_basics"]
    tables["series_requests"].append(("tt404", 2004))
    tables["dump_lines"] = [
        *make_delivery(
            "title_ratings",
            "tt101\t2.0\t5000",
            "tt102\t8.2\t5100",
            "tt201\t87\t1",
            "cut",
        ),
        *make_delivery("name_basics", "nm4\tDee\t\t\t\t", first_id=100),
    ]
    run = partial(
        republish_after_delivery,
        spark,
        make_inputs(**tables).folder.path,
        warehouse.folder.path,
    )

    def fail_on_status_update(table, df, version, original_write=StoredTable._write):
        if version > 0 and "status" in df.columns:
            raise OSError("stopped")
        return original_write(table, df, version)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(StoredTable, "_write", fail_on_status_update)
        run()
    publication = VersionedPublication(warehouse)
    min_ratings = publication.read("facts").groupBy("series_id").min("rating")
    assert_rows_equal(min_ratings, [("tt1", 8.0), ("tt2", 8.0)])

    expected = [
        ("tt1", "published", "published", "after", 6, 7.5, 25, 1),
        ("tt2", "published", "failed_facts", "before", 6, 8.5, 25, 0),
        ("tt3", "failed_crew", "published", "after", 6, 8.5, 25, 6),
        ("tt404", "failed_facts", "failed_facts", None, 0, None, 0, 0),
    ]
    assert_rows_equal(run(), expected)
    published_version = publication.edition
    assert_rows_equal(run(), expected)
    assert publication.edition == published_version
    assert (
        publication.read("rolling").count()
        == publication.read("rolling_curve").count()
        == 18
    )
    assert read_export(spark, warehouse.folder.path, "failures").count() == 2
    assert warehouse.log("rejected/title_ratings").read().count() == 1


def test_reports_round_half_to_even_and_are_written_in_order(
    spark, make_inputs, tmp_path
):
    seasons = [("10", 8.125 + 1e-12), ("9", 8.135), (None, -0.001)]
    rows = [("b", "season_averages", label, value, 2) for label, value in seasons]
    findings = spark.createDataFrame(
        [*rows, ("a", "overall_trend", "r", -0.08, None)],
        "series_id string, section string, label string, value double, episode_count long",
    )
    export_text(
        render_report_text(build_report_entries(findings, make_inputs().facts())),
        tmp_path,
        "reports",
    )
    text = "".join(
        part.read_text() for part in sorted(tmp_path.glob("reports.txt/part-*"))
    )
    assert [line for line in text.splitlines() if line] == [
        "# Series a",
        "## Correlation of rating with watch order",
        "r: -0.080",
        "# Series b",
        "## Mean rating by season",
        "Season 9: 8.14 (2 episodes)",
        "Season 10: 8.12 (2 episodes)",
        "Season ?: 0.00 (2 episodes)",
    ]


def test_compaction_sorts_all_facts_into_files_of_bounded_size(
    spark, awkward_catalog, warehouse, as_if_large, monkeypatch
):
    monkeypatch.setattr("showlens.sources.warehouse.MAX_ROWS_PER_FILE", 20)
    facts = QueryInputs(spark, awkward_catalog).facts()
    for bucket in range(3):
        get_fact_log(warehouse).append(
            facts.filter(f"pmod(hash(episode_id), 3) = {bucket}")
        )
    rows = rows_of(compact_facts(warehouse))

    assert_rows_equal(facts, [row[2:] for row in rows])
    positions = [(0, 20), *(row[:2] for row in rows)]
    for (file_no, row_no), next_pos in zip(positions, positions[1:]):
        assert (
            next_pos in ((file_no, row_no + 1), (file_no + 1, 1)) and next_pos[1] <= 20
        )
    sort_keys = [
        (series, season is None, season or 0, episode is None, episode or 0, episode_id)
        for _, _, series, episode_id, season, episode, *_ in rows
    ]
    assert sort_keys == sorted(sort_keys)
