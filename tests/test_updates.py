"""Tests for applying deliveries and rating updates to tables. Malformed lines are synthetic."""

from itertools import permutations

import pytest

from showlens.operators.facts import as_episodes, deduplicate_titles
from showlens.operators.lines import parse_lines
from showlens.plans import deliveries, rating_updates
from showlens.queries.index import all_queries, get_query_sql
from showlens.sources.keyed import KeyedTable
from tests.catalogs import make_delivery, make_reading, make_simple_series
from tests.comparison import assert_matches_sql, assert_rows_equal, rows_of


def test_parse_lines_returns_typed_values_or_first_error(make_inputs):
    outcomes = {
        "tt1\t8.5\t-7": ("loaded", 8.5, -7),
        "tt1\t8\t": ("loaded", 8.0, None),
        "tt1\t\\N\t007": ("loaded", None, 7),
        "": ("field_count", None, None),
        "\t8\t1\t": ("field_count", None, None),
        "\\N\tx\t1": ("missing_key", None, None),
        "tt1\t8.\t1": ("bad_number", None, None),
        "tt1\t8\t1.0": ("bad_number", None, None),
        "tt1\t8\t 1": ("bad_number", None, None),
        "tt1\t8\t1\u2028": ("bad_number", None, None),
        f"tt1\t8\t{10**18}": ("bad_number", None, None),
    }
    lines_df = make_inputs(
        dump_lines=make_delivery("title_ratings", *outcomes)
    ).dump_lines
    parsed_df = parse_lines(lines_df, "title_ratings")
    expected = [(line, *outcome) for line, outcome in outcomes.items()]
    assert_rows_equal(
        parsed_df.select("raw_line", "status", "averagerating", "numvotes"), expected
    )


def test_load_delivery_is_idempotent(make_inputs, warehouse):
    delivery_rows = make_delivery("title_ratings", "tt1\t8\t1", "tt1\t9\t2", "cut")
    lines_df = make_inputs(dump_lines=delivery_rows).dump_lines
    table = warehouse.log("ratings")
    quarantine = warehouse.log("rejected")
    for _ in range(2):
        deliveries.load_delivery(lines_df, "title_ratings", table, quarantine)
    assert_rows_equal(table.read().select("numvotes"), [(1,), (2,)])
    rejected_df = quarantine.read().select("file_name", "line_no", "raw_line", "reason")
    assert_rows_equal(rejected_df, [("part-0", 4, "cut", "field_count")])


def test_merge_episodes_upserts_latest_valid_line_and_is_idempotent(
    make_inputs, warehouse
):
    inputs = make_inputs(
        title_episode=[("e1", "s", 1, 1)] * 2
        + [("e2", "s", None, 2), ("e3", "s", 1, 3)],
        dump_lines=make_delivery(
            "title_episode",
            "e1\ts\t9\t9",
            "e1\tt\t\\N\t1",
            "e1\t\t5\t5",
            "e2\ts\t\t2",
            "e4\ts\t1\t4",
        ),
    )
    table = KeyedTable(warehouse, "episodes", ["tconst"])
    quarantine = warehouse.log("rejected")
    table.write(deliveries.with_null_line_id(deduplicate_titles(inputs.title_episode)))

    changes_df = deliveries.merge_episodes(inputs.dump_lines, table, quarantine)
    assert_rows_equal(
        changes_df.select("episode_id", "outcome"),
        [("e1", "updated"), ("e4", "inserted")],
    )
    assert deliveries.merge_episodes(inputs.dump_lines, table, quarantine).isEmpty()
    assert table.version == 1
    expected = [
        ("t", "e1", None, 1),
        ("s", "e2", None, 2),
        ("s", "e3", 1, 3),
        ("s", "e4", 1, 4),
    ]
    assert_rows_equal(as_episodes(table.read()), expected)
    assert_rows_equal(quarantine.read().select("reason"), [("missing_key",)])


def test_replace_credits_overwrites_per_title_and_is_idempotent(make_inputs, warehouse):
    inputs = make_inputs(
        title_crew=[("e1", "a", "b,c,b"), ("e2", "a", None)],
        dump_lines=make_delivery("title_crew", "e1\t\\N\td,c,d", "e2\tcut"),
    )
    table = KeyedTable(warehouse, "credits", ["tconst"])
    quarantine = warehouse.log("rejected")
    table.write(
        deliveries.with_null_line_id(
            deliveries.explode_title_credits(inputs.title_crew)
        )
    )

    changes_df = deliveries.replace_credits(inputs.dump_lines, table, quarantine)
    expected_changes = [("a", "removed"), ("b", "removed"), ("d", "added")]
    assert_rows_equal(changes_df.select("person_id", "outcome"), expected_changes)
    assert deliveries.replace_credits(inputs.dump_lines, table, quarantine).isEmpty()
    expected_credits = [
        ("e1", "writer", "c"),
        ("e1", "writer", "d"),
        ("e2", "director", "a"),
    ]
    assert_rows_equal(deliveries.get_stored_credits(table.read()), expected_credits)
    assert quarantine.read().count() == 1


def test_stale_delivery_does_not_overwrite_newer_data(spark, make_inputs, warehouse):
    inputs = make_inputs(**make_simple_series())
    quarantine = warehouse.log("rejected")
    episodes = KeyedTable(warehouse, "episodes", ["tconst"])
    credits = KeyedTable(warehouse, "credits", ["tconst"])
    episodes.write(deliveries.with_null_line_id(inputs.title_episode))
    credits.write(
        deliveries.with_null_line_id(
            deliveries.explode_title_credits(inputs.title_crew)
        )
    )

    for first_id, season, director in [(10, 7, "nm7"), (20, 8, "\\N"), (10, 7, "nm7")]:
        lines = make_delivery(
            "title_episode", f"tt101\ttt1\t{season}\t1", first_id=first_id
        )
        lines += make_delivery(
            "title_crew", f"tt101\t{director}\t", first_id=first_id + 5
        )
        deliveries.merge_episodes(
            make_inputs(dump_lines=lines).dump_lines, episodes, quarantine
        )
        deliveries.replace_credits(
            make_inputs(dump_lines=lines).dump_lines, credits, quarantine
        )

    assert episodes.version == credits.version == 2
    assert episodes.read().filter("tconst = 'tt101'").first().seasonnumber == 8
    assert (
        deliveries.get_stored_credits(credits.read())
        .filter("tconst = 'tt101'")
        .isEmpty()
    )
    for name in ("episodes", "credits"):
        written_df = spark.read.parquet(
            f"{warehouse.folder.path}/{name}/000002-*/*/*.parquet"
        )
        assert_rows_equal(written_df.select("tconst"), [("tt101",)])


def test_delivery_queries_can_share_a_warehouse(spark, awkward_catalog, tmp_path):
    merge_queries = ["merge_delivered_episodes", "replace_delivered_credits"]
    for query in map(
        all_queries().get,
        [*merge_queries, "stream_dump_ingest", "load_delivered_titles"],
    ):
        result_df = query(spark, awkward_catalog, str(tmp_path))
        assert_matches_sql(result_df, get_query_sql(query), awkward_catalog)


@pytest.mark.parametrize("order", list(permutations(range(3), 3))[::2])
def test_merge_keeps_latest_valid_update_regardless_of_batch_order(
    make_inputs, warehouse, order
):
    batches = [
        [
            make_reading(5, "a", 7.0, 10, minute=30),
            make_reading(6, "new", 5.0, 1, minute=0),
        ],
        [
            make_reading(9, "a", 2.0, 20, minute=10),
            make_reading(7, "new", None, None, minute=0),
        ],
        [
            make_reading(1, "a", 11.0, 30, minute=99),
            make_reading(2, "b", 5.0, 0, minute=99),
        ]
        * 2,
    ]
    dump_df = make_inputs(
        title_ratings=[("a", 8.0, 5), ("b", 87.0, 5), ("b", 87.0, 5)]
    ).title_ratings
    table = KeyedTable(warehouse, "ratings", ["tconst"])
    quarantine = warehouse.log("rejected")
    table.write(rating_updates.build_initial_ratings(dump_df))

    for batch_index in (*order, order[0]):
        batch_df = make_inputs(rating_updates=batches[batch_index]).rating_updates
        previous_version = table.version
        rating_updates.merge_readings(batch_df, table, quarantine)
    assert table.version == previous_version
    expected = [
        ("a", 7.0, 10, "updated"),
        ("b", 87.0, 5, "dump"),
        ("new", None, None, "inserted"),
    ]
    assert_rows_equal(
        table.read().select("tconst", "rating", "votes", "origin"), expected
    )
    rejected_df = quarantine.read().select("update_id", "reasons")
    assert_rows_equal(rejected_df, [(1, "rating_range"), (2, "positive_votes")])


def test_split_by_arrival_time_returns_each_update_once_in_order(make_inputs):
    updates = [make_reading(i, "a", 5.0, 1, minute=-i, delay=2 * i) for i in range(6)]
    batches = rating_updates.split_by_arrival_time(
        make_inputs(rating_updates=updates).rating_updates, 3
    )
    assert [[row[0] for row in rows_of(batch)] for batch in batches] == [
        [0, 1],
        [2, 3],
        [4, 5],
    ]


def test_refresh_writes_only_changed_series_and_ignores_stale_updates(
    make_inputs, warehouse
):
    series_1 = make_simple_series("tt1")
    series_2 = make_simple_series("tt2")
    inputs = make_inputs(**{name: series_1[name] + series_2[name] for name in series_1})
    table = rating_updates.RollingTable(warehouse, inputs.title_episode)
    table.load(inputs.title_ratings)

    stale_update = make_reading(2, "tt101", 9.9, 5, minute=0)
    for update in (
        make_reading(1, "tt101", 2.0, 5, minute=60),
        stale_update,
        make_reading(3, "tt102", 4.0, 5, 0),
    ):
        table.refresh(make_inputs(rating_updates=[update]).rating_updates)

    second_episodes_df = table.read().filter("watch_order = 2")
    expected = [("tt1", 3.0, True), ("tt2", 8.1, False)]
    assert_rows_equal(
        second_episodes_df.select("series_id", "rolling_avg", "refreshed"), expected
    )
    written_df = (
        warehouse.log("current_rolling")
        .read()
        .select("part_no", "series_id")
        .distinct()
    )
    assert_rows_equal(written_df, [(0, "tt1"), (0, "tt2"), (1, "tt1"), (2, "tt1")])
