"""Check that long-running jobs minimize shuffles and writes without changing their results."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from showlens.graph.communities import detect_crew_communities
from showlens.graph.distance import crew_distance
from showlens.graph.influence import crew_influence
from showlens.operators.credits import listed_credits
from showlens.operators.details import EpisodeDetails
from showlens.operators.people import compute_person_ratings
from showlens.operators.screening import split_by_bloom_filter
from showlens.operators.selection import filter_to_episodes
from showlens.operators.timeline import compute_rolling_average
from showlens.plans.build import WarehouseBuild
from showlens.plans.republish import StoredDumps
from showlens.plans.series_run import GateResults
from showlens.queries.inputs import QueryInputs
from showlens.queries.models import crew_rating_effects
from tests.catalogs import make_simple_series
from tests.comparison import assert_rows_equal, rows_of


@pytest.fixture
def writes(monkeypatch, configure):
    """Record the physical plan of each Parquet write by path, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_stored_dumps_are_shuffled_by_title_once_through_quality_gates(
    make_inputs, warehouse, writes
):
    inputs = make_inputs(**make_simple_series())
    dumps = StoredDumps(warehouse)
    dumps.load(inputs)
    assert "Exchange" not in "".join(writes.values())
    build = WarehouseBuild(dumps, warehouse)
    build.all_tables()
    GateResults(build, inputs.series_requests)
    episode_shuffle_pattern = r"hashpartitioning\((coalesce\()?(_other_)?episode_id"
    assert len(re.findall(episode_shuffle_pattern, "".join(writes.values()))) == 3


def test_combined_join_matches_separate_joins_on_duplicate_and_null_keys(make_inputs):
    episodes = [
        ("a", "s", 1, 1),
        ("a", "s", 1, 1),
        ("a", "t", 2, None),
        ("b", "s", 1, 2),
    ]
    inputs = make_inputs(
        title_episode=[*episodes, ("c", "s", 1, 3), (None, "s", 1, 4)],
        title_ratings=[
            ("a", 8.0, 1),
            ("a", None, 2),
            ("b", 7.0, 3),
            ("x", 1.0, 4),
            (None, 2.0, 5),
        ],
        title_crew=[
            ("a", "p,p", "q"),
            ("a", None, "q,"),
            ("c", "p", None),
            (None, "p", "q"),
        ],
        name_basics=[(id_, id_, None, None, None, None) for id_ in "pq"],
    )
    details = EpisodeDetails.of(
        inputs.title_episode, inputs.title_ratings, inputs.title_crew
    )
    ratings = filter_to_episodes(inputs.title_ratings, inputs.title_episode)
    assert_rows_equal(details.facts(), rows_of(inputs.facts()))
    assert_rows_equal(details.ratings().drop("series_id"), rows_of(ratings))
    assert_rows_equal(details.crew().drop("series_id"), rows_of(inputs.episode_crew()))
    for facts in (inputs.facts(), inputs.facts().filter("series_id = 't'")):
        actual, expected = (
            compute_person_ratings(credits, facts, inputs.name_basics, min_episodes=1)
            for credits in (details.rated_credits(), listed_credits(inputs.title_crew))
        )
        assert_rows_equal(actual, rows_of(expected))


def test_combined_join_is_skipped_for_heavily_duplicated_keys(make_inputs, as_if_large):
    inputs = make_inputs(title_ratings=[("a", 8.0, 1)] * 500)
    assert (
        EpisodeDetails.of(inputs.title_episode, inputs.title_ratings, inputs.title_crew)
        is None
    )


def test_undersized_bloom_filter_keeps_all_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr("showlens.operators.screening.FILTER_WORDS", 8)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    lookup_df = df.filter("key IS NULL OR key < 80")
    candidates, unmatched = map(rows_of, split_by_bloom_filter(df, lookup_df, ["key"]))
    assert set(rows_of(lookup_df)) <= set(candidates) and len(candidates) < 250
    assert len(candidates + unmatched) == len(set(candidates + unmatched)) == 1000


def test_crew_effects_need_few_checkpoints_and_are_independent_of_block_size(
    spark, awkward_catalog, writes, monkeypatch
):
    expected = rows_of(crew_rating_effects(spark, awkward_catalog))
    assert sum("/effects-" in path for path in writes) <= 3
    monkeypatch.setattr("showlens.models.crew_effects.MIN_EPISODES_PER_BLOCK", 30)
    actual = rows_of(crew_rating_effects(spark, awkward_catalog))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-6
    )


def test_community_iteration_reads_cached_edges_without_reshuffling(
    make_inputs, writes
):
    inputs = make_inputs(
        title_episode=[("e1", "s", 1, 1), ("e2", "t", 1, 1), ("e3", "t", 1, 2)],
        title_crew=[("e1", "a", "b,c"), ("e2", "d", "e,f"), ("e3", "c", "d")],
    )
    communities = detect_crew_communities(inputs.title_crew, inputs.title_episode)
    assert_rows_equal(
        communities.select("person_id", "community_id"), zip("abcdef", "aaaddd")
    )
    last_plan = [plan for path, plan in writes.items() if "/circles-" in path][-1]
    assert "InMemoryTableScan" in last_plan and "hashpartitioning(hub" not in last_plan


def test_influence_iteration_shuffles_contributions_once(make_inputs, writes):
    inputs = make_inputs(
        title_crew=[("e1", "a", "b"), ("e2", "b", "c"), ("e3", "c", "b")]
    )
    leaf_rank = (0.15 + 0.85 / 2) / 3
    center_rank = (0.15 + 0.85 * 2) / 3
    influence = crew_influence(inputs.title_crew, iterations=1)
    assert_rows_equal(
        influence, [("a", 1, leaf_rank), ("b", 2, center_rank), ("c", 1, leaf_rank)]
    )
    last_plan = [plan for path, plan in writes.items() if "/influence-" in path][-1]
    assert len(re.findall(r"hashpartitioning\((node|hub)", last_plan)) == 1


def test_distance_over_small_teams_uses_one_shuffle_per_hop(make_inputs, writes):
    crews = [(src, src, dst) for src, dst in pairwise("abcd")]
    hops = crew_distance(make_inputs(title_crew=crews).title_crew, source_id="a")
    assert_rows_equal(hops.select("person_id", "hops"), zip("abcd", range(4)))
    (four_hop_plan,) = (plan for path, plan in writes.items() if "/visited-" in path)
    assert four_hop_plan.count("hashpartitioning(next") == 4


def test_rolling_average_reuses_sort_order_of_stored_facts(
    spark, awkward_catalog, warehouse, writes, as_if_large, monkeypatch
):
    monkeypatch.setattr("showlens.sources.warehouse.MAX_ROWS_PER_FILE", 7)
    inputs = QueryInputs(spark, awkward_catalog)
    rolling = WarehouseBuild(inputs, warehouse).rolling()
    assert "".join(writes.values()).count("rangepartitioning") == 1
    assert_rows_equal(rolling, rows_of(compute_rolling_average(inputs.facts())))


def test_stored_series_is_not_published_when_no_longer_requested(
    make_inputs, warehouse
):
    inputs = make_inputs(**make_simple_series())
    build = WarehouseBuild(inputs, warehouse)
    build.all_tables()
    gate_results = GateResults(build, inputs.series_requests.limit(0))
    assert gate_results.only(build.facts(), "published").isEmpty()


def test_restart_between_role_tables_does_not_repeat_crew_join(
    make_inputs, warehouse, writes
):
    inputs = make_inputs(**make_simple_series())
    WarehouseBuild(inputs, warehouse).directors()
    writes.clear()
    assert_rows_equal(
        WarehouseBuild(inputs, warehouse).writers(),
        rows_of(inputs.episode_credits("writer")),
    )
    assert len(writes) == 1 and "Exchange" not in "".join(writes.values())
