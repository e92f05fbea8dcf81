"""Test crew graph algorithms on worst-case topologies against brute-force SQL or Python."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations
from math import comb
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from showlens.graph import distance, overlap
from showlens.graph.communities import detect_crew_communities
from showlens.graph.distance import crew_distance
from showlens.graph.influence import crew_influence
from showlens.graph.network import Network
from showlens.operators.pinned import PinnedTable
from showlens.queries import network
from showlens.queries.index import get_query_sql
from showlens.queries.inputs import QueryInputs
from showlens.queries.shared_sql import CREDITS_CTE, EPISODES_CTE
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    rows_of,
)


def make_catalog(crews):
    """Build a catalog with one rated episode per (series ID, writers) pair."""
    ids = [f"e{i}" for i in range(len(crews))]
    return {
        "title_episode": [(id_, series, 1, 1) for id_, (series, _) in zip(ids, crews)],
        "title_ratings": [(id_, (10 + i % 91) / 10, 1) for i, id_ in enumerate(ids)],
        "title_crew": [
            (id_, None, ",".join(map(str, crew))) for id_, (_, crew) in zip(ids, crews)
        ],
    }


def make_overlapping_crews(series_count, episode_count):
    rng = random.Random(3)
    offsets = [rng.randrange(series_count) for _ in range(episode_count)]
    return [(f"s{i}", rng.sample(range(i, i + 12), rng.randint(1, 9))) for i in offsets]


def modularity(edges, labels):
    internal = sum(labels[a] == labels[b] for a, b in edges)
    volumes = Counter(labels[a] for a, _ in edges)
    return internal / len(edges) - sum(
        (volume / len(edges)) ** 2 for volume in volumes.values()
    )


def load_links_and_main_series(data_dir):
    sql = f"""WITH {EPISODES_CTE}, {CREDITS_CTE} SELECT DISTINCT series_id, episode_id, person_id
              FROM episodes JOIN distinct_credits USING (episode_id)"""
    crews = defaultdict(list)
    episode_counts = defaultdict(Counter)
    for series, episode, person in connect_duckdb(data_dir).sql(sql).fetchall():
        crews[episode].append(person)
        episode_counts[person][series] += 1
    edges = {pair for crew in crews.values() for pair in permutations(crew, 2)}
    return edges, {
        person: max(sorted(counts), key=counts.get)
        for person, counts in episode_counts.items()
    }


def test_long_chain_is_one_connected_component(spark, make_inputs):
    inputs = make_inputs(
        **make_catalog([("s", [i, i + 1]) for i in range(500)] + [("s", ["x"])])
    )
    components = network.crew_components(spark, inputs.folder.path)
    assert_rows_equal(components.drop("person_id").distinct(), [("0", 501), ("x", 1)])


def test_large_crew_is_one_connected_component(spark, make_inputs):
    inputs = make_inputs(**make_catalog([("s", range(50_000))]))
    components = network.crew_components(spark, inputs.folder.path)
    assert_rows_equal(components.drop("person_id").distinct(), [("0", 50_000)])


def test_distance_from_source_is_shortest_path_or_null_if_unreachable(make_inputs):
    crews = ["ab", "bcd", "de", "ce", *pairwise("efghijklmn"), "yz"]
    inputs = make_inputs(**make_catalog([("s", crew) for crew in crews]))
    hops = crew_distance(inputs.title_crew, source_id="a").select("person_id", "hops")
    assert_rows_equal(
        hops, zip("abcdefghijklmnyz", [0, 1, 2, *range(2, 13), None, None])
    )


def test_long_chain_distances_are_exact_with_few_team_shuffles(
    make_inputs, monkeypatch
):
    monkeypatch.setattr(distance, "PinnedTable", Mock(wraps=PinnedTable))
    inputs = make_inputs(**make_catalog([("s", pair) for pair in pairwise(range(251))]))
    hops = crew_distance(inputs.title_crew, source_id="0").select("person_id", "hops")
    assert_rows_equal(hops, [(str(i), i) for i in range(251)])
    assert distance.PinnedTable.call_count <= 6
    assert hops._jdf.queryExecution().analyzed().collectLeaves().size() == 2


def test_partially_overlapping_crews_use_linear_space_and_give_exact_influence(
    make_inputs,
):
    crews = [("s", range(20_000)), ("s", range(10_000, 30_000))]
    title_crew = make_inputs(**make_catalog(crews)).title_crew
    graph = Network.of(title_crew)
    assert graph.spokes.count() == 2 * 30_000 and graph.relays.count() == 7

    single_rank = shared_rank = 1.0
    for _ in range(3):
        single_contrib = single_rank / 19_999
        shared_contrib = shared_rank / 29_999
        single_rank = 0.15 + 0.85 * (9_999 * single_contrib + 10_000 * shared_contrib)
        shared_rank = 0.15 + 0.85 * (20_000 * single_contrib + 9_999 * shared_contrib)
    influence = crew_influence(title_crew, iterations=3).groupBy("collaborators")
    actual = influence.agg(
        F.count("*"), F.min("influence") * 30_000, F.max("influence") * 30_000
    )
    assert_rows_equal(
        actual,
        [
            (19_999, 20_000, single_rank, single_rank),
            (29_999, 10_000, shared_rank, shared_rank),
        ],
    )


def test_crews_sampled_from_one_pool_yield_few_candidate_pairs(spark):
    rng = random.Random(0)
    crews = [
        (f"s{i}", str(id_))
        for i in range(4000)
        for id_ in [*rng.sample(range(40), 4), ~i]
    ]
    df = spark.createDataFrame(crews, "series_id string, person_id string")
    assert overlap.find_candidate_series_pairs(df, 0.5, 5).count() < 2 * len(crews)


def test_communities_do_not_depend_on_partitioning_or_row_order(
    spark, medium_catalog, configure
):
    inputs = QueryInputs(spark, medium_catalog)
    tables = inputs.title_crew, inputs.title_episode
    configure({"spark.sql.shuffle.partitions": "4"})
    expected = rows_of(detect_crew_communities(*tables))
    configure({"spark.sql.shuffle.partitions": "7"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reordered = (table.orderBy(F.hash("tconst")) for table in tables)
    assert rows_of(detect_crew_communities(*reordered)) == expected


def test_large_crews_are_not_expanded_into_pairs(make_inputs):
    crews = [range(3000), range(2990), [0, 1], [0, "guest"]]
    graph = Network.of(
        make_inputs(**make_catalog([("s", crew) for crew in crews])).title_crew
    )
    assert graph.spokes.count() < 3 * 3000
    degree_counts = graph.with_collaborators().groupBy("collaborators").count()
    assert_rows_equal(degree_counts, [(1, 1), (2999, 2999), (3000, 1)])


def test_influence_deduplicates_edges_shared_by_multiple_crews(
    spark, make_inputs, monkeypatch
):
    monkeypatch.setattr("showlens.graph.network.MAX_SMALL_TEAM", 8)
    data_dir = make_inputs(**make_catalog(make_overlapping_crews(30, 60))).folder.path
    influence = network.crew_influence(spark, data_dir)
    assert_matches_sql(influence, get_query_sql(network.crew_influence), data_dir)
    assert_rows_equal(influence.groupBy().sum("influence"), [(1.0,)])


@pytest.mark.parametrize("min_episodes", [1, 3, 5])
def test_handling_large_crews_separately_loses_no_writing_partners(
    make_inputs, min_episodes
):
    crews = make_overlapping_crews(6, 50)
    inputs = make_inputs(**make_catalog(crews + crews[:15] + crews[:5]))
    partners = overlap.writing_partners(
        inputs.rated_facts(), inputs.title_crew, min_episodes
    )
    sql = network.WRITING_PARTNERS_SQL.replace(">= 3", f">= {min_episodes}")
    assert not partners.isEmpty()
    assert_matches_sql(partners, sql, inputs.folder.path)


def test_large_crews_yield_partners_only_for_recurring_pairs(spark, make_inputs):
    crews = [("s", range(30_000)), ("s", range(29_000)), ("s", range(300))]
    partners = network.writing_partners(
        spark, make_inputs(**make_catalog(crews)).folder.path
    )
    assert_rows_equal(
        partners.groupBy("episode_count", "inseparable").count(),
        [(3, True, comb(300, 2))],
    )


@pytest.mark.parametrize("min_jaccard", [0.3, 0.5, 0.8])
def test_prefix_filtering_loses_no_similar_series(make_inputs, min_jaccard):
    crews = [
        (series, [*crew, "everywhere"])
        for series, crew in make_overlapping_crews(60, 150)
    ]
    inputs = make_inputs(**make_catalog(crews))
    similar = overlap.similar_series_by_crew(
        inputs.title_crew, inputs.title_episode, min_jaccard
    )
    sql = network.SIMILAR_SERIES_BY_CREW_SQL.replace(">= 0.5", f">= {min_jaccard}")
    assert not similar.isEmpty()
    assert_matches_sql(similar, sql, inputs.folder.path)


def test_community_modularity_is_at_least_main_series_baseline(
    spark, small_catalog, as_if_large
):
    edges, main_series = load_links_and_main_series(small_catalog)
    rows = rows_of(network.crew_communities(spark, small_catalog))
    labels = {person: label for person, _, label, _ in rows}

    assert {person: degree for person, degree, _, _ in rows} == Counter(
        a for a, _ in edges
    )
    assert {label: size for _, _, label, size in rows} == Counter(labels.values())
    assert all(labels[label] == label <= person for person, label in labels.items())
    assert modularity(edges, labels) >= modularity(edges, main_series)


def test_communities_are_determined_by_edges_not_series(spark, make_inputs):
    # g mostly works alone on the first series, but has all their collaborators on the second.
    crews = [
        ("s1", "abc"),
        ("s1", "xy"),
        ("s1", "g"),
        ("s1", "g"),
        ("s2", "defg"),
        ("s3", "cd"),
    ]
    communities = network.crew_communities(
        spark, make_inputs(**make_catalog(crews)).folder.path
    )
    assert_rows_equal(
        communities.select("person_id", "community_id"), zip("abcdefgxy", "aaaddddxx")
    )
