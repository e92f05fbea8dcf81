"""Test each built-in query against its reference SQL."""

import pytest

from showlens.queries.index import all_queries, get_query_sql
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
DISTRIBUTED_WHEN_LARGE = [
    "rolling_curve",
    "neighbor_ratings",
    "running_votes",
    "overall_trend",
    "rating_arcs",
    "rating_turning_point",
    "catalog_ranking",
    "writer_ratings",
    "numbering_audit",
    "suspect_late_entries",
    "rating_history",
    "similar_series_by_crew",
    "series_episodes",
    "season_zscores",
    "rank_in_season",
    "episode_titles",
    "credit_facts",
    "dangling_ids",
    "refresh_changed_series",
    "crew_components",
    "crew_distance",
    "crew_influence",
    "findings",
    "early_late_midpoint",
    "premiere_vs_finale",
    "writing_partners",
    "quality_gate",
    "stream_season_averages",
    "stream_rating_swings",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("catalog", ["awkward_catalog", "empty_catalog"])
def test_query_matches_reference_sql(spark, request, catalog, name):
    data_dir = request.getfixturevalue(catalog)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_query_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WITH_SQL))
def test_query_without_sql_returns_no_rows_for_empty_catalog(
    spark, empty_catalog, name
):
    assert QUERIES[name](spark, empty_catalog).collect() == []


@pytest.mark.parametrize("name", DISTRIBUTED_WHEN_LARGE)
def test_query_matches_reference_sql_when_distributed(
    spark, small_catalog, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, small_catalog), get_query_sql(QUERIES[name]), small_catalog
    )
