"""Test the physical plan properties that determine whether a query scales."""

import re
from inspect import signature

import pytest

from showlens.queries import episodes, models, network, quality, seasons
from showlens.queries.index import all_queries
from tests.catalogs import make_simple_series

ITERATIVE_MODULES = (models.__name__, network.__name__)
SINGLE_PLAN_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if "store" not in signature(query).parameters
    and query.__module__ not in ITERATIVE_MODULES
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_global_window(
    spark, small_catalog, plan_of, name
):
    plan = plan_of(SINGLE_PLAN_QUERIES[name](spark, small_catalog))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_scans_prune_unused_columns(spark, small_catalog, plan_of):
    plan = plan_of(seasons.season_averages(spark, small_catalog))
    assert "numvotes" not in plan and "episodenumber" not in plan


def test_filters_are_pushed_down_to_the_scan(spark, small_catalog, plan_of):
    assert "LessThan(numvotes,1000)" in plan_of(
        quality.low_vote_warnings(spark, small_catalog)
    )
    assert "EqualTo(seasonnumber,1)" in plan_of(
        episodes.first_episodes(spark, small_catalog)
    )


@pytest.mark.parametrize(
    "query", [episodes.lowest_vote_episodes, seasons.season_rating_outliers]
)
def test_top_n_limit_is_applied_before_shuffle(
    spark, small_catalog, as_if_large, plan_of, query
):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(query(spark, small_catalog))
    )


def test_quality_gate_counts_only_episodes_of_requested_series(spark, make_inputs):
    first = make_simple_series("tt1")
    second = make_simple_series("tt2")
    tables = {name: first[name] + second[name] for name in first} | {
        "series_requests": [("tt1", 2004)]
    }
    files = quality.quality_gate(spark, make_inputs(**tables).folder.path).inputFiles()
    assert not any("title_episode" in file for file in files)
    assert (
        spark.read.parquet(*(file for file in files if "/episodes-" in file)).count()
        == 6
    )


def test_emptiness_checks_use_limit_and_avoid_inner_joins(
    spark, small_catalog, plan_of
):
    plan = plan_of(quality.check_cardinality(spark, small_catalog))
    assert plan.count("LocalLimit 1") >= 3 and "Inner" not in plan


def test_full_coverage_avoids_unsplittable_full_outer_join(
    spark, small_catalog, plan_of
):
    assert "FullOuter" not in plan_of(episodes.coverage_full_join(spark, small_catalog))
