"""Tests for the analyses, using small series with results that can be verified by hand."""

import pytest

from showlens.operators import audits, episodes, people, seasons, timeline
from showlens.operators.facts import build_rating_coverage
from showlens.operators.findings import build_findings
from tests.catalogs import make_person, make_simple_series
from tests.comparison import assert_rows_equal, rows_of


@pytest.fixture
def steady(make_inputs):
    return make_inputs(**make_simple_series())


@pytest.fixture
def facts_of(make_inputs):
    """Return a factory that builds one series' facts from (season, episode number, rating) rows."""

    def build_facts(*rows):
        episode_rows = [(f"e{i:02d}", *row) for i, row in enumerate(rows)]
        return make_inputs(
            title_episode=[
                (id_, "s", season, number) for id_, season, number, _ in episode_rows
            ],
            title_ratings=[
                (id_, rating, 1000 + len(id_)) for id_, _, _, rating in episode_rows
            ],
        ).facts()

    return build_facts


@pytest.mark.parametrize(
    ("analysis", "expected"),
    [
        (seasons.season_averages, [(1, 8.2, 3), (2, 8.8, 3)]),
        (seasons.votes_per_season, [(1, 5100.0, 3), (2, 5400.0, 3)]),
        (seasons.season_volatility, [(1, 0.2, 3, 1), (2, 0.2, 3, 2)]),
        (seasons.seasons_above, [(2, 8.8)]),
        (seasons.early_late_fixed, [("early", 8.5, 6)]),
        (seasons.early_late_midpoint, [("early", 8.3, 2), ("late", 8.6, 4)]),
        (
            seasons.early_late_comparison,
            [("fixed", 8.5, None, None), ("midpoint", 8.3, 8.6, 0.3)],
        ),
        (seasons.premiere_vs_finale, [("premiere", 8.3, 2), ("finale", 8.7, 2)]),
        (timeline.votes_rating_correlation, [(6, 1.0)]),
        (timeline.overall_trend, [(6, 1.0)]),
        (timeline.rating_trend_fit, [(6, 8.0, 9.2, 1.0, 1.0)]),
    ],
)
def test_steadily_improving_series(steady, analysis, expected):
    assert_rows_equal(analysis(steady.facts()).drop("series_id"), expected)


def test_facts_follow_watch_order(steady):
    ordered_rows = rows_of(timeline.with_watch_order(steady.facts()))
    assert ordered_rows[0] == ("tt1", "tt101", 1, 1, 8.0, 5000, 1)
    assert [row[-1] for row in ordered_rows] == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize(
    ("span", "means"),
    [(5, [8.0, 8.1, 8.2, 8.3, 8.4, 8.6]), (2, [8.0, 8.1, 8.3, 8.5, 8.7, 8.9])],
)
def test_rolling_average_uses_partial_windows_and_spans_seasons(steady, span, means):
    rolling_df = timeline.compute_rolling_average(steady.facts(), span)
    assert_rows_equal(
        rolling_df.select("watch_order", "rolling_avg"), enumerate(means, 1)
    )


def test_lowest_vote_episodes_are_ranked_by_ascending_votes(steady):
    lowest_votes_df = episodes.lowest_vote_episodes(steady.facts(), count=2)
    assert_rows_equal(lowest_votes_df.select("place", "votes"), [(1, 5000), (2, 5100)])


def test_outliers_keep_z_score_sign_and_break_ties_by_id(steady):
    outliers_df = seasons.season_rating_outliers(steady.facts(), count=3)
    expected = [(1, "tt101", -1.0), (2, "tt103", 1.0), (3, "tt104", -1.0)]
    assert_rows_equal(outliers_df.select("place", "episode_id", "z_score"), expected)


@pytest.mark.parametrize(
    ("min_episodes", "directors"),
    [(3, [("Ada", 4, 8.4, 1)]), (1, [("Ben", 2, 8.7, 1), ("Ada", 4, 8.4, 2)])],
)
def test_person_ranking_requires_minimum_episode_count(steady, min_episodes, directors):
    credits_df = steady.episode_credits()
    ratings_df = people.compute_person_ratings(
        credits_df, steady.facts(), steady.name_basics, min_episodes
    )
    assert_rows_equal(
        people.rank_person_ratings(ratings_df).drop("series_id", "role"),
        [*directors, ("Cy", 6, 8.5, 1)],
    )


@pytest.mark.parametrize(
    ("by_id", "counts"), [(False, [(6, 1)]), (True, [(2, 1), (4, 2)])]
)
def test_people_with_same_name_are_merged_unless_grouped_by_id(
    make_inputs, by_id, counts
):
    same_name_people = [make_person("nm1", "Ada"), make_person("nm2", "Ada")]
    inputs = make_inputs(**make_simple_series() | {"name_basics": same_name_people})
    credits_df = inputs.episode_credits("director")
    ratings_df = people.compute_person_ratings(
        credits_df, inputs.facts(), inputs.name_basics, 1, by_id
    )
    assert_rows_equal(
        people.rank_person_ratings(ratings_df).select("episode_count", "place"), counts
    )


def test_findings_have_twelve_sections_unaffected_by_other_series(make_inputs):
    def build_target_findings(tables):
        inputs = make_inputs(**tables)
        findings_df = build_findings(
            inputs.facts(), inputs.episode_credits(), inputs.name_basics
        )
        return findings_df.filter("series_id = 'tt1'")

    target = make_simple_series()
    other = make_simple_series("tt2") | {"name_basics": []}
    other["title_ratings"] = [(id_, 2.0, 7) for id_, _, _ in other["title_ratings"]]
    expected = rows_of(build_target_findings(target))
    assert len({section for _, section, *_ in expected}) == 12
    assert_rows_equal(
        build_target_findings({name: other[name] + target[name] for name in target}),
        expected,
    )


def test_single_episode_counts_as_late_and_premiere_with_null_stddev(facts_of):
    facts_df = facts_of((1, 1, 7.0))
    assert_rows_equal(seasons.early_late_midpoint(facts_df), [("s", "late", 7.0, 1)])
    assert_rows_equal(seasons.premiere_vs_finale(facts_df), [("s", "premiere", 7.0, 1)])
    assert_rows_equal(seasons.season_volatility(facts_df), [("s", 1, None, 1, 1)])
    assert_rows_equal(timeline.overall_trend(facts_df), [("s", 1, None)])


def test_constant_ratings_yield_null_correlation_without_error(facts_of):
    facts_df = facts_of(*[(1, number, 8.1) for number in range(49)]).repartition(7)
    assert rows_of(seasons.season_volatility(facts_df)) == [("s", 1, 0.0, 49, 1)]
    assert_rows_equal(
        seasons.season_zscores(facts_df).select("z_score").distinct(), [(None,)]
    )
    assert_rows_equal(timeline.votes_rating_correlation(facts_df), [("s", 49, None)])
    assert_rows_equal(timeline.overall_trend(facts_df), [("s", 49, None)])
    assert_rows_equal(timeline.rating_arcs(facts_df), [])
    assert_rows_equal(
        timeline.rating_turning_point(facts_df), [("s", "e05", 5, 44, 8.1, 8.1)]
    )


def test_unnumbered_episodes_sort_last_and_count_as_early(facts_of):
    facts_df = facts_of((None, None, 10.0), (1, 1, 6.0), (1, 2, 8.0))
    curve_df = timeline.rolling_curve(timeline.compute_rolling_average(facts_df))
    assert_rows_equal(
        curve_df.select("watch_order", "rolling_avg"), [(1, 6.0), (2, 7.0), (3, 8.0)]
    )
    assert_rows_equal(
        seasons.early_late_midpoint(facts_df),
        [("s", "early", 8.0, 2), ("s", "late", 8.0, 1)],
    )
    assert_rows_equal(
        seasons.premiere_vs_finale(facts_df).select("avg_rating"), [(6.0,), (8.0,)]
    )


def test_midpoint_uses_max_episode_number_not_episode_count(facts_of):
    facts_df = facts_of(*[(1, number, 5.0) for number in (1, 2, 3, 20)])
    assert_rows_equal(
        seasons.early_late_midpoint(facts_df),
        [("s", "early", 5.0, 3), ("s", "late", 5.0, 1)],
    )


def test_seasons_above_excludes_mean_equal_to_threshold(facts_of):
    ratings = (8.3, 8.8, 8.3, 8.3, 8.8)
    facts_df = facts_of(
        *[(1, number, rating) for number, rating in enumerate(ratings)], (2, 1, 8.6)
    )
    assert_rows_equal(seasons.seasons_above(facts_df), [("s", 2, 8.6)])


def test_rating_drop_yields_two_arcs_and_a_change_point(facts_of):
    facts_df = facts_of(
        *[(1, number, 9.0 if number < 8 else 5.0) for number in range(16)]
    )
    assert_rows_equal(
        timeline.rating_arcs(facts_df),
        [("s", 1, 10, "high", 8.2), ("s", 11, 16, "low", 5.0)],
    )
    assert_rows_equal(
        timeline.rating_turning_point(facts_df), [("s", "e08", 8, 8, 9.0, 5.0)]
    )


@pytest.mark.parametrize(
    ("how", "kept"),
    [("left", ["e1", "e2"]), ("right", ["e2", "x"]), ("full", ["e1", "e2", "x"])],
)
def test_coverage_keeps_unmatched_rows_by_join_type(make_inputs, how, kept):
    inputs = make_inputs(
        title_episode=[("e1", "s", 1, 1), ("e2", "s", 1, 2)],
        title_ratings=[("e2", None, None), ("x", 7.0, 1)],
    )
    labels = {"e1": "episode_only", "e2": "both", "x": "rating_only"}
    coverage_df = build_rating_coverage(inputs.title_episode, inputs.title_ratings, how)
    assert_rows_equal(
        coverage_df.select("episode_id", "coverage"),
        [(id_, labels[id_]) for id_ in kept],
    )


def test_exact_median_handles_odd_even_tied_and_null_groups(spark):
    groups = {
        "odd": [9, 1, 5],
        "even": [1, 1, 4, 90],
        "tied": [2, 2, 2, 7, None],
        "void": [None],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    values_df = spark.createDataFrame(rows, "name string, value long")
    medians_df = audits.exact_median(values_df, ["name"], "value")
    assert_rows_equal(medians_df, [("odd", 5.0), ("even", 2.5), ("tied", 2.0)])
