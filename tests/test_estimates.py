"""Test sketches against exact counts, and models against exact solutions or held-out data."""

from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from showlens.models.episode_ratings import predict_episode_ratings
from showlens.models.renewal import predict_season_renewal
from showlens.models.shapes import FIFTH_COLUMNS, cluster_series_shapes
from showlens.queries import models, overview
from showlens.queries.inputs import QueryInputs
from showlens.queries.shared_sql import CREDITS_CTE, RATED_CTE, WATCH_ORDER_WINDOW
from tests.catalogs import make_simple_series
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    rows_of,
)


@pytest.fixture(params=["awkward_catalog", "medium_catalog"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_vote_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """SELECT titletype, list(numvotes) FROM (SELECT DISTINCT * FROM title_ratings)
             LEFT JOIN title_basics USING (tconst) WHERE numvotes IS NOT NULL GROUP BY ALL"""
    exact = {
        title_type: np.array(votes)
        for title_type, votes in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    estimates = rows_of(overview.approx_vote_quantiles(spark, data_dir))
    assert len(estimates) == 7 * len(exact)
    for title_type, percentile, count, estimate in estimates:
        votes = exact[title_type]
        assert count == len(votes) and estimate in votes
        assert (votes < estimate).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (votes <= estimate).sum() >= (percentile / 100 - 0.005) * count - 1


def test_approx_distinct_crew_is_within_five_percent(spark, data_dir):
    sql = f"""WITH {CREDITS_CTE}
        SELECT genre, decade, grouping(decade) = 1,
               count(DISTINCT tconst), count(DISTINCT person_id)
        FROM (SELECT *, startyear // 10 * 10 AS decade, unnest(split(genres, ',')) AS genre
              FROM title_basics JOIN distinct_credits ON tconst = episode_id)
        WHERE genre <> '' GROUP BY GROUPING SETS ((genre, decade), (genre))"""
    exact = {row[:3]: row[3:] for row in connect_duckdb(data_dir).sql(sql).fetchall()}
    rows = rows_of(overview.approx_distinct_crew(spark, data_dir))
    estimates = {row[:3]: row[3:] for row in rows}
    assert estimates.keys() == exact.keys()
    for group, (title_count, person_count) in exact.items():
        assert estimates[group] == (
            title_count,
            pytest.approx(person_count, rel=0.05, abs=2),
        )


def test_crew_effects_match_the_exact_ridge_solution(
    spark, awkward_catalog, as_if_large
):
    sql = f"""WITH {RATED_CTE}, {CREDITS_CTE}
        SELECT episode_id, lift, (role, person_id)
        FROM (SELECT *, rating - avg(rating) OVER (PARTITION BY series_id, season) AS lift
              FROM rated)
        JOIN distinct_credits USING (episode_id)
        QUALIFY count(*) OVER (PARTITION BY role, person_id) >= 3"""
    crews, counts = defaultdict(set), Counter()
    for episode, lift, term in connect_duckdb(awkward_catalog).sql(sql).fetchall():
        crews[episode, lift].add(term)
        counts[term] += 1
    terms = sorted(counts)
    design = np.array(
        [[term in crew for term in terms] for crew in crews.values()], float
    )
    lifts = np.array([lift for _, lift in crews])
    exact = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(terms)), design.T @ lifts
    )

    effects = rows_of(models.crew_rating_effects(spark, awkward_catalog))
    assert [row[:3] for row in effects] == [(*term, counts[term]) for term in terms]
    assert [row[3] for row in effects] == pytest.approx(exact, abs=0.005)


def test_predicted_ratings_beat_the_series_mean_on_held_out_episodes(
    spark, medium_catalog
):
    pdf = models.predict_episode_ratings(spark, medium_catalog).toPandas()
    train = pdf[pdf.subset == "train"]
    test = pdf[pdf.subset == "test"]
    baseline = test.series_id.map(train.groupby("series_id").rating.mean())

    def rmse(predicted):
        return np.sqrt(((predicted - test.rating) ** 2).mean())

    assert pdf.episode_id.is_unique and pdf.predicted_rating.between(1, 10).all()
    assert rmse(test.predicted_rating) <= 0.85 * rmse(
        baseline.fillna(train.rating.mean())
    )


def test_held_out_ratings_do_not_leak_into_predictions(spark, awkward_catalog):
    inputs = QueryInputs(spark, awkward_catalog)

    def predict(ratings):
        episodes = inputs.title_episode
        crew = inputs.title_crew
        return predict_episode_ratings(
            episodes, ratings, crew, inputs.title_basics
        ).drop("rating")

    expected = rows_of(predict(inputs.title_ratings))
    is_held_out = F.col("tconst").isin(
        [id_ for id_, _, subset, _ in expected if subset == "test"]
    )
    altered = F.when(is_held_out, 1.0).otherwise(F.col("averagerating"))
    assert len(expected) == inputs.title_episode.distinct().count()
    assert_rows_equal(
        predict(inputs.title_ratings.withColumn("averagerating", altered)), expected
    )


def test_renewal_model_meets_minimum_auc_on_held_out_seasons(spark, medium_catalog):
    pdf = models.predict_season_renewal(spark, medium_catalog).toPandas()
    test = pdf[pdf.subset == "test"]
    renewed, ended = (
        test.probability[test.renewed == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(renewed[:, None] - ended).mean() + 1) / 2
    assert pdf.probability.between(0, 1).all()
    assert auc >= 0.68


def test_later_seasons_do_not_leak_into_renewal_predictions(spark, awkward_catalog):
    inputs = QueryInputs(spark, awkward_catalog)
    is_later_season = (F.col("series_id") == "tt1") & (F.col("season") > 1)

    def predict(facts):
        return predict_season_renewal(facts, inputs.title_episode, inputs.title_basics)

    expected = rows_of(predict(inputs.rated_facts()).where(~is_later_season))
    assert_rows_equal(predict(inputs.rated_facts().where(~is_later_season)), expected)


def test_renewal_probability_defaults_to_half_without_training_data(spark, make_inputs):
    predictions = models.predict_season_renewal(
        spark, make_inputs(**make_simple_series()).folder.path
    )
    assert_rows_equal(
        predictions, [("tt1", 1, "test", True, 0.5), ("tt1", 2, "test", False, 0.5)]
    )


def test_shape_clusters_meet_minimum_explained_variance(spark, data_dir):
    fifths_sql = ", ".join(
        f"avg(rating) FILTER (fifth = {index}) - avg(rating) AS {name}"
        for index, name in enumerate(FIFTH_COLUMNS)
    )
    sql = f"""WITH {RATED_CTE} SELECT series_id, {fifths_sql}
        FROM (SELECT *, 5 * (row_number() OVER ({WATCH_ORDER_WINDOW}) - 1)
                        // count(*) OVER (PARTITION BY series_id) AS fifth FROM rated)
        GROUP BY series_id HAVING count(*) >= 10"""
    clustered = models.cluster_series_shapes(spark, data_dir)
    assert_matches_sql(clustered.drop("cluster_id"), sql, data_dir)

    pdf = clustered.toPandas()
    profiles = pdf[list(FIFTH_COLUMNS)]
    centroids = profiles.groupby(pdf.cluster_id).transform("mean")
    within_cluster_sse = ((profiles - centroids) ** 2).to_numpy().sum()
    assert pdf.cluster_id.between(0, 5).all()
    assert (
        within_cluster_sse
        <= 0.55 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_shape_clusters_do_not_depend_on_partitioning(spark, small_catalog, request):
    facts = QueryInputs(spark, small_catalog).rated_facts()
    expected = rows_of(cluster_series_shapes(facts))
    request.getfixturevalue("as_if_large")
    assert_rows_equal(cluster_series_shapes(facts.repartition(5)), expected)


def test_late_lift_p_value_matches_exact_permutation_test(spark, make_inputs):
    seasons = {1: [80, 75, 81, 80, 79], None: [60, 62, 61, 61]}
    episodes = [
        (s, i + 1, tenths)
        for s, ratings in seasons.items()
        for i, tenths in enumerate(ratings)
    ]
    inputs = make_inputs(
        title_episode=[
            ("e", "tt2", 1, 1),
            *((f"e{s}{ep}", "tt1", s, ep) for s, ep, _ in episodes),
        ],
        title_ratings=[
            ("e", 5.0, 1),
            *((f"e{s}{ep}", t / 10, 1) for s, ep, t in episodes),
        ],
    )
    (result,) = models.late_lift_significance(spark, inputs.folder.path).collect()
    assert result[:4] == ("tt1", 4, 5, pytest.approx(36.2 / 5 - 27.7 / 4))
    orderings = product(*map(permutations, seasons.values()))
    exact_p_value = np.mean(
        [sum(first[2:] + second[2:]) >= 362 for first, second in orderings]
    )
    assert result.p_value == pytest.approx(exact_p_value, abs=0.04)
