"""Model-based queries. These have no SQL equivalent, so tests check accuracy thresholds instead."""

from pyspark.sql import DataFrame, SparkSession

from showlens.models import crew_effects, episode_ratings, late_lift, renewal, shapes
from showlens.queries.inputs import QueryInputs


def crew_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each director's and writer's rating effect, controlling for season and other crew."""
    inputs = QueryInputs(spark, data_dir)
    return crew_effects.fit_crew_rating_effects(inputs.rated_facts(), inputs.title_crew)


def predict_episode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every episode, including held-out and unrated ones."""
    inputs = QueryInputs(spark, data_dir)
    return episode_ratings.predict_episode_ratings(
        inputs.title_episode,
        inputs.title_ratings,
        inputs.title_crew,
        inputs.title_basics,
    )


def predict_season_renewal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each season's renewal probability from ratings and engagement."""
    inputs = QueryInputs(spark, data_dir)
    return renewal.predict_season_renewal(
        inputs.rated_facts(), inputs.title_episode, inputs.title_basics
    )


def cluster_series_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by the shape of their rating curve."""
    return shapes.cluster_series_shapes(QueryInputs(spark, data_dir).rated_facts())


def late_lift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' late-season lift and its significance under a permutation test."""
    return late_lift.late_lift_significance(QueryInputs(spark, data_dir).rated_facts())
