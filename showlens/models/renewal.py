"""Predict season renewal probability with logistic regression."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showlens.operators.facts import SEASON_KEYS, SERIES_KEYS, as_episodes
from showlens.operators.seasons import compute_season_profile
from showlens.sources.scratch import materialize

# All seasons of a series whose ID ends in one of these suffixes go to the test set.
HOLD_OUT_ID_SUFFIXES = ("0", "1", "2")
# Imputed when the start year is missing.
TYPICAL_START_YEAR = 2000


def predict_season_renewal(
    rated_facts: DataFrame, title_episode: DataFrame, title_basics: DataFrame
) -> DataFrame:
    """Return each numbered season's ``subset``, ``renewed`` label and predicted ``probability``."""
    numbered_facts = rated_facts.filter(F.col("season").isNotNull())
    last_seasons = (
        as_episodes(title_episode)
        .groupBy(*SERIES_KEYS)
        .agg(F.max("season").alias("last"))
    )
    titles = title_basics.select(
        F.col("tconst").alias("series_id"), "titletype", "startyear"
    )
    is_holdout = F.right("series_id", F.lit(1)).isin(*HOLD_OUT_ID_SUFFIXES)
    features = _point_in_time_features()
    seasons = materialize(
        compute_season_profile(
            numbered_facts, "avg_rating", "avg_votes", "episode_count"
        )
        .join(last_seasons, "series_id")
        .join(titles, "series_id", "left")
        .select(
            *SEASON_KEYS,
            F.when(is_holdout, "test").otherwise("train").alias("subset"),
            (F.col("last") > F.col("season")).alias("renewed"),
            *(
                F.zeroifnull(value.cast("double")).alias(name)
                for name, value in features.items()
            ),
        ),
        "seasons",
    )
    predictions = _with_probability(seasons, list(features))
    return predictions.select(*SEASON_KEYS, "subset", "renewed", "probability")


def _point_in_time_features() -> dict[str, Column]:
    """Build features from the current and earlier seasons only."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("season")
    rating = F.col("avg_rating")
    season_rank = F.row_number().over(series_window)
    log_votes = F.log1p(F.greatest("avg_votes", F.lit(0)))
    log_episodes = F.log("episode_count")
    return {
        "rating": rating,
        "rating_change": rating - F.lag(rating).over(series_window),
        "reach": log_votes,
        "reach_change": log_votes - F.lag(log_votes).over(series_window),
        "length": log_episodes,
        "length_change": log_episodes - F.lag(log_episodes).over(series_window),
        "age": F.log(season_rank),
        "year": F.zeroifnull(F.col("startyear") - TYPICAL_START_YEAR) + season_rank,
        "is_specials": F.col("season") == 0,
        "is_miniseries": F.col("titletype") == "tvMiniSeries",
    }


def _with_probability(seasons: DataFrame, feature_columns: list[str]) -> DataFrame:
    label = F.col("renewed").cast("double")
    train = seasons.filter(F.col("subset") == "train").withColumn("label", label)
    base_rate = train.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return seasons.withColumn(
            "probability", F.lit(0.5 if base_rate is None else base_rate)
        )
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        LogisticRegression(regParam=0.01, probabilityCol="odds"),
    ]
    predictions = Pipeline(stages=stages).fit(train).transform(seasons)
    return predictions.withColumn("probability", F.round(vector_to_array("odds")[1], 6))
