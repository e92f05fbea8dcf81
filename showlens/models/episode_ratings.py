"""Predict ratings for unrated episodes.

Genre, series, season and crew have too many categories to one-hot encode. Instead, each is target
encoded as its mean rating, shrunk towards the parent level's mean. A linear regression is fitted on
these encodings and the episode's position in its season.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showlens.functions.measures import mean_rating, has_variation
from showlens.functions.rules import MAX_RATING, MIN_RATING, is_valid_rating
from showlens.operators.credits import ROLES, with_distinct_credits
from showlens.operators.facts import (
    EPISODE_COLUMNS,
    SEASON_KEYS,
    SERIES_KEYS,
    build_rating_coverage,
    deduplicate_titles,
)
from showlens.operators.groups import salted_join, with_group_aggregates
from showlens.sources.scratch import materialize

# Rated episodes whose episode number is a multiple of this are held out as the test set.
HOLD_OUT_EVERY = 5

# Shrinkage per level, ordered from coarsest to finest. Each value is a pseudo-count: the weight, in
# episodes, given to the parent level's mean.
LEVEL_SHRINKAGE = {"genre_level": 200.0, "series_level": 0.5, "season_level": 2.0}
PERSON_SHRINKAGE = 5.0


def predict_episode_ratings(
    title_episode: DataFrame,
    title_ratings: DataFrame,
    title_crew: DataFrame,
    title_basics: DataFrame,
) -> DataFrame:
    """Return every episode with its ``subset`` (train, test or unrated) and ``predicted_rating``.

    To prevent leakage, both the model and its features use only ratings from the training set.
    """
    episodes = materialize(_split_and_label(title_episode, title_ratings), "episodes")
    global_mean, labels_vary = episodes.agg(
        mean_rating("label"), has_variation("label")
    ).first()
    if labels_vary:
        encoded = materialize(
            _with_levels(episodes, title_basics, global_mean), "levels"
        )
        predictions = _fit_and_predict(encoded, title_crew)
    else:
        predictions = episodes.withColumn(
            "prediction", F.lit(global_mean or (MIN_RATING + MAX_RATING) / 2)
        )
    clipped = F.least(F.greatest("prediction", F.lit(MIN_RATING)), F.lit(MAX_RATING))
    return predictions.select(
        "episode_id",
        "series_id",
        "subset",
        "rating",
        F.round(clipped, 4).alias("predicted_rating"),
    )


def _split_and_label(title_episode: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Assign each episode to a subset, and set ``label`` to its rating for training rows only."""
    ratings = deduplicate_titles(title_ratings.filter(is_valid_rating("averagerating")))
    subset = (
        F.when(F.isnull("rating"), "unrated")
        .when(F.col("episode") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    label = F.when(subset == "train", F.col("rating"))
    episodes = build_rating_coverage(deduplicate_titles(title_episode), ratings, "left")
    return episodes.select(
        *EPISODE_COLUMNS, "rating", subset.alias("subset"), label.alias("label")
    )


def _with_levels(
    episodes: DataFrame, title_basics: DataFrame, global_mean: float
) -> DataFrame:
    """Add a target encoding per ``LEVEL_SHRINKAGE`` level and the season's first and last episode.

    The statistics are aggregated to one row per season, so episodes are joined only once.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    seasons = (
        episodes.groupBy(*SEASON_KEYS)
        .agg(
            F.sum("label").alias("sum"),
            F.count("label").alias("count"),
            F.min("episode").alias("first_ep"),
            F.max("episode").alias("last_ep"),
        )
        .join(
            title_basics.select("tconst", "genres").toDF(*SERIES_KEYS, "genres"),
            "series_id",
            "left",
        )
        .withColumn("season_level", _sum_count_struct(F.col("sum"), F.col("count")))
        .withColumn(
            "series_level",
            _sum_count_struct(
                F.sum("sum").over(series_window), F.sum("count").over(series_window)
            ),
        )
    )
    seasons = with_group_aggregates(
        seasons, ["genres"], genre_level=_sum_count_struct(F.sum("sum"), F.sum("count"))
    )

    encoded = salted_join(episodes, seasons, SEASON_KEYS)
    prior = F.lit(global_mean)
    for level, shrinkage in LEVEL_SHRINKAGE.items():
        encoded = encoded.withColumn(
            level, _leave_one_out_mean(level, "label", prior, shrinkage)
        )
        prior = F.col(level)
    return encoded.select(*episodes.columns, *LEVEL_SHRINKAGE, "first_ep", "last_ep")


def _fit_and_predict(episodes: DataFrame, title_crew: DataFrame) -> DataFrame:
    crew_features = _crew_levels(episodes, title_crew)
    position_features = _season_position_features()
    feature_cols = [
        *LEVEL_SHRINKAGE,
        *position_features,
        *crew_features.drop("episode_id").columns,
    ]
    features = (
        episodes.withColumns(position_features)
        .join(crew_features, "episode_id", "left")
        .fillna(0, feature_cols)
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    assembled = assembler.transform(materialize(features, "features"))
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        assembled.dropna(subset="label")
    )
    return model.transform(assembled)


def _crew_levels(episodes: DataFrame, title_crew: DataFrame) -> DataFrame:
    """Sum and average the crew's target-encoded lifts over the season, per episode and role."""
    lifts = episodes.select(
        "episode_id", (F.col("label") - F.col("season_level")).alias("lift")
    )
    credits = with_group_aggregates(
        with_distinct_credits(lifts, title_crew),
        ["role", "person_id"],
        record=_sum_count_struct(F.sum("lift"), F.count("lift")),
    )
    person_lift = _leave_one_out_mean("record", "lift", F.lit(0), PERSON_SHRINKAGE)
    lift_by_role = {role: F.when(F.col("role") == role, person_lift) for role in ROLES}
    return credits.groupBy("episode_id").agg(
        *(F.sum(lift).alias(f"{role}_sum") for role, lift in lift_by_role.items()),
        *(F.avg(lift).alias(f"{role}_mean") for role, lift in lift_by_role.items()),
    )


def _season_position_features() -> dict[str, Column]:
    episode = F.col("episode")
    first_ep = F.col("first_ep").cast("double")
    last_ep = F.col("last_ep")
    progress = F.try_divide(episode - first_ep, last_ep - first_ep)
    return {
        "is_premiere": (progress == 0).cast("double"),
        "is_finale": (progress == 1).cast("double"),
        "past_middle": progress - 0.5,
    }


def _sum_count_struct(total: Column, count: Column) -> Column:
    return F.struct(total.alias("total"), count.alias("count"))


def _leave_one_out_mean(
    stats_col: str, value_col: str, prior: Column, shrinkage: float
) -> Column:
    """Return the leave-one-out mean of a group's training rows, shrunk towards the prior.

    Excluding a row's own value keeps training features consistent with those at prediction time.
    """
    total = F.zeroifnull(f"{stats_col}.total") - F.zeroifnull(value_col)
    count = F.col(f"{stats_col}.count") - F.isnotnull(value_col).cast("int")
    return (total + shrinkage * prior) / (count + shrinkage)
