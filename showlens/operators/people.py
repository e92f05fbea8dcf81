"""Director and writer statistics, per series and across the catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showlens.functions.lists import crew_members
from showlens.functions.measures import (
    snap_to_zero,
    mean_from_tenths,
    mean_rating,
    sort_key,
    to_tenths,
)
from showlens.operators.credits import (
    with_crew_lists,
    with_distinct_credits,
    with_names,
)
from showlens.operators.facts import SEASON_KEYS, SERIES_KEYS, distinct_episodes
from showlens.operators.groups import semi_join, top_n_per_group
from showlens.operators.ordered import with_window_measures, row_number
from showlens.operators.seasons import compute_season_profile, with_lift

# Minimum sample size, so that a single highly rated guest credit cannot top a ranking.
MIN_EPISODES = 3


def rating_sums(count_column: str = "*") -> dict[str, Column]:
    """Return partial aggregates for a person's ratings; a non-null ``count_column`` counts as a credit."""
    return {
        "credits": F.count(count_column),
        "rated": F.count("rating"),
        "tenths": F.sum(to_tenths()),
    }


def compute_person_ratings(
    credits: DataFrame,
    facts: DataFrame,
    people: DataFrame,
    min_episodes: int = MIN_EPISODES,
    by_id: bool = False,
) -> DataFrame:
    """Compute credit count and mean rating per series, role and name. Co-writers each get full credit.

    Namesakes are merged unless ``by_id`` is set. Credits are aggregated per person before the name
    lookup, so a prolific person has one row per series and role in that join. If ``credits`` already
    has the series and ``rating_sums`` columns, ``facts`` is only used to filter the series.
    """
    aggregates = rating_sums()
    if is_preaggregated := set(aggregates) <= set(credits.columns):
        aggregates = {name: F.sum(name) for name in aggregates}
    else:
        credits = credits.join(facts, "episode_id")
    agg_columns = (expr.alias(name) for name, expr in aggregates.items())
    per_person = credits.groupBy(*SERIES_KEYS, "role", "person_id").agg(*agg_columns)
    person_keys = ["person_id", "person_name"] if by_id else ["person_name"]
    ratings = (
        with_names(per_person, people)
        .groupBy(*SERIES_KEYS, "role", *person_keys)
        .agg(
            F.sum("credits").alias("episode_count"),
            mean_from_tenths(F.sum("tenths"), F.sum("rated")).alias("avg_rating"),
        )
        .filter(F.col("episode_count") >= min_episodes)
    )
    return (
        semi_join(ratings, "series_id", facts, "series_id")
        if is_preaggregated
        else ratings
    )


def rank_person_ratings(ratings: DataFrame) -> DataFrame:
    """Rank ``compute_person_ratings`` output within each series and role, highest rating first."""
    order_by = [
        sort_key("avg_rating").desc_nulls_last(),
        F.asc_nulls_last("person_name"),
    ]
    if "person_id" in ratings.columns:
        order_by.append(F.asc("person_id"))
    return with_window_measures(
        ratings, [*SERIES_KEYS, "role"], order_by, place=row_number()
    )


def find_principal_crew(
    title_episode: DataFrame, title_crew: DataFrame, people: DataFrame
) -> DataFrame:
    """Find each series' most credited director and writer, with episode share and runner-up count."""
    episodes = distinct_episodes(title_episode)
    keys = [*SERIES_KEYS, "role"]
    credit_counts = (
        with_distinct_credits(episodes, title_crew)
        .groupBy(*keys, "person_id")
        .agg(F.count("*").alias("episode_count"))
    )
    order_by = [F.desc("episode_count"), "person_id"]
    rank_window = Window.partitionBy(*keys).orderBy(*order_by)
    runner_up_count = F.lead("episode_count", default=0).over(rank_window)
    principal_crew = (
        top_n_per_group(credit_counts, keys, order_by, 2)
        .withColumn("runner_up_count", runner_up_count)
        .filter(F.col("place") == 1)
    )
    series_lengths = episodes.groupBy(*SERIES_KEYS).agg(F.count("*").alias("length"))
    return with_names(
        principal_crew.join(series_lengths, "series_id"), people, "left"
    ).select(
        *keys,
        "person_id",
        "person_name",
        "episode_count",
        (F.col("episode_count") / F.col("length")).alias("episode_share"),
        "runner_up_count",
    )


def compute_career_ratings(
    rated_facts: DataFrame,
    title_crew: DataFrame,
    people: DataFrame,
    min_episodes: int = MIN_EPISODES,
) -> DataFrame:
    """Compute rating statistics per person ID and role across all series.

    ``avg_lift`` is the mean difference between their episodes' ratings and the season averages.
    """
    aggregates = {
        "series_count": F.count_distinct("series_id"),
        "episode_count": F.count("*"),
        "avg_rating": mean_rating(),
        "avg_lift": snap_to_zero(F.avg("lift")),
    }
    career_stats = (
        with_distinct_credits(with_lift(rated_facts), title_crew)
        .groupBy("role", "person_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .filter(F.col("episode_count") >= min_episodes)
    )
    return with_names(career_stats, people).select(
        "role", "person_id", "person_name", *aggregates
    )


def compute_crew_turnover(rated_facts: DataFrame, title_crew: DataFrame) -> DataFrame:
    """Count retained, new and departed crew between successive numbered seasons, with the rating change."""
    facts_with_season = rated_facts.filter(F.col("season").isNotNull())
    season_crew = (
        with_crew_lists(facts_with_season, title_crew)
        .select(*SEASON_KEYS, F.explode(crew_members()).alias("person_id"))
        .distinct()
    )
    person_window = Window.partitionBy(*SERIES_KEYS, "person_id").orderBy("season")
    counts_by_last_season = (
        season_crew.withColumn("last_worked", F.lag("season").over(person_window))
        .groupBy(*SEASON_KEYS, "last_worked")
        .agg(F.count("*").alias("people"))
    )

    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("season")
    seasons = compute_season_profile(facts_with_season, "avg_rating").select(
        *SEASON_KEYS,
        F.lag("season").over(series_window).alias("prev_season"),
        snap_to_zero(
            F.col("avg_rating") - F.lag("avg_rating").over(series_window)
        ).alias("rating_change"),
    )
    retained_count = F.when(
        F.col("last_worked") == F.col("prev_season"), F.col("people")
    )
    crew_counts = (
        seasons.join(counts_by_last_season, list(SEASON_KEYS), "left")
        .groupBy(*seasons.columns)
        .agg(F.sum("people").alias("crew"), F.sum(retained_count).alias("stayed"))
        .fillna(0, ["crew", "stayed"])
    )
    return crew_counts.select(
        *SEASON_KEYS,
        "prev_season",
        "stayed",
        (F.col("crew") - F.col("stayed")).alias("arrived"),
        (F.lag("crew").over(series_window) - F.col("stayed")).alias("departed"),
        "rating_change",
    ).filter(F.col("prev_season").isNotNull())
