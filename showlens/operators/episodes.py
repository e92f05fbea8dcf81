"""Episode-level listings, rating tiers and rankings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.functions.rules import LOW_VOTES_THRESHOLD
from showlens.operators.facts import SEASON_KEYS, SERIES_KEYS, as_episodes, as_ratings
from showlens.operators.groups import top_n_per_group
from showlens.operators.ordered import with_window_measures, row_number

# Minimum rating for each tier above "meh".
MIN_GREAT_RATING = 9
MIN_GOOD_RATING = 7


def lowest_vote_episodes(facts: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` episodes with the fewest votes in each series."""
    top = top_n_per_group(
        facts, SERIES_KEYS, [F.asc_nulls_last("votes"), "episode_id"], count
    )
    return top.select(
        *SERIES_KEYS, "place", "episode_id", "season", "episode", "rating", "votes"
    )


def first_episodes(
    title_episode: DataFrame, season: int = 1, count: int = 5
) -> DataFrame:
    """Return the first ``count`` episodes of ``season`` per series, including unrated ones."""
    season_episodes = as_episodes(title_episode).filter(F.col("season") == season)
    top = top_n_per_group(
        season_episodes, SERIES_KEYS, [F.asc_nulls_last("episode"), "episode_id"], count
    )
    return top.select(*SERIES_KEYS, "place", "episode_id", "episode")


def episodes_per_season(title_episode: DataFrame) -> DataFrame:
    """Count episode rows per season, including unrated ones."""
    return (
        as_episodes(title_episode)
        .groupBy(*SEASON_KEYS)
        .agg(F.count("*").alias("num_episodes"))
    )


def rating_tiers(title_ratings: DataFrame) -> DataFrame:
    """Label each rating row ``great``, ``good`` or ``meh``; a null rating is ``meh``."""
    rating = F.col("rating")
    tier = (
        F.when(rating >= MIN_GREAT_RATING, "great")
        .when(rating >= MIN_GOOD_RATING, "good")
        .otherwise("meh")
    )
    return as_ratings(title_ratings).select("episode_id", rating, tier.alias("tier"))


def catalog_ranking(
    rated_facts: DataFrame, min_votes: int = LOW_VOTES_THRESHOLD
) -> DataFrame:
    """Rank all episodes with at least ``min_votes`` votes by rating, then by votes.

    ``place`` is the episode's row number within its rating plus the count of higher-rated episodes,
    which avoids a single-partition sort. ``share_below`` is the fraction rated lower.
    """
    eligible = rated_facts.filter(F.col("votes") >= min_votes).drop("season", "episode")
    ranked_within_rating = with_window_measures(
        eligible, ["rating"], [F.desc("votes"), "episode_id"], nth=row_number()
    )

    # There are only 91 possible ratings, which bounds both the collected list and the broadcast.
    rating_counts = ranked_within_rating.groupBy("rating").agg(
        F.count("*").alias("ties")
    )
    histogram = rating_counts.agg(
        F.collect_list(F.struct("rating", "ties")).alias("bars")
    )
    higher_count = _count_episodes_by_rating(lambda other: other > F.col("rating"))
    lower_count = _count_episodes_by_rating(lambda other: other < F.col("rating"))
    rank_offsets = histogram.select("bars", F.inline("bars")).select(
        "rating",
        higher_count.alias("higher"),
        (lower_count / (lower_count + F.col("ties") + higher_count)).alias(
            "share_below"
        ),
    )
    return ranked_within_rating.join(F.broadcast(rank_offsets), "rating").select(
        (F.col("higher") + F.col("nth")).alias("place"),
        *eligible.columns,
        "share_below"
    )


def _count_episodes_by_rating(predicate: Callable[[Column], Column]) -> Column:
    """Sum episode counts over the histogram bins (``bars``) whose rating matches ``predicate``."""
    matching_bins = F.filter("bars", lambda x: predicate(x.rating))
    return F.aggregate(
        matching_bins, F.lit(0).cast("long"), lambda acc, x: acc + x.ties
    )
