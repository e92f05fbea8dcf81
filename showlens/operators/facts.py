"""Build the fact table (episodes with their ratings and votes) and its variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.functions.rules import is_valid_rating
from showlens.operators.groups import null_safe_join, salted_join, union_by_name

SERIES_KEYS = ("series_id",)
SEASON_KEYS = ("series_id", "season")
EPISODE_COLUMNS = ("series_id", "episode_id", "season", "episode")
FACT_COLUMNS = (*EPISODE_COLUMNS, "rating", "votes")


def as_episodes(title_episode: DataFrame) -> DataFrame:
    """Rename the episode dump's columns to match the fact table."""
    dump_columns = ("parenttconst", "tconst", "seasonnumber", "episodenumber")
    return title_episode.select(*dump_columns).toDF(*EPISODE_COLUMNS)


def as_ratings(title_ratings: DataFrame) -> DataFrame:
    """Rename the rating dump's columns to match the fact table."""
    dump_columns = ("tconst", "averagerating", "numvotes")
    return title_ratings.select(*dump_columns).toDF("episode_id", "rating", "votes")


def deduplicate_titles(dump: DataFrame) -> DataFrame:
    """Deduplicate a dump by ``tconst``. Rows that share this key are exact duplicates.

    Grouping on that key alone lets a downstream join on it reuse the shuffle.
    """
    return dump.dropDuplicates(["tconst"])


def distinct_episodes(title_episode: DataFrame) -> DataFrame:
    return as_episodes(deduplicate_titles(title_episode))


def add_series_id(df: DataFrame, title_episode: DataFrame) -> DataFrame:
    """Add ``series_id`` by ``episode_id`` without join fan-out, dropping non-episode rows."""
    episodes = distinct_episodes(title_episode).select("episode_id", "series_id")
    return null_safe_join(df, episodes, ["episode_id"])


def episode_facts(title_episode: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Inner join episodes to ratings, keeping duplicates and invalid values for quality checks."""
    joined = as_episodes(title_episode).join(as_ratings(title_ratings), "episode_id")
    return joined.select(*FACT_COLUMNS)


def watch_order() -> list[Column]:
    """Return the sort keys: season, then episode number (nulls last), then ID as a tiebreaker."""
    return [
        F.asc_nulls_last("season"),
        F.asc_nulls_last("episode"),
        F.asc("episode_id"),
    ]


def laid_out(facts: DataFrame) -> DataFrame:
    """Range-partition and sort by series and watch order to enable data skipping by series.

    A long series or a heavily duplicated row spans several consecutive partitions.
    """
    sort_keys = [*SERIES_KEYS, *watch_order()]
    tagged = facts.withColumn("_source", F.spark_partition_id())
    return (
        tagged.repartitionByRange(*sort_keys, "_source")
        .sortWithinPartitions(*sort_keys)
        .drop("_source")
    )


def build_distinct_facts(
    title_episode: DataFrame, title_ratings: DataFrame
) -> DataFrame:
    """Build the fact table with one row per episode."""
    return episode_facts(
        deduplicate_titles(title_episode), deduplicate_titles(title_ratings)
    )


def rated_facts(title_episode: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Build the deduplicated fact table, keeping only ratings in the valid range."""
    return build_distinct_facts(
        title_episode, title_ratings.filter(is_valid_rating("averagerating"))
    )


def build_rating_coverage(
    title_episode: DataFrame, title_ratings: DataFrame, how: str = "full"
) -> DataFrame:
    """Return the facts plus unrated episodes (``left``), other rated titles (``right``) or both.

    ``coverage`` is ``both``, ``episode_only`` or ``rating_only``.
    """
    episodes = as_episodes(title_episode).withColumn("is_episode", F.lit(True))
    ratings = as_ratings(title_ratings).withColumn("is_rated", F.lit(True))
    coverage = (
        F.when(F.isnull("is_rated"), "episode_only")
        .when(F.isnull("is_episode"), "rating_only")
        .otherwise("both")
    )
    if how == "full":
        # Adaptive execution can split a hot key in left and anti joins, but not in a full join.
        episode_ids = episodes.select("episode_id").distinct()
        unmatched_ratings = null_safe_join(
            ratings, episode_ids, ["episode_id"], "left_anti"
        )
        joined = union_by_name(
            [episodes.join(ratings, "episode_id", "left"), unmatched_ratings]
        )
    else:
        joined = episodes.join(ratings, "episode_id", how)
    return joined.select(*FACT_COLUMNS, coverage.alias("coverage"))


def build_episode_guide(title_episode: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Add the episode title and series title to each episode row, where available."""
    titles = title_basics.select("tconst", "primarytitle")
    series_titles = titles.toDF("series_id", "series_title")
    guide = salted_join(
        as_episodes(title_episode), series_titles, SERIES_KEYS, "left"
    ).join(titles.toDF("episode_id", "episode_title"), "episode_id", "left")
    return guide.select(*EPISODE_COLUMNS, "episode_title", "series_title")
