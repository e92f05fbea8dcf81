"""Episode queries: guides, rankings and rating coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlens.operators import episodes
from showlens.operators.facts import (
    FACT_COLUMNS,
    build_episode_guide,
    build_rating_coverage,
)
from showlens.operators.selection import filter_to_episodes
from showlens.queries.inputs import QueryInputs
from showlens.queries.shared_sql import EPISODES_CTE, FACTS_CTE, RATED_CTE


def lowest_vote_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five episodes with the fewest votes in each series."""
    return episodes.lowest_vote_episodes(QueryInputs(spark, data_dir).facts())


LOWEST_VOTE_EPISODES_SQL = f"""WITH {FACTS_CTE}
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY votes, episode_id) AS place,
       * EXCLUDE (series_id)
FROM facts QUALIFY place <= 5"""


def first_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five episodes of each series' first season."""
    return episodes.first_episodes(QueryInputs(spark, data_dir).title_episode)


FIRST_EPISODES_SQL = f"""WITH {EPISODES_CTE}
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY episode, episode_id) AS place,
       episode_id, episode
FROM episodes WHERE season = 1 QUALIFY place <= 5"""


def episodes_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the episodes in each season, including unrated ones."""
    return episodes.episodes_per_season(QueryInputs(spark, data_dir).title_episode)


EPISODES_PER_SEASON_SQL = f"""WITH {EPISODES_CTE}
SELECT series_id, season, count(*) AS num_episodes FROM episodes GROUP BY ALL"""


def rating_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rated episode a tier: ``great``, ``good`` or ``meh``."""
    inputs = QueryInputs(spark, data_dir)
    return episodes.rating_tiers(
        filter_to_episodes(inputs.title_ratings, inputs.title_episode)
    )


RATING_TIERS_SQL = f"""WITH {FACTS_CTE}
SELECT episode_id, rating, if(rating >= 9, 'great', if(rating >= 7, 'good', 'meh')) AS tier
FROM ratings SEMI JOIN episodes USING (episode_id)"""


def catalog_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all episodes in the catalog that meet the minimum vote count by rating."""
    return episodes.catalog_ranking(QueryInputs(spark, data_dir).rated_facts())


CATALOG_RANKING_SQL = f"""WITH {RATED_CTE}
SELECT row_number() OVER (ORDER BY rating DESC, votes DESC, episode_id) AS place,
       series_id, episode_id, rating, votes,
       (rank() OVER (ORDER BY rating) - 1) / count(*) OVER () AS share_below
FROM rated WHERE votes >= 1000"""


def episode_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode with its episode title and series title."""
    inputs = QueryInputs(spark, data_dir)
    return build_episode_guide(inputs.title_episode, inputs.title_basics)


EPISODE_TITLES_SQL = f"""WITH {EPISODES_CTE}
SELECT episodes.*, own.primarytitle AS episode_title, parent.primarytitle AS series_title
FROM episodes
LEFT JOIN title_basics own ON own.tconst = episode_id
LEFT JOIN title_basics parent ON parent.tconst = series_id"""


def episodes_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join episodes to ratings, keeping unrated episodes."""
    has_rating_row = (F.col("coverage") == "both").alias("has_rating_row")
    return _load_rating_coverage(spark, data_dir, "left").select(
        *FACT_COLUMNS, has_rating_row
    )


EPISODES_LEFT_JOIN_SQL = f"""WITH {FACTS_CTE}
SELECT *, ratings.episode_id IS NOT NULL AS has_rating_row
FROM episodes LEFT JOIN ratings USING (episode_id)"""


def ratings_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all title ratings, adding series, season and episode number for episode titles."""
    return _key_by_title(_load_rating_coverage(spark, data_dir, "right")).drop(
        "coverage"
    )


RATINGS_RIGHT_JOIN_SQL = f"""WITH {FACTS_CTE}
SELECT episode_id AS title_id, series_id, season, episode, rating, votes
FROM episodes RIGHT JOIN ratings USING (episode_id)"""


def coverage_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the episode and rating dumps, keeping unmatched rows from both sides."""
    return _key_by_title(_load_rating_coverage(spark, data_dir, "full"))


COVERAGE_FULL_JOIN_SQL = f"""WITH {FACTS_CTE}
SELECT episode_id AS title_id,
       CASE WHEN ratings.episode_id IS NULL THEN 'episode_only'
            WHEN episodes.episode_id IS NULL THEN 'rating_only' ELSE 'both' END AS coverage,
       series_id, season, episode, rating, votes
FROM episodes FULL JOIN ratings USING (episode_id)"""


def _load_rating_coverage(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    inputs = QueryInputs(spark, data_dir)
    return build_rating_coverage(inputs.title_episode, inputs.title_ratings, how)


def _key_by_title(coverage: DataFrame) -> DataFrame:
    title_id = F.col("episode_id").alias("title_id")
    return coverage.select(title_id, "coverage", *FACT_COLUMNS).drop("episode_id")
