"""Summary statistics by series, genre and title type."""

from pyspark.sql import DataFrame, SparkSession

from showlens.operators import overview
from showlens.queries.inputs import QueryInputs
from showlens.queries.shared_sql import RATED_CTE


def series_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' rating, episode averages, best and worst seasons, and best episode."""
    inputs = QueryInputs(spark, data_dir)
    facts = inputs.rated_facts()
    return overview.build_series_scorecard(
        facts, inputs.title_basics, inputs.title_ratings
    )


SERIES_SCORECARD_SQL = f"""WITH {RATED_CTE},
cards AS (
    SELECT series_id, count(*) AS episode_count, avg(rating) AS avg_rating,
           sum(rating * votes) FILTER (votes > 0) / sum(votes) FILTER (votes > 0)
               AS weighted_rating,
           first(season ORDER BY mean DESC, season) FILTER (season IS NOT NULL) AS best_season,
           first(season ORDER BY mean, season) FILTER (season IS NOT NULL) AS worst_season,
           first(episode_id ORDER BY rating DESC, votes DESC, episode_id) AS best_episode_id
    FROM (SELECT *, round(avg(rating) OVER (PARTITION BY series_id, season), 9) AS mean FROM rated)
    GROUP BY ALL)
SELECT series_id, primarytitle AS series_title, own.rating AS series_rating,
       cards.* EXCLUDE (series_id)
FROM cards
LEFT JOIN title_basics ON tconst = series_id
LEFT JOIN (SELECT DISTINCT * FROM ratings) own ON own.episode_id = series_id"""


def genre_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate episode ratings by genre and decade, with subtotals per genre."""
    inputs = QueryInputs(spark, data_dir)
    return overview.compute_genre_decade_ratings(
        inputs.rated_facts(), inputs.title_basics
    )


GENRE_DECADE_RATINGS_SQL = f"""WITH {RATED_CTE},
classed AS (
    SELECT series_id, rating, (floor(startyear / 10) * 10)::BIGINT AS decade,
           unnest(list_distinct(split(genres, ','))) AS genre
    FROM rated JOIN title_basics ON tconst = series_id)
SELECT genre, decade, grouping(decade) = 1 AS is_total, count(DISTINCT series_id) AS series_count,
       count(*) AS episode_count, avg(rating) AS avg_rating, median(rating) AS median_rating
FROM classed WHERE genre <> '' GROUP BY GROUPING SETS ((genre, decade), (genre))"""


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate vote count quantiles per title type, for choosing thresholds."""
    inputs = QueryInputs(spark, data_dir)
    return overview.approx_vote_quantiles(inputs.title_ratings, inputs.title_basics)


def approx_distinct_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of directors and writers per genre and decade."""
    inputs = QueryInputs(spark, data_dir)
    return overview.approx_distinct_crew(inputs.title_crew, inputs.title_basics)
