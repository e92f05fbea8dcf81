"""Season-level aggregates and within-season episode comparisons."""

from pyspark.sql import DataFrame, SparkSession

from showlens.operators import seasons
from showlens.operators.facts import build_rating_coverage
from showlens.queries.inputs import QueryInputs
from showlens.queries.shared_sql import FACTS_CTE, RATED_CTE


def season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per series and season."""
    return seasons.season_averages(QueryInputs(spark, data_dir).facts())


SEASON_AVERAGES_SQL = f"""WITH {FACTS_CTE}
SELECT series_id, season, avg(rating) AS avg_rating, count(*) AS episode_count
FROM facts GROUP BY ALL"""


def votes_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean episode vote count per season."""
    return seasons.votes_per_season(QueryInputs(spark, data_dir).facts())


VOTES_PER_SEASON_SQL = f"""WITH {FACTS_CTE}
SELECT series_id, season, avg(votes) AS avg_votes, count(*) AS episode_count
FROM facts GROUP BY ALL"""


def season_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' seasons by the standard deviation of their ratings."""
    return seasons.season_volatility(QueryInputs(spark, data_dir).facts())


SEASON_VOLATILITY_SQL = f"""WITH {FACTS_CTE}
SELECT series_id, season, stddev_samp(rating) AS rating_stddev, count(*) AS episode_count,
       row_number() OVER (
           PARTITION BY series_id ORDER BY round(rating_stddev, 9) DESC, season) AS place
FROM facts GROUP BY series_id, season"""


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's episode count, total votes, and min/max ratings and votes."""
    min_max_columns = ("min_votes", "max_votes", "min_rating", "max_rating")
    facts = QueryInputs(spark, data_dir).facts()
    return seasons.compute_season_profile(
        facts, "episode_count", "total_votes", *min_max_columns
    )


SEASON_SUMMARY_SQL = f"""WITH {FACTS_CTE}
SELECT series_id, season, count(*) AS episode_count, sum(votes)::BIGINT AS total_votes,
       min(votes) AS min_votes, max(votes) AS max_votes,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM facts GROUP BY ALL"""


def seasons_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasons with a mean rating above 8.5."""
    return seasons.seasons_above(QueryInputs(spark, data_dir).facts())


SEASONS_ABOVE_SQL = f"""WITH {FACTS_CTE}
SELECT series_id, season, avg(rating) AS season_avg
FROM facts GROUP BY ALL HAVING sum(rating::DECIMAL(18, 1)) > 8.5 * count(rating)"""


def null_aware_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating coverage per season, including unrated episodes."""
    inputs = QueryInputs(spark, data_dir)
    all_episodes = build_rating_coverage(
        inputs.title_episode, inputs.title_ratings, "left"
    )
    return seasons.compute_rating_progress(all_episodes)


NULL_AWARE_SUMMARY_SQL = f"""WITH {FACTS_CTE}
SELECT series_id, season, count(*) AS episode_count, count(rating) AS rated_count,
       avg(rating) AS avg_rating, sum(coalesce(votes, 0))::BIGINT AS total_votes
FROM episodes LEFT JOIN ratings USING (episode_id) GROUP BY ALL"""


def audience_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each season's votes to the first and previous season, and its rating to the first."""
    return seasons.compute_audience_retention(
        QueryInputs(spark, data_dir).rated_facts()
    )


AUDIENCE_RETENTION_SQL = f"""WITH {RATED_CTE}
SELECT series_id, season, avg(votes) AS avg_votes, avg(rating) AS avg_rating,
       avg_votes / first_value(avg_votes) OVER w AS votes_vs_first,
       avg_votes / lag(avg_votes) OVER w AS votes_vs_previous,
       avg_rating - first_value(avg_rating) OVER w AS rating_vs_first
FROM rated WHERE season IS NOT NULL AND votes > 0 GROUP BY series_id, season
WINDOW w AS (PARTITION BY series_id ORDER BY season)"""


def season_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the season's lowest and highest episode numbers to each fact row."""
    return seasons.with_season_profile(
        QueryInputs(spark, data_dir).facts(), "first_ep", "last_ep"
    )


SEASON_BOUNDS_SQL = f"""WITH {FACTS_CTE}
SELECT *, min(episode) OVER w AS first_ep, max(episode) OVER w AS last_ep
FROM facts WINDOW w AS (PARTITION BY series_id, season)"""


def early_late_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare early and late episode ratings per series, with a fixed cutoff after episode 15."""
    return seasons.early_late_fixed(QueryInputs(spark, data_dir).facts())


EARLY_LATE_FIXED_SQL = f"""WITH {FACTS_CTE}
SELECT series_id, if(episode > 15, 'late', 'early') AS part_of_season,
       avg(rating) AS avg_rating, count(*) AS episode_count
FROM facts GROUP BY ALL"""


def early_late_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare early and late episode ratings per series, splitting each season at its midpoint."""
    return seasons.early_late_midpoint(QueryInputs(spark, data_dir).facts())


EARLY_LATE_MIDPOINT_SQL = f"""
SELECT series_id, if(2 * episode > last_ep, 'late', 'early') AS part_of_season,
       avg(rating) AS avg_rating, count(*) AS episode_count
FROM ({SEASON_BOUNDS_SQL}) GROUP BY ALL"""


def early_late_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fixed and midpoint splits to show whether a late-season lift is an artifact."""
    return seasons.early_late_comparison(QueryInputs(spark, data_dir).facts())


EARLY_LATE_COMPARISON_SQL = f"""
SELECT series_id, method, max(avg_rating) FILTER (part_of_season = 'early') AS early,
       max(avg_rating) FILTER (part_of_season = 'late') AS late, late - early AS gap
FROM (SELECT 'fixed' AS method, * FROM ({EARLY_LATE_FIXED_SQL})
      UNION ALL SELECT 'midpoint', * FROM ({EARLY_LATE_MIDPOINT_SQL}))
GROUP BY series_id, method"""


def premiere_vs_finale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean ratings of season premieres and finales for each series."""
    return seasons.premiere_vs_finale(QueryInputs(spark, data_dir).facts())


PREMIERE_VS_FINALE_SQL = f"""
SELECT series_id, if(episode = first_ep, 'premiere', 'finale') AS episode_type,
       avg(rating) AS avg_rating, count(*) AS episode_count
FROM ({SEASON_BOUNDS_SQL}) WHERE episode IN (first_ep, last_ep) GROUP BY ALL"""


def season_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each episode's rating z-score within its season."""
    return seasons.season_zscores(QueryInputs(spark, data_dir).facts().drop("votes"))


SEASON_ZSCORES_SQL = f"""
SELECT * EXCLUDE (votes), avg(rating) OVER w AS season_avg,
       if(min(rating) OVER w < max(rating) OVER w,
          (rating - season_avg) / stddev_samp(rating) OVER w, NULL) AS z_score
FROM ({SEASON_BOUNDS_SQL}) WINDOW w AS (PARTITION BY series_id, season)"""


def season_rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' top five episodes by absolute within-season z-score."""
    return seasons.season_rating_outliers(QueryInputs(spark, data_dir).facts())


SEASON_RATING_OUTLIERS_SQL = f"""
SELECT series_id,
       row_number() OVER (
           PARTITION BY series_id ORDER BY round(abs(z_score), 9) DESC, episode_id) AS place,
       episode_id, season, episode, rating, z_score
FROM ({SEASON_ZSCORES_SQL}) QUALIFY place <= 5"""


def rank_in_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's rank and dense rank by rating in its season, with the season mean."""
    return seasons.rank_in_season(QueryInputs(spark, data_dir).facts().drop("votes"))


RANK_IN_SEASON_SQL = f"""WITH {FACTS_CTE}
SELECT * EXCLUDE (votes), rank() OVER (w ORDER BY rating DESC) AS rank_in_season,
       dense_rank() OVER (w ORDER BY rating DESC) AS dense_rank_in_season,
       avg(rating) OVER w AS season_avg
FROM facts WINDOW w AS (PARTITION BY series_id, season)"""


def dense_rank_in_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's dense rank by rating in its season."""
    return rank_in_season(spark, data_dir).drop("rank_in_season", "season_avg")


DENSE_RANK_IN_SEASON_SQL = f"""
SELECT * EXCLUDE (rank_in_season, season_avg) FROM ({RANK_IN_SEASON_SQL})"""
