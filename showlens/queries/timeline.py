"""Rating and vote trend queries across all seasons of each series."""

from pyspark.sql import DataFrame, SparkSession

from showlens.operators import timeline
from showlens.queries.inputs import QueryInputs
from showlens.queries.shared_sql import (
    FACTS_CTE,
    NUMBERED_CTE,
    RATED_CTE,
    WATCH_ORDER_WINDOW,
)
from showlens.sources.warehouse import Warehouse


def watch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each series' rated episodes across seasons, starting from 1."""
    return timeline.with_watch_order(QueryInputs(spark, data_dir).facts())


WATCH_ORDER_SQL = f"WITH {NUMBERED_CTE} SELECT * FROM numbered"


def rolling_average(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store and return each series' five-episode rolling average rating."""
    table = Warehouse(spark, store).table("rolling")
    rolling_df = table.ensure(
        lambda: timeline.compute_rolling_average(QueryInputs(spark, data_dir).facts())
    )
    return rolling_df.drop("watch_order")


ROLLING_AVERAGE_SQL = (
    f"WITH {NUMBERED_CTE} SELECT * EXCLUDE (votes, watch_order) FROM rolling"
)


def neighbor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's rating with the previous and next episodes' ratings."""
    return timeline.neighbor_ratings(QueryInputs(spark, data_dir).facts())


NEIGHBOR_RATINGS_SQL = f"""WITH {NUMBERED_CTE}
SELECT series_id, watch_order, episode_id, rating,
       lag(rating) OVER w AS prev_rating, lead(rating) OVER w AS next_rating
FROM numbered WINDOW w AS (PARTITION BY series_id ORDER BY watch_order)"""


def running_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' cumulative vote count in watch order."""
    return timeline.running_votes(QueryInputs(spark, data_dir).facts())


RUNNING_VOTES_SQL = f"""WITH {NUMBERED_CTE}
SELECT series_id, watch_order, episode_id, votes,
       (sum(votes) OVER (PARTITION BY series_id ORDER BY watch_order))::BIGINT AS running_votes
FROM numbered"""


def votes_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between episode votes and ratings for each series."""
    return timeline.votes_rating_correlation(QueryInputs(spark, data_dir).facts())


VOTES_RATING_CORRELATION_SQL = f"""WITH {FACTS_CTE}
SELECT series_id, count(votes + rating) AS pair_count,
       if(count(DISTINCT votes) FILTER (rating IS NOT NULL) > 1
          AND count(DISTINCT rating) FILTER (votes IS NOT NULL) > 1,
          corr(votes, rating), NULL) AS correlation
FROM facts GROUP BY ALL"""


def overall_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between watch order and rating for each series."""
    return timeline.overall_trend(QueryInputs(spark, data_dir).facts())


OVERALL_TREND_SQL = f"""WITH {NUMBERED_CTE}
SELECT series_id, count(rating) AS pair_count,
       if(count(DISTINCT rating) > 1, corr(watch_order, rating), NULL) AS correlation
FROM numbered GROUP BY ALL"""


def rating_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each series' ratings and project its next episode's rating."""
    return timeline.rating_trend_fit(QueryInputs(spark, data_dir).rated_facts())


RATING_TREND_FIT_SQL = f"""WITH {RATED_CTE},
numbered AS (SELECT *, row_number() OVER ({WATCH_ORDER_WINDOW}) AS k FROM rated)
SELECT series_id, count(*) AS episode_count,
       regr_intercept(rating, k) + regr_slope(rating, k) AS fitted_first,
       fitted_first + regr_slope(rating, k) * count(*) AS projected_next,
       regr_slope(rating, k) * (count(*) - 1) AS total_change,
       if(min(rating) < max(rating), regr_r2(rating, k), NULL) AS r_squared
FROM numbered GROUP BY series_id HAVING count(*) >= 3"""


def rating_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episode runs where a series' rolling average stays above or below its overall mean."""
    return timeline.rating_arcs(QueryInputs(spark, data_dir).rated_facts())


RATING_ARCS_SQL = f"""WITH {RATED_CTE},
sided AS (
    SELECT *, row_number() OVER recent AS k,
           sign(sum(tenths) OVER recent * count(*) OVER whole
                - sum(tenths) OVER whole * count(*) OVER recent) AS side
    FROM rated
    WINDOW recent AS ({WATCH_ORDER_WINDOW} ROWS 4 PRECEDING), whole AS (PARTITION BY series_id)),
runs AS (
    SELECT *, k - row_number() OVER (PARTITION BY series_id, side ORDER BY k) AS run FROM sided)
SELECT series_id, min(k) AS first_order, max(k) AS last_order,
       if(side > 0, 'high', 'low') AS direction, avg(rating) AS avg_rating
FROM runs WHERE side <> 0 GROUP BY series_id, side, run HAVING count(*) >= 5"""


def rating_turning_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the episode at each series' strongest rating change point, in either direction."""
    return timeline.rating_turning_point(QueryInputs(spark, data_dir).rated_facts())


RATING_TURNING_POINT_SQL = f"""WITH {RATED_CTE},
splits AS (
    SELECT series_id, episode_id,
           count(*) OVER earlier AS episodes_before, count(*) OVER later AS episodes_after,
           avg(tenths) OVER earlier / 10 AS avg_before, avg(tenths) OVER later / 10 AS avg_after
    FROM rated
    WINDOW earlier AS ({WATCH_ORDER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS ({WATCH_ORDER_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
best AS (
    SELECT *, episodes_before * episodes_after / (episodes_before + episodes_after)
              * (avg_before - avg_after) ** 2 AS score
    FROM splits WHERE episodes_before >= 5 AND episodes_after >= 5
    QUALIFY score >= max(score) OVER (PARTITION BY series_id) - 1e-9)
SELECT * EXCLUDE (score) FROM best
QUALIFY episodes_before = min(episodes_before) OVER (PARTITION BY series_id)"""
