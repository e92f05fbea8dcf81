"""Batch upserts and history queries over the rating update feed."""

from pyspark.sql import DataFrame, SparkSession

from showlens.operators import readings
from showlens.plans import rating_updates
from showlens.queries.inputs import QueryInputs
from showlens.queries.shared_sql import FACTS_CTE, READINGS_CTE, WATCH_ORDER_WINDOW
from showlens.sources.keyed import KeyedTable
from showlens.sources.warehouse import Warehouse

BACKLOG_BATCHES = 3


def upsert_ratings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Initialize the ratings table and upsert the feed in batches, in arrival order."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    table = KeyedTable(warehouse, "current_ratings", ["tconst"])
    table.ensure(lambda: rating_updates.build_initial_ratings(inputs.title_ratings))
    for batch in rating_updates.split_by_arrival_time(
        inputs.rating_updates, BACKLOG_BATCHES
    ):
        rating_updates.merge_readings(batch, table, warehouse.log("rejected_readings"))
    return table.read().select("tconst", "rating", "votes", "observed_at", "origin")


UPSERT_RATINGS_SQL = f"""WITH {READINGS_CTE}
SELECT tconst, averagerating AS rating, numvotes AS votes,
       observed_at AT TIME ZONE 'UTC' AS observed_at,
       if(tconst IN (SELECT tconst FROM title_ratings), 'updated', 'inserted') AS origin
FROM latest
UNION ALL SELECT DISTINCT *, NULL, 'dump' FROM title_ratings ANTI JOIN latest USING (tconst)"""


def refresh_changed_series(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the rolling table and incrementally refresh only the series with new ratings."""
    inputs = QueryInputs(spark, data_dir)
    table = rating_updates.RollingTable(Warehouse(spark, store), inputs.title_episode)
    table.load(inputs.title_ratings)
    table.refresh(inputs.rating_updates)
    return table.read().select(
        "series_id", "episode_id", "watch_order", "rating", "rolling_avg", "refreshed"
    )


REFRESH_CHANGED_SERIES_SQL = f"""WITH {FACTS_CTE}
SELECT series_id, episode_id, row_number() OVER w AS watch_order, rating,
       avg(rating) OVER w AS rolling_avg,
       bool_or(origin <> 'dump') OVER (PARTITION BY series_id) AS refreshed
FROM (SELECT DISTINCT * FROM episodes) JOIN ({UPSERT_RATINGS_SQL}) ON tconst = episode_id
WINDOW w AS ({WATCH_ORDER_WINDOW} ROWS 4 PRECEDING)"""


def rating_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write each title's rating history, with a validity period per version (SCD Type 2)."""
    history = readings.rating_history(QueryInputs(spark, data_dir).rating_updates)
    return Warehouse(spark, store).table("rating_history").replace(history)


RATING_HISTORY_SQL = f"""WITH {READINGS_CTE},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY observed_at, update_id) AS k,
           k - row_number() OVER (
               PARTITION BY tconst, averagerating ORDER BY observed_at, update_id) AS run
    FROM readings WHERE averagerating IS NOT NULL),
runs AS (
    SELECT tconst, averagerating AS rating, min(k) AS k, count(*) AS readings,
           min(observed_at) AT TIME ZONE 'UTC' AS valid_from
    FROM marked GROUP BY tconst, averagerating, run)
SELECT tconst, row_number() OVER w AS version, rating, valid_from,
       lead(valid_from) OVER w AS valid_to, readings
FROM runs WINDOW w AS (PARTITION BY tconst ORDER BY k)"""


def season_averages_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every season's mean rating as of the end of each month."""
    inputs = QueryInputs(spark, data_dir)
    return readings.compute_season_averages_as_of(
        inputs.title_episode, inputs.title_ratings, inputs.rating_updates
    )


SEASON_AVERAGES_AS_OF_SQL = f"""WITH {FACTS_CTE}, {READINGS_CTE},
known AS (
    SELECT tconst AS episode_id, averagerating AS rating, observed_at, update_id,
           date_trunc('month', observed_at AT TIME ZONE 'UTC')::DATE AS since
    FROM readings
    UNION ALL SELECT episode_id, rating, NULL, NULL, DATE '-infinity' FROM ratings),
months AS (SELECT DISTINCT since AS month_start FROM known WHERE update_id IS NOT NULL),
standing AS (
    SELECT * FROM known JOIN months ON since <= month_start
    QUALIFY row_number() OVER (
        PARTITION BY episode_id, month_start ORDER BY observed_at DESC, update_id DESC) = 1)
SELECT month_start, series_id, season, avg(rating) AS avg_rating, count(*) AS episode_count
FROM standing JOIN (SELECT DISTINCT * FROM episodes) USING (episode_id) GROUP BY ALL"""
