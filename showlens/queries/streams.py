"""Streaming queries. Each runs until it has processed all available input files."""

from pyspark.sql import DataFrame, SparkSession

from showlens.queries.inputs import QueryInputs
from showlens.queries.readings import UPSERT_RATINGS_SQL
from showlens.queries.shared_sql import EPISODES_CTE, FACTS_CTE, LINES_CTE, READINGS_CTE
from showlens.sources.warehouse import Warehouse
from showlens.streaming.dump_ingest import DumpIngest
from showlens.streaming.episode_facts import EpisodeFacts
from showlens.streaming.quality_monitor import QualityMonitor
from showlens.streaming.rating_swings import RatingSwings
from showlens.streaming.season_averages import SeasonAverages
from showlens.streaming.trending_series import TrendingSeries
from showlens.streaming.voting_bursts import VotingBursts


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest dump lines into five typed tables and a quarantine table, and return load counts."""
    lines = QueryInputs(spark, data_dir).stream("dump_lines")
    return DumpIngest(lines, Warehouse(spark, store)).catch_up()


STREAM_DUMP_INGEST_SQL = f"""WITH {LINES_CTE}
SELECT dataset, count(*) FILTER (good) AS loaded_rows,
       count(*) FILTER (NOT good) AS quarantined_rows,
       count(DISTINCT f[1]) FILTER (good) AS distinct_keys,
       sum(if(good, len(f) - list_count(f), 0))::BIGINT AS null_fields
FROM lines GROUP BY ALL"""


def stream_episode_facts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the fact table with a stream-stream join of episodes and ratings."""
    inputs = QueryInputs(spark, data_dir)
    episodes = inputs.stream("title_episode")
    ratings = inputs.stream("title_ratings")
    return EpisodeFacts(episodes, ratings, Warehouse(spark, store)).catch_up()


STREAM_EPISODE_FACTS_SQL = f"WITH {FACTS_CTE} SELECT DISTINCT * FROM facts"


def stream_season_averages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain each season's average rating and total votes as new readings are upserted."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse(spark, store)
    readings = inputs.stream("rating_updates")
    job = SeasonAverages(
        readings, inputs.title_episode, inputs.title_ratings, warehouse
    )
    return job.catch_up()


STREAM_SEASON_AVERAGES_SQL = f"""WITH {EPISODES_CTE}
SELECT series_id, season, count(*) AS episode_count, count(observed_at) AS updated_count,
       avg(rating) AS avg_rating, sum(votes)::BIGINT AS total_votes
FROM (SELECT DISTINCT * FROM episodes) JOIN ({UPSERT_RATINGS_SQL}) ON tconst = episode_id
GROUP BY ALL"""


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count invalid values, duplicate deliveries and late arrivals in the rating feed per hour."""
    readings = QueryInputs(spark, data_dir).stream("rating_updates")
    return QualityMonitor(readings, Warehouse(spark, store)).catch_up()


STREAM_QUALITY_MONITOR_SQL = """
SELECT date_trunc('hour', observed_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS readings,
       sum(deliveries - 1)::BIGINT AS redeliveries,
       count(*) FILTER (averagerating NOT BETWEEN 1 AND 10) AS bad_ratings,
       count(*) FILTER (numvotes <= 0) AS bad_votes, count(*) FILTER (numvotes < 1000) AS low_votes,
       count(*) FILTER (received_at - observed_at > INTERVAL 1 HOUR) AS late_readings
FROM (SELECT *, count(*) AS deliveries FROM rating_updates GROUP BY ALL) GROUP BY ALL"""


def stream_rating_swings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain alerts for episode rating changes of at least 0.5 between consecutive readings."""
    inputs = QueryInputs(spark, data_dir)
    readings = inputs.stream("rating_updates")
    return RatingSwings(
        readings, inputs.title_episode, Warehouse(spark, store)
    ).catch_up()


STREAM_RATING_SWINGS_SQL = f"""WITH {EPISODES_CTE}, {READINGS_CTE}
SELECT update_id, series_id, episode_id, r.observed_at AT TIME ZONE 'UTC' AS observed_at,
       lag(averagerating) OVER (PARTITION BY tconst ORDER BY r.observed_at, update_id)
           AS prev_rating,
       averagerating AS rating
FROM readings r JOIN (SELECT DISTINCT * FROM episodes) ON tconst = episode_id
WHERE rating IS NOT NULL
QUALIFY abs(rating::DECIMAL(3, 1) - prev_rating::DECIMAL(3, 1)) >= 0.5"""


def stream_voting_bursts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Sessionize each title's readings into bursts separated by gaps of over 30 minutes."""
    readings = QueryInputs(spark, data_dir).stream("rating_updates")
    return VotingBursts(readings, Warehouse(spark, store)).catch_up()


STREAM_VOTING_BURSTS_SQL = f"""WITH {READINGS_CTE},
gaps AS (
    SELECT *, observed_at - lag(observed_at) OVER (PARTITION BY tconst ORDER BY observed_at) AS gap
    FROM readings),
bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
              OVER (PARTITION BY tconst ORDER BY observed_at) AS burst
    FROM gaps)
SELECT tconst, min(observed_at) AT TIME ZONE 'UTC' AS first_at,
       max(observed_at) AT TIME ZONE 'UTC' AS last_at, count(*) AS readings,
       max(numvotes) - min(numvotes) AS vote_range,
       min(averagerating) AS min_rating, max(averagerating) AS max_rating
FROM bursts GROUP BY tconst, burst"""


def stream_trending_series(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain the top ten series by episode vote count change per seven-day sliding window."""
    inputs = QueryInputs(spark, data_dir)
    readings = inputs.stream("rating_updates")
    return TrendingSeries(
        readings, inputs.title_episode, Warehouse(spark, store)
    ).catch_up()


STREAM_TRENDING_SERIES_SQL = f"""WITH {EPISODES_CTE}, {READINGS_CTE},
weekly AS (
    SELECT *, date_trunc('day', observed_at AT TIME ZONE 'UTC') - to_days(unnest(range(7)))
              AS week_start
    FROM readings WHERE numvotes IS NOT NULL),
moves AS (
    SELECT week_start, series_id, episode_id, max(numvotes) - min(numvotes) AS movement
    FROM weekly JOIN episodes ON tconst = episode_id GROUP BY ALL)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY sum(movement) DESC, series_id) AS place,
       series_id, sum(movement)::BIGINT AS vote_movement, count(*) AS episode_count
FROM moves GROUP BY week_start, series_id QUALIFY place <= 10"""
