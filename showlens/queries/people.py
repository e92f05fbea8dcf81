"""Queries on director and writer credits and their episode ratings."""

from pyspark.sql import DataFrame, SparkSession

from showlens.operators import credits, people
from showlens.queries.inputs import QueryInputs
from showlens.queries.shared_sql import CREDITS_CTE, EPISODES_CTE, FACTS_CTE, RATED_CTE


def credit_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join credits to episode ratings and names to build the base table for all crew rankings."""
    inputs = QueryInputs(spark, data_dir)
    credits_df = credits.listed_credits(inputs.title_crew)
    return credits.credit_facts(credits_df, inputs.facts(), inputs.name_basics)


CREDIT_FACTS_SQL = f"""WITH {FACTS_CTE}, {CREDITS_CTE}
SELECT series_id, episode_id, role, person_id, person_name, rating, votes
FROM credits JOIN facts USING (episode_id) JOIN people USING (person_id)"""


def person_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ratings for each series' directors and writers with at least three episodes."""
    return _compute_person_ratings(QueryInputs(spark, data_dir), *credits.ROLES)


PERSON_RATINGS_SQL = f"""
SELECT series_id, role, person_name, count(*) AS episode_count, avg(rating) AS avg_rating
FROM ({CREDIT_FACTS_SQL}) GROUP BY ALL HAVING episode_count >= 3"""

_RANKED_PEOPLE = f"""
SELECT * EXCLUDE (role), row_number() OVER (
    PARTITION BY series_id ORDER BY round(avg_rating, 9) DESC, person_name) AS place
FROM ({PERSON_RATINGS_SQL})"""


def director_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' directors with at least three episodes by mean rating."""
    return people.rank_person_ratings(
        _compute_person_ratings(QueryInputs(spark, data_dir), "director")
    ).drop("role")


DIRECTOR_RATINGS_SQL = f"{_RANKED_PEOPLE} WHERE role = 'director'"


def writer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' writers with at least three episodes by mean rating."""
    return people.rank_person_ratings(
        _compute_person_ratings(QueryInputs(spark, data_dir), "writer")
    ).drop("role")


WRITER_RATINGS_SQL = f"{_RANKED_PEOPLE} WHERE role = 'writer'"


def crew_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count director, writer and total credits per person, including duplicates."""
    return credits.count_credits(QueryInputs(spark, data_dir).episode_credits())


CREW_UNION_ALL_SQL = f"""WITH {CREDITS_CTE}
SELECT person_id, count(*) AS credit_count,
       count(*) FILTER (role = 'director') AS director_credits,
       count(*) FILTER (role = 'writer') AS writer_credits
FROM credits GROUP BY ALL"""


def crew_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people who both directed and wrote the same episode."""
    inputs = QueryInputs(spark, data_dir)
    return credits.directed_and_wrote(inputs.title_episode, inputs.title_crew)


CREW_INTERSECT_SQL = f"""WITH {CREDITS_CTE}
SELECT episode_id, person_id FROM credits WHERE role = 'director'
INTERSECT SELECT episode_id, person_id FROM credits WHERE role = 'writer'"""


def crew_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people who directed an episode without writing it."""
    inputs = QueryInputs(spark, data_dir)
    return credits.directed_only(inputs.title_episode, inputs.title_crew)


CREW_EXCEPT_SQL = f"""WITH {CREDITS_CTE}
SELECT episode_id, person_id FROM credits WHERE role = 'director'
EXCEPT SELECT episode_id, person_id FROM credits WHERE role = 'writer'"""


def principal_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most credited person per series and role, with episode share and runner-up count."""
    inputs = QueryInputs(spark, data_dir)
    return people.find_principal_crew(
        inputs.title_episode, inputs.title_crew, inputs.name_basics
    )


PRINCIPAL_CREW_SQL = f"""WITH {EPISODES_CTE}, {CREDITS_CTE},
counts AS (
    SELECT series_id, role, person_id, count(DISTINCT episode_id) AS episode_count
    FROM episodes JOIN distinct_credits USING (episode_id) GROUP BY ALL),
lengths AS (SELECT series_id, count(DISTINCT episode_id) AS length FROM episodes GROUP BY ALL)
SELECT series_id, role, person_id, person_name, episode_count,
       episode_count / length AS episode_share, lead(episode_count, 1, 0) OVER w AS runner_up_count
FROM counts JOIN lengths USING (series_id) LEFT JOIN people USING (person_id)
WINDOW w AS (PARTITION BY series_id, role ORDER BY episode_count DESC, person_id)
QUALIFY row_number() OVER w = 1"""


def career_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each director's and writer's career mean rating and lift over the season mean."""
    inputs = QueryInputs(spark, data_dir)
    return people.compute_career_ratings(
        inputs.rated_facts(), inputs.title_crew, inputs.name_basics
    )


CAREER_RATINGS_SQL = f"""WITH {RATED_CTE}, {CREDITS_CTE},
lifted AS (
    SELECT *, rating - avg(rating) OVER (PARTITION BY series_id, season) AS lift FROM rated)
SELECT role, person_id, person_name, count(DISTINCT series_id) AS series_count,
       count(*) AS episode_count, avg(rating) AS avg_rating, avg(lift) AS avg_lift
FROM lifted JOIN distinct_credits USING (episode_id) JOIN people USING (person_id)
GROUP BY ALL HAVING episode_count >= 3"""


def crew_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season-over-season crew turnover and rating change for each series."""
    inputs = QueryInputs(spark, data_dir)
    return people.compute_crew_turnover(inputs.rated_facts(), inputs.title_crew)


CREW_TURNOVER_SQL = f"""WITH {RATED_CTE}, {CREDITS_CTE},
means AS (
    SELECT series_id, season, avg(rating) AS mean FROM rated WHERE season IS NOT NULL GROUP BY ALL),
crews AS (
    SELECT series_id, season, list(DISTINCT person_id) AS members
    FROM rated JOIN distinct_credits USING (episode_id) GROUP BY ALL),
steps AS (
    SELECT series_id, season, lag(season) OVER w AS prev_season,
           mean - lag(mean) OVER w AS rating_change,
           coalesce(members, []) AS crew, coalesce(lag(members) OVER w, []) AS prev_crew
    FROM means LEFT JOIN crews USING (series_id, season)
    WINDOW w AS (PARTITION BY series_id ORDER BY season))
SELECT series_id, season, prev_season, len(list_intersect(crew, prev_crew)) AS stayed,
       len(crew) - stayed AS arrived, len(prev_crew) - stayed AS departed, rating_change
FROM steps WHERE prev_season IS NOT NULL"""


def _compute_person_ratings(inputs: QueryInputs, *roles: str) -> DataFrame:
    credits_df = credits.listed_credits(inputs.title_crew, roles)
    return people.compute_person_ratings(credits_df, inputs.facts(), inputs.name_basics)
