"""Queries that ingest the dumps into warehouse tables, as individual steps and persisted builds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlens.operators import credits, selection
from showlens.operators.facts import laid_out
from showlens.operators.groups import union_by_name
from showlens.plans.build import WarehouseBuild
from showlens.queries.inputs import QueryInputs
from showlens.queries.shared_sql import CREDITS_CTE, FACTS_CTE, REQUESTED_EPISODES_CTE
from showlens.sources.warehouse import Warehouse


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title rows of the requested series."""
    inputs = QueryInputs(spark, data_dir)
    return selection.get_requested_series(inputs.title_basics, inputs.series_requests)


SELECT_SERIES_SQL = (
    "SELECT * FROM title_basics SEMI JOIN series_requests USING (tconst)"
)


def series_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes of the requested series that have the expected start year."""
    inputs = QueryInputs(spark, data_dir)
    return selection.get_requested_episodes(
        inputs.title_episode, inputs.title_basics, inputs.series_requests
    )


SERIES_EPISODES_SQL = f"WITH {REQUESTED_EPISODES_CTE} SELECT * FROM requested_episodes"


def episode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of the requested episodes, excluding series-level ratings."""
    ratings = QueryInputs(spark, data_dir).title_ratings
    return selection.filter_to_episodes(ratings, series_episodes(spark, data_dir))


EPISODE_RATINGS_SQL = f"""WITH {REQUESTED_EPISODES_CTE}
SELECT * FROM title_ratings SEMI JOIN requested_episodes USING (tconst)"""


def explode_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each episode's director list into one row per entry."""
    return QueryInputs(spark, data_dir).episode_credits("director")


EXPLODE_DIRECTORS_SQL = (
    f"WITH {CREDITS_CTE} SELECT * FROM credits WHERE role = 'director'"
)


def explode_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each episode's writer list into one row per entry."""
    return QueryInputs(spark, data_dir).episode_credits("writer")


EXPLODE_WRITERS_SQL = f"WITH {CREDITS_CTE} SELECT * FROM credits WHERE role = 'writer'"


def crew_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of all episode directors and writers."""
    return credits.build_credit_facts(QueryInputs(spark, data_dir).episode_credits())


CREW_IDS_SQL = f"WITH {CREDITS_CTE} SELECT DISTINCT person_id FROM credits"


def credited_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and names of all episode directors and writers."""
    inputs = QueryInputs(spark, data_dir)
    return selection.get_credited_people(inputs.name_basics, inputs.episode_credits())


CREDITED_PEOPLE_SQL = f"""WITH {CREDITS_CTE}
SELECT nconst, primaryname FROM name_basics SEMI JOIN credits ON person_id = nconst"""


def ingest_series_tables(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest the requested series with their episodes and ratings, and return the stored rows."""
    inputs = QueryInputs(spark, data_dir)
    build = WarehouseBuild(inputs, Warehouse(spark, store), inputs.series_requests)
    tables = {
        "series": build.series().select("tconst", "primarytitle", "startyear"),
        "episodes": build.episodes(),
        "ratings": build.ratings(),
    }
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    return union_by_name(tagged_dfs)


INGEST_SERIES_TABLES_SQL = f"""
SELECT 'series' AS table_name, tconst, primarytitle, startyear FROM ({SELECT_SERIES_SQL})
UNION ALL BY NAME SELECT 'episodes' AS table_name, * FROM ({SERIES_EPISODES_SQL})
UNION ALL BY NAME SELECT 'ratings' AS table_name, * FROM ({EPISODE_RATINGS_SQL})"""


def ingest_crew_tables(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest all episode directors, writers and their names, and return the stored credits."""
    build = WarehouseBuild(QueryInputs(spark, data_dir), Warehouse(spark, store))
    credits_df = build.credits()
    named_credits = credits.with_names(
        credits_df, build.people(), "left", credits.find_hot_person_keys(credits_df)
    )
    return named_credits.select(
        "episode_id", "role", "person_id", "has_person", "person_name"
    )


INGEST_CREW_TABLES_SQL = f"""WITH {CREDITS_CTE}
SELECT credits.*, people.person_id IS NOT NULL AS has_person, person_name
FROM credits LEFT JOIN people USING (person_id)"""


def episode_facts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store and return the catalog-wide fact table of episodes with their ratings and votes."""
    table = Warehouse(spark, store).table("facts")
    return table.ensure(lambda: laid_out(QueryInputs(spark, data_dir).facts()))


EPISODE_FACTS_SQL = f"WITH {FACTS_CTE} SELECT * FROM facts"


def table_row_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the warehouse for the requested series, and count each table's rows."""
    inputs = QueryInputs(spark, data_dir)
    return (
        WarehouseBuild(inputs, Warehouse(spark, store), inputs.series_requests)
        .report()
        .drop("outcome")
    )


TABLE_ROW_COUNTS_SQL = f"""WITH {REQUESTED_EPISODES_CTE}, {CREDITS_CTE},
kept AS (SELECT * FROM credits SEMI JOIN requested_episodes ON tconst = episode_id)
SELECT 'series' AS table_name, count(*) AS row_count FROM ({SELECT_SERIES_SQL})
UNION ALL SELECT 'episodes', count(*) FROM requested_episodes
UNION ALL SELECT 'ratings', count(*) FROM title_ratings SEMI JOIN requested_episodes USING (tconst)
UNION ALL SELECT 'directors', count(*) FROM kept WHERE role = 'director'
UNION ALL SELECT 'writers', count(*) FROM kept WHERE role = 'writer'
UNION ALL SELECT 'people', count(*) FROM people SEMI JOIN kept USING (person_id)
UNION ALL SELECT unnest(['facts', 'rolling']), count(*)
          FROM requested_episodes JOIN title_ratings USING (tconst)"""
