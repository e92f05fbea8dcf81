"""Queries on the crew collaboration graph."""

from pyspark.sql import DataFrame, SparkSession

from showlens.graph import communities, components, distance, influence, overlap
from showlens.queries.inputs import QueryInputs
from showlens.queries.shared_sql import CREDITS_CTE, EPISODES_CTE, RATED_CTE

# Every edge in both directions, plus a self-loop for each person.
_LINKS = f"""{CREDITS_CTE},
links AS (
    SELECT DISTINCT one.person_id AS a, other.person_id AS b
    FROM distinct_credits one JOIN distinct_credits other USING (episode_id))"""


def crew_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of directors and writers linked by shared titles."""
    return components.crew_components(QueryInputs(spark, data_dir).title_crew)


CREW_COMPONENTS_SQL = f"""WITH RECURSIVE {_LINKS},
labels(person_id, component_id) USING KEY (person_id) AS (
    SELECT a, min(b) FROM links GROUP BY a
    UNION ALL
    SELECT b, min(changed.component_id)
    FROM labels changed JOIN links ON a = changed.person_id
    JOIN recurring.labels known ON known.person_id = b
    WHERE changed.component_id < known.component_id GROUP BY b)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels"""


def crew_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's shortest-path distance from the catalog's most credited person."""
    return distance.crew_distance(QueryInputs(spark, data_dir).title_crew)


CREW_DISTANCE_SQL = f"""WITH RECURSIVE {_LINKS},
source AS (
    SELECT person_id FROM distinct_credits GROUP BY ALL
    ORDER BY count(DISTINCT episode_id) DESC, person_id LIMIT 1),
reached(person_id, hops) USING KEY (person_id) AS (
    SELECT person_id, 0::BIGINT FROM source
    UNION ALL
    SELECT DISTINCT b, hops + 1 FROM reached JOIN links ON a = person_id
    WHERE b NOT IN (SELECT person_id FROM recurring.reached))
SELECT a AS person_id, (FROM source) AS source_id, hops
FROM links LEFT JOIN reached ON a = reached.person_id WHERE a = b"""


def crew_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each director's and writer's PageRank in the collaboration graph."""
    return influence.crew_influence(QueryInputs(spark, data_dir).title_crew)


CREW_INFLUENCE_SQL = f"""WITH RECURSIVE {_LINKS},
degrees AS (
    SELECT a AS person_id, count(*) AS collaborators, count(*) OVER () AS population
    FROM links WHERE a <> b GROUP BY a),
scores(iteration, person_id, influence) AS (
    SELECT 0, person_id, 1 / population FROM degrees
    UNION ALL
    SELECT iteration + 1, b, 0.15 / population + 0.85 * sum(influence / collaborators)
    FROM scores JOIN degrees USING (person_id) JOIN links ON a = person_id AND a <> b
    WHERE iteration < 20 GROUP BY iteration, b, population)
SELECT person_id, collaborators, influence
FROM scores JOIN degrees USING (person_id) WHERE iteration = 20"""


def crew_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of directors and writers who often collaborate, including across series."""
    inputs = QueryInputs(spark, data_dir)
    return communities.detect_crew_communities(inputs.title_crew, inputs.title_episode)


def writing_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' recurring writer pairs and the average rating of their shared episodes."""
    inputs = QueryInputs(spark, data_dir)
    return overlap.writing_partners(inputs.rated_facts(), inputs.title_crew)


WRITING_PARTNERS_SQL = f"""WITH {RATED_CTE}, {CREDITS_CTE},
written AS (
    SELECT *, count(*) OVER (PARTITION BY series_id, person_id) AS total
    FROM rated JOIN distinct_credits USING (episode_id) WHERE role = 'writer')
SELECT a.series_id, a.person_id AS writer_a, b.person_id AS writer_b, count(*) AS episode_count,
       avg(a.rating) AS avg_rating, count(*) = max(greatest(a.total, b.total)) AS inseparable
FROM written a JOIN written b ON a.episode_id = b.episode_id AND a.person_id < b.person_id
GROUP BY ALL HAVING episode_count >= 3"""


def similar_series_by_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series pairs whose crews have high Jaccard similarity, such as spin-offs or duplicates."""
    inputs = QueryInputs(spark, data_dir)
    return overlap.similar_series_by_crew(inputs.title_crew, inputs.title_episode)


SIMILAR_SERIES_BY_CREW_SQL = f"""WITH {EPISODES_CTE}, {CREDITS_CTE},
crews AS (
    SELECT series_id, person_id, count(*) OVER (PARTITION BY series_id) AS size
    FROM episodes JOIN distinct_credits USING (episode_id)
    GROUP BY series_id, person_id QUALIFY size >= 5)
SELECT a.series_id AS series_a, b.series_id AS series_b, count(*) AS shared_people,
       count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM crews a JOIN crews b ON a.person_id = b.person_id AND a.series_id < b.series_id
GROUP BY ALL HAVING jaccard >= 0.5"""
