"""Data quality checks, gates and audits. Failures are reported in the results, not raised."""

from pyspark.sql import DataFrame, SparkSession

from showlens.operators import audits, checks, gates, selection
from showlens.operators.credits import listed_credits, explode_roles, with_crew_lists
from showlens.operators.facts import distinct_episodes, episode_facts
from showlens.operators.namesakes import find_namesakes
from showlens.plans import quarantine, validation
from showlens.queries.inputs import QueryInputs
from showlens.queries.shared_sql import (
    CREDITS_CTE,
    EPISODES_CTE,
    FACTS_CTE,
    REQUESTED_EPISODES_CTE,
)
from showlens.sources.exports import export_table
from showlens.sources.scratch import materialize
from showlens.sources.warehouse import Warehouse


def catalog_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all hard checks and the low-vote warning on the full catalog, one row per check."""
    return validation.check_catalog(QueryInputs(spark, data_dir)).select(
        *checks.CHECK_RESULT_COLUMNS
    )


CATALOG_CHECKS_SQL = f"""WITH {FACTS_CTE}, {CREDITS_CTE},
counts(check_name, violations) AS (
    SELECT 'rating_range', count(*) FROM facts WHERE rating NOT BETWEEN 1 AND 10
    UNION ALL SELECT 'unique_episodes', count(*) - count(DISTINCT episode_id) FROM facts
    UNION ALL SELECT 'positive_votes', count(*) FROM facts WHERE votes <= 0
    UNION ALL SELECT 'low_votes', count(*) FROM facts WHERE votes < 1000
    UNION ALL SELECT 'credits_resolve', count(DISTINCT person_id)
              FROM credits ANTI JOIN people USING (person_id)
    UNION ALL SELECT 'cardinality', count(*) FILTER (n = 0) FROM (
        SELECT count(*) AS n FROM title_basics SEMI JOIN episodes ON tconst = series_id
        UNION ALL SELECT count(*) FROM episodes
        UNION ALL SELECT count(*) FROM ratings SEMI JOIN episodes USING (episode_id)
        UNION ALL SELECT count(*) FROM facts))
SELECT check_name, if(check_name = 'low_votes', 'warning', 'hard') AS severity, violations,
       violations = 0 AS passed
FROM counts"""


def _build_check_sql(name: str, message_sql: str = "violations || ' row(s)'") -> str:
    return f"""WITH {FACTS_CTE} SELECT *, if(passed, NULL, {message_sql}) AS message
               FROM ({CATALOG_CHECKS_SQL}) WHERE check_name = '{name}'"""


def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every episode's rating is between 1 and 10 (hard check)."""
    return checks.check_facts(QueryInputs(spark, data_dir).facts(), "rating_range")


CHECK_RATING_RANGE_SQL = _build_check_sql("rating_range")


def check_unique_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact table has no duplicate episodes (hard check)."""
    return checks.check_facts(QueryInputs(spark, data_dir).facts(), "unique_episodes")


CHECK_UNIQUE_EPISODES_SQL = _build_check_sql(
    "unique_episodes",
    """(SELECT format('{} rows for {} distinct episodes', count(*), count(DISTINCT episode_id))
        FROM facts)""",
)


def check_positive_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every episode's vote count is positive (hard check)."""
    return checks.check_facts(QueryInputs(spark, data_dir).facts(), "positive_votes")


CHECK_POSITIVE_VOTES_SQL = _build_check_sql("positive_votes")


def check_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the series, episode, rating and fact tables are non-empty (hard check)."""
    inputs = QueryInputs(spark, data_dir)
    return checks.check_cardinality(
        selection.get_series_with_episodes(inputs.title_basics, inputs.title_episode),
        inputs.title_episode,
        selection.filter_to_episodes(inputs.title_ratings, inputs.title_episode),
    )


CHECK_CARDINALITY_SQL = _build_check_sql(
    "cardinality",
    """'no rows in ' || concat_ws(', ',
        if(EXISTS (FROM title_basics SEMI JOIN episodes ON tconst = series_id), NULL, 'series'),
        if(EXISTS (FROM episodes), NULL, 'episodes'),
        if(EXISTS (FROM facts), NULL, 'ratings, facts'))""",
)


def check_credits_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that everyone credited on an episode has a name record (hard check)."""
    inputs = QueryInputs(spark, data_dir)
    return checks.check_credits_resolve(inputs.episode_credits(), inputs.name_basics)


CHECK_CREDITS_RESOLVE_SQL = _build_check_sql(
    "credits_resolve",
    "violations || ' person(s) without a name record'",
)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hard checks on each requested series, counting low-vote episodes if it passes."""
    inputs = QueryInputs(spark, data_dir)
    requests = inputs.series_requests
    series = selection.get_requested_series(inputs.title_basics, requests)
    requested_episodes = selection.get_requested_episodes(
        inputs.title_episode, inputs.title_basics, requests
    )
    episodes = materialize(requested_episodes, "episodes")
    quality_counts = gates.compute_series_quality_counts(
        episodes, episode_facts(episodes, inputs.title_ratings)
    )
    gate_results = gates.evaluate_fact_gate(requests, series, quality_counts)
    result_columns = ("empty_table", "failed_checks", "passed", "low_vote_episodes")
    return gate_results.select(
        "series_id", *checks.HARD_FACT_CHECKS.values(), *result_columns
    )


QUALITY_GATE_SQL = f"""WITH {REQUESTED_EPISODES_CTE},
counts AS (
    SELECT q.tconst AS series_id,
           count(*) FILTER (averagerating NOT BETWEEN 1 AND 10) AS bad_ratings,
           count(r.tconst) - count(DISTINCT r.tconst) AS surplus_rows,
           count(*) FILTER (numvotes <= 0) AS bad_votes,
           CASE 0 WHEN count(b.tconst) THEN 'series' WHEN count(e.tconst) THEN 'episodes'
                  WHEN count(r.tconst) THEN 'ratings' END AS empty_table,
           count(*) FILTER (numvotes < 1000) AS low
    FROM series_requests q
    LEFT JOIN title_basics b ON b.tconst = q.tconst
    LEFT JOIN requested_episodes e ON e.parenttconst = q.tconst
    LEFT JOIN title_ratings r ON r.tconst = e.tconst
    GROUP BY q.tconst)
SELECT * EXCLUDE (low),
       nullif(concat_ws('; ', if(bad_ratings > 0, 'rating_range', NULL),
                        if(surplus_rows > 0, 'unique_episodes', NULL),
                        if(bad_votes > 0, 'positive_votes', NULL),
                        if(empty_table IS NULL, NULL, 'cardinality')), '') AS failed_checks,
       failed_checks IS NULL AS passed, if(passed, low, NULL) AS low_vote_episodes
FROM counts"""


def crew_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per series, that every credited director and writer has a name record."""
    inputs = QueryInputs(spark, data_dir)
    episode_crews = with_crew_lists(
        distinct_episodes(inputs.title_episode), inputs.title_crew
    )
    gate_results = gates.evaluate_crew_gate(
        inputs.title_episode, explode_roles(episode_crews), inputs.name_basics
    )
    return gate_results.select(
        "series_id", "credited_people", "unresolved_people", "passed"
    )


CREW_QUALITY_GATE_SQL = f"""WITH {EPISODES_CTE}, {CREDITS_CTE}
SELECT series_id, count(DISTINCT credits.person_id) AS credited_people,
       credited_people - count(DISTINCT people.person_id) AS unresolved_people,
       unresolved_people = 0 AS passed
FROM episodes LEFT JOIN credits USING (episode_id) LEFT JOIN people USING (person_id)
GROUP BY series_id"""


def low_vote_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes with fewer than 1000 votes."""
    return gates.low_vote_warnings(QueryInputs(spark, data_dir).facts())


LOW_VOTE_WARNINGS_SQL = (
    f"WITH {FACTS_CTE} SELECT * EXCLUDE (rating) FROM facts WHERE votes < 1000"
)


def quarantine_bad_facts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the valid facts, and quarantine and return the episodes that fail a hard check."""
    return quarantine.quarantine_bad_facts(
        QueryInputs(spark, data_dir).facts(), Warehouse(spark, store)
    )


QUARANTINE_BAD_FACTS_SQL = f"""WITH {FACTS_CTE}
SELECT *, concat_ws(',', if(rating NOT BETWEEN 1 AND 10, 'rating_range', NULL),
                    if(copies > 1, 'unique_episodes', NULL),
                    if(votes <= 0, 'positive_votes', NULL)) AS reasons
FROM (SELECT *, count(*) AS copies FROM facts GROUP BY ALL) WHERE reasons <> ''"""


def unresolved_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credited person IDs with no name record, with affected episode and series counts."""
    inputs = QueryInputs(spark, data_dir)
    credits_df = listed_credits(inputs.title_crew)
    return audits.find_unresolved_credits(
        credits_df, inputs.title_episode, inputs.name_basics
    )


UNRESOLVED_CREDITS_SQL = f"""WITH {EPISODES_CTE}, {CREDITS_CTE}
SELECT person_id, count(DISTINCT episode_id) AS episode_count,
       count(DISTINCT series_id) AS series_count
FROM credits JOIN episodes USING (episode_id) ANTI JOIN people USING (person_id) GROUP BY ALL"""


def dangling_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title IDs referenced by other datasets but missing from title_basics."""
    inputs = QueryInputs(spark, data_dir)
    return audits.dangling_ids(
        inputs.title_basics,
        inputs.title_episode,
        inputs.title_ratings,
        inputs.title_crew,
        inputs.name_basics,
    )


DANGLING_IDS_SQL = """WITH pointers(link, missing_id) AS (
    SELECT unnest(['episode', 'parent']), unnest([tconst, parenttconst])
    FROM (SELECT DISTINCT * FROM title_episode)
    UNION ALL SELECT DISTINCT 'rating', tconst FROM title_ratings
    UNION ALL SELECT DISTINCT 'crew', tconst FROM title_crew
    UNION ALL SELECT 'known_for',
                     unnest([x FOR x IN list_distinct(split(knownfortitles, ',')) IF x <> ''])
              FROM name_basics)
SELECT link, missing_id, count(*) AS referrers
FROM pointers ANTI JOIN title_basics ON tconst = missing_id GROUP BY ALL"""


def numbering_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate episode numbers, which distort watch order and finales."""
    return audits.numbering_audit(QueryInputs(spark, data_dir).title_episode)


NUMBERING_AUDIT_SQL = f"""WITH {EPISODES_CTE},
steps AS (
    SELECT *, episode - lag(episode) OVER (PARTITION BY series_id, season ORDER BY episode) AS step
    FROM (SELECT DISTINCT * FROM episodes))
SELECT series_id, season, count(*) AS episode_count, count(*) - count(episode) AS unnumbered,
       min(episode) AS first_ep, max(episode) AS last_ep,
       coalesce(last_ep - first_ep + 1 - count(DISTINCT episode), 0) AS missing_numbers,
       greatest(max(step) - 1, 0) AS longest_gap,
       count(DISTINCT episode) FILTER (step = 0) AS shared_numbers
FROM steps GROUP BY series_id, season"""


def suspect_late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' low-vote outliers and flag signs of a late or duplicate entry."""
    inputs = QueryInputs(spark, data_dir)
    return audits.suspect_late_entries(inputs.title_episode, inputs.title_ratings)


SUSPECT_LATE_ENTRIES_SQL = f"""WITH {FACTS_CTE}
SELECT * EXCLUDE (rating), median(votes) OVER w AS median_votes,
       row_number() OVER (w ORDER BY length(episode_id) DESC, episode_id DESC) = 1 AS highest_id,
       EXISTS (FROM episodes e
               WHERE e.series_id = f.series_id AND e.season = f.season AND e.episode = f.episode
                 AND e.episode_id <> f.episode_id) AS shares_slot
FROM (SELECT DISTINCT * FROM facts) f
WINDOW w AS (PARTITION BY series_id) QUALIFY votes * 10 < median_votes"""


def validation_log(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write an ordered, human-readable log of failures and warnings for each requested series."""
    inputs = QueryInputs(spark, data_dir)
    log = validation.validation_log(inputs, inputs.series_requests)
    return export_table(log, Warehouse(spark, store).folder.path, "validation_log")


VALIDATION_LOG_SQL = f"""WITH {FACTS_CTE}, {CREDITS_CTE}, gate AS ({QUALITY_GATE_SQL}),
entries AS (
    SELECT series_id, 1 AS step, 'rating_range' AS check_name, bad_ratings AS found,
           found || ' fact(s) rated outside 1 to 10' AS message
    FROM gate WHERE found > 0
    UNION ALL BY NAME
    SELECT series_id, 2 AS step, 'unique_episodes' AS check_name, count(*) AS found,
           count(DISTINCT episode_id) AS expected,
           found || ' facts for ' || expected || ' distinct episodes' AS message
    FROM gate JOIN facts USING (series_id) WHERE surplus_rows > 0 GROUP BY series_id
    UNION ALL BY NAME
    SELECT series_id, 3 AS step, 'positive_votes' AS check_name, bad_votes AS found,
           found || ' fact(s) without a positive vote count' AS message
    FROM gate WHERE found > 0
    UNION ALL BY NAME
    SELECT series_id, 4 AS step, 'cardinality' AS check_name, empty_table AS subject,
           'the ' || subject || ' table has no row for the series' AS message
    FROM gate WHERE subject IS NOT NULL
    UNION ALL BY NAME
    SELECT series_id, 5 AS step, 'low_votes' AS check_name, episode_id AS subject, season, episode,
           votes AS found, 1000 AS expected,
           subject || ' has ' || found || ' votes, fewer than 1000' AS message
    FROM gate JOIN facts USING (series_id) WHERE passed AND votes < 1000
    UNION ALL BY NAME
    SELECT series_id, 6 AS step, 'credits_resolve' AS check_name,
           count(DISTINCT person_id) AS found,
           found || ' credited person(s) without a name record' AS message
    FROM gate JOIN episodes USING (series_id) JOIN credits USING (episode_id)
    ANTI JOIN people USING (person_id) WHERE passed GROUP BY series_id)
SELECT series_id,
       row_number() OVER (PARTITION BY series_id ORDER BY step, found, subject) AS entry_no,
       check_name, if(step = 5, 'warning', 'hard') AS severity, subject, season, episode, found,
       expected, message
FROM entries"""


def namesake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people in the same series and role with identical or similar names."""
    inputs = QueryInputs(spark, data_dir)
    return find_namesakes(inputs.title_episode, inputs.title_crew, inputs.name_basics)
