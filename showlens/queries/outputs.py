"""Queries that publish outputs for external consumers. Each query reads its output back."""

from pyspark.sql import DataFrame, SparkSession

from showlens.operators import findings as report
from showlens.operators import reports, timeline
from showlens.operators.credits import listed_credits
from showlens.operators.records import build_episode_records
from showlens.plans import series_run
from showlens.queries.episodes import LOWEST_VOTE_EPISODES_SQL
from showlens.queries.inputs import QueryInputs
from showlens.queries.people import PERSON_RATINGS_SQL
from showlens.queries.seasons import (
    EARLY_LATE_FIXED_SQL,
    EARLY_LATE_MIDPOINT_SQL,
    PREMIERE_VS_FINALE_SQL,
    SEASON_AVERAGES_SQL,
    SEASON_RATING_OUTLIERS_SQL,
    SEASON_VOLATILITY_SQL,
    VOTES_PER_SEASON_SQL,
)
from showlens.queries.shared_sql import FACTS_CTE, NUMBERED_CTE
from showlens.queries.timeline import OVERALL_TREND_SQL, VOTES_RATING_CORRELATION_SQL
from showlens.sources import exports
from showlens.sources.scratch import materialize, scratch_folder


def export_table(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export the fact table as Parquet."""
    return exports.export_table(
        QueryInputs(spark, data_dir).facts(), _resolve_output_dir(spark, store), "facts"
    )


EXPORT_TABLE_SQL = f"WITH {FACTS_CTE} SELECT * FROM facts"


def export_all(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export the fact and rolling tables as Parquet and return per-series control totals."""
    output_dir = _resolve_output_dir(spark, store)
    facts = materialize(QueryInputs(spark, data_dir).facts(), "facts")
    series_run.export_all(facts, timeline.compute_rolling_average(facts), output_dir)
    return series_run.compute_export_totals(spark, output_dir)


EXPORT_ALL_SQL = f"""WITH {NUMBERED_CTE}
SELECT unnest(['facts', 'rolling']) AS table_name, series_id, count(*) AS row_count,
       sum(rating) AS rating_sum, unnest([sum(votes)::BIGINT, NULL]) AS votes_sum,
       unnest([NULL, sum(rolling_avg)]) AS rolling_sum
FROM rolling GROUP BY series_id"""


def rolling_curve(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export each series' rolling average rating by watch order, for charting."""
    rolling = timeline.compute_rolling_average(QueryInputs(spark, data_dir).facts())
    curve = timeline.rolling_curve(rolling)
    return exports.export_table(
        curve, _resolve_output_dir(spark, store), "rolling_curve"
    )


ROLLING_CURVE_SQL = f"""WITH {NUMBERED_CTE}
SELECT series_id, watch_order, season, episode, rolling_avg FROM rolling"""


def findings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Export the results of twelve per-series analyses as a single findings table."""
    inputs = QueryInputs(spark, data_dir)
    facts = materialize(inputs.facts(), "facts")
    findings_df = report.build_findings(
        facts, listed_credits(inputs.title_crew), inputs.name_basics
    )
    return exports.export_table(
        findings_df, _resolve_output_dir(spark, store), "findings"
    )


FINDINGS_SQL = f"""
SELECT series_id, role || '_ratings' AS section, person_name AS label, avg_rating AS value,
       episode_count
FROM ({PERSON_RATINGS_SQL})
UNION ALL SELECT series_id, 'early_late_fixed', part_of_season, avg_rating, episode_count
FROM ({EARLY_LATE_FIXED_SQL})
UNION ALL SELECT series_id, 'early_late_midpoint', part_of_season, avg_rating, episode_count
FROM ({EARLY_LATE_MIDPOINT_SQL})
UNION ALL SELECT series_id, 'season_averages', season::VARCHAR, avg_rating, episode_count
FROM ({SEASON_AVERAGES_SQL})
UNION ALL SELECT series_id, 'season_volatility', season::VARCHAR, rating_stddev, episode_count
FROM ({SEASON_VOLATILITY_SQL})
UNION ALL SELECT series_id, 'votes_per_season', season::VARCHAR, avg_votes, episode_count
FROM ({VOTES_PER_SEASON_SQL})
UNION ALL SELECT series_id, 'premiere_vs_finale', episode_type, avg_rating, episode_count
FROM ({PREMIERE_VS_FINALE_SQL})
UNION ALL SELECT series_id, 'votes_rating_correlation', 'r', correlation, NULL
FROM ({VOTES_RATING_CORRELATION_SQL})
UNION ALL SELECT series_id, 'overall_trend', 'r', correlation, NULL
FROM ({OVERALL_TREND_SQL})
UNION ALL SELECT series_id, 'lowest_vote_episodes', episode_id, votes, NULL
FROM ({LOWEST_VOTE_EPISODES_SQL})
UNION ALL SELECT series_id, 'season_rating_outliers', episode_id, z_score, NULL
FROM ({SEASON_RATING_OUTLIERS_SQL})"""


def series_reports(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export each series' findings as an ordered text report and return the report entries."""
    inputs = QueryInputs(spark, data_dir)
    facts = materialize(inputs.facts(), "facts")
    findings_df = report.build_findings(
        facts, listed_credits(inputs.title_crew), inputs.name_basics
    )
    entries = materialize(
        reports.build_report_entries(materialize(findings_df, "findings"), facts),
        "entries",
    )
    exports.export_text(
        reports.render_report_text(entries),
        _resolve_output_dir(spark, store),
        "reports",
    )
    return entries.drop("heading")


SERIES_REPORTS_SQL = f"""WITH {FACTS_CTE}, found AS ({FINDINGS_SQL}),
halves AS (
    SELECT DISTINCT series_id, section, unnest(['early', 'late']) AS label
    FROM found WHERE section LIKE 'early_late%'),
entries AS (
    SELECT *, list_position({list(reports.HEADINGS)}, section) AS part,
           CASE WHEN part IN (7, 8) THEN 3 WHEN part = 9 THEN 0 ELSE 2 END AS places,
           (10 ** (9 - places))::HUGEINT AS unit,
           (abs(value)::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT AS exact,
           (exact + unit // 2 - 1 + exact // unit % 2) // unit AS units,
           CASE WHEN value < 0 AND units > 0 THEN '-' WHEN part = 10 THEN '+' ELSE '' END
               || printf('%.' || places || 'f', units / 10 ** places) AS written
    FROM (FROM found UNION ALL BY NAME
          FROM halves ANTI JOIN found USING (series_id, section, label)))
SELECT entries.series_id,
       row_number() OVER (
           PARTITION BY entries.series_id
           ORDER BY part,
                    CASE WHEN part IN (4, 11, 12) THEN -round(value, 9) WHEN part = 9 THEN value
                         WHEN part = 10 THEN -round(abs(value), 9)
                         WHEN part = 6 THEN (label = 'finale')::INT END,
                    if(part IN (3, 4, 5), try_cast(label AS BIGINT), NULL), label) AS entry_no,
       section, label, coalesce(written, 'n/a') AS shown,
       concat_ws(' ', if(part IN (3, 4, 5), 'Season', NULL), coalesce(label, '?') || ':', shown,
                 if(part IN (9, 10),
                    printf('(season %s, episode %s, rated %s)', coalesce(season::VARCHAR, '?'),
                           coalesce(episode::VARCHAR, '?'), coalesce(rating::VARCHAR, '?')),
                    '(' || episode_count || ' episodes)')) AS line
FROM entries
LEFT JOIN (SELECT DISTINCT * FROM facts) ON if(part IN (9, 10), label, NULL) = episode_id"""


def publish_episode_records(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export one record per episode, with its titles, rating and crew names."""
    records = build_episode_records(QueryInputs(spark, data_dir))
    return exports.export_table(
        records, _resolve_output_dir(spark, store), "episode_records"
    )


PUBLISH_EPISODE_RECORDS_SQL = f"""WITH {FACTS_CTE},
items AS (
    SELECT tconst AS episode_id, role, unnest(split(packed, ',')) AS nconst,
           generate_subscripts(split(packed, ','), 1) AS place
    FROM (UNPIVOT title_crew ON directors, writers INTO NAME role VALUE packed)),
crews AS (
    SELECT episode_id, role, list(nconst ORDER BY place) AS ids,
           list(primaryname ORDER BY place) AS names
    FROM (SELECT * REPLACE (min(place) AS place) FROM items WHERE nconst <> '' GROUP BY ALL)
    LEFT JOIN name_basics USING (nconst) GROUP BY ALL)
SELECT DISTINCT episode_id, series_id, season, episode, own.primarytitle AS episode_title,
       series.primarytitle AS series_title, rating, votes,
       coalesce(d.ids, []) AS director_ids, coalesce(d.names, []) AS director_names,
       coalesce(w.ids, []) AS writer_ids, coalesce(w.names, []) AS writer_names
FROM episodes LEFT JOIN ratings USING (episode_id)
LEFT JOIN (FROM crews WHERE role = 'directors') d USING (episode_id)
LEFT JOIN (FROM crews WHERE role = 'writers') w USING (episode_id)
LEFT JOIN title_basics own ON own.tconst = episodes.episode_id
LEFT JOIN title_basics series ON series.tconst = series_id"""


def _resolve_output_dir(spark: SparkSession, store: str | None) -> str:
    return store or scratch_folder(spark, "output").path
