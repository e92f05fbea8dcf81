"""The findings report: twelve analyses per series in one long-format table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.concurrency import run_concurrently
from showlens.operators import episodes, seasons, timeline
from showlens.operators.facts import SEASON_KEYS
from showlens.operators.groups import null_safe_join, union_by_name
from showlens.operators.people import compute_person_ratings
from showlens.operators.skew import HotKeys
from showlens.sources.scratch import materialize

# Maps each season-level report section to its season profile statistic.
SEASON_SECTIONS = {
    "season_averages": "avg_rating",
    "season_volatility": "rating_stddev",
    "votes_per_season": "avg_votes",
}


def build_findings(
    facts: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    rolling: DataFrame | None = None,
) -> DataFrame:
    """Return rows of series_id, section, label, value and, where applicable, episode_count.

    Analyses with the same grouping share a pass, but ``facts`` is still scanned several times, so
    pass a materialized table rather than a join. Pass its ``rolling`` table to avoid re-sorting.
    """
    profile, hot_season_keys, ordered_facts = run_concurrently(
        facts.sparkSession,
        lambda: materialize(seasons.compute_season_profile(facts), "seasons"),
        lambda: HotKeys.estimated(facts, SEASON_KEYS),
        lambda: timeline.with_watch_order(facts) if rolling is None else rolling,
    )
    baselines = profile.select(
        *SEASON_KEYS, "first_ep", "last_ep", "avg_rating", "rating_stddev"
    )
    enriched_facts = materialize(
        null_safe_join(facts, baselines, hot_season_keys), "profiled"
    )
    by_season = profile.unpivot(
        [*SEASON_KEYS, "episode_count"],
        [
            F.col(statistic).alias(section)
            for section, statistic in SEASON_SECTIONS.items()
        ],
        "section",
        "value",
    )
    by_position = seasons.compute_split_averages(
        enriched_facts,
        early_late_fixed=seasons.fixed_split_label(),
        early_late_midpoint=seasons.midpoint_split_label(),
        premiere_vs_finale=seasons.premiere_finale_label(),
    )
    by_person = compute_person_ratings(credits, facts, people)
    role_section = F.concat("role", F.lit("_ratings"))
    votes_corr = timeline.votes_rating_correlation(facts)
    trend_corr = timeline.compute_rating_correlation(ordered_facts, "watch_order")
    least_voted = episodes.lowest_vote_episodes(facts)
    outliers = seasons.season_rating_outliers(enriched_facts)
    return union_by_name(
        [
            _to_section_rows(by_season, F.col("section"), F.col("season"), "value"),
            _to_section_rows(by_position, F.col("split"), F.col("label"), "avg_rating"),
            _to_section_rows(
                by_person, role_section, F.col("person_name"), "avg_rating"
            ),
            _to_section_rows(
                votes_corr, F.lit("votes_rating_correlation"), F.lit("r"), "correlation"
            ),
            _to_section_rows(
                trend_corr, F.lit("overall_trend"), F.lit("r"), "correlation"
            ),
            _to_section_rows(
                least_voted, F.lit("lowest_vote_episodes"), F.col("episode_id"), "votes"
            ),
            _to_section_rows(
                outliers,
                F.lit("season_rating_outliers"),
                F.col("episode_id"),
                "z_score",
            ),
        ]
    )


def _to_section_rows(
    result: DataFrame, section: Column, label: Column, value_column: str
) -> DataFrame:
    episode_count = (
        F.col("episode_count") if "episode_count" in result.columns else F.lit(None)
    )
    return result.select(
        "series_id",
        section.alias("section"),
        label.cast("string").alias("label"),
        F.col(value_column).cast("double").alias("value"),
        episode_count.cast("long").alias("episode_count"),
    )
