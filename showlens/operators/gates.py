"""Quality gates that validate each series independently, so one failure does not block the rest."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.functions.rules import (
    LOW_VOTES_THRESHOLD,
    is_rating_out_of_range,
    has_invalid_votes,
    violated_rule_names,
    has_low_votes,
)
from showlens.operators.checks import (
    HARD_FACT_CHECKS,
    ValidationError,
    violation_message,
    count_fact_violations,
)
from showlens.operators.credits import ROLES, count_credits, with_names
from showlens.operators.facts import (
    EPISODE_COLUMNS,
    FACT_COLUMNS,
    SERIES_KEYS,
    as_episodes,
)

log = logging.getLogger(__name__)

# Maximum rows listed in an error or log message. The result tables are never truncated.
MAX_LISTED_IN_MESSAGE = 10


def compute_series_quality_counts(
    title_episode: DataFrame, facts: DataFrame, low_votes: int = LOW_VOTES_THRESHOLD
) -> DataFrame:
    """Count rows and violations of each rule for every series that has episodes."""
    episode_counts = (
        as_episodes(title_episode)
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("episode_rows"))
    )
    return episode_counts.join(
        count_fact_violations(facts, SERIES_KEYS, low_votes), "series_id", "left"
    )


def evaluate_fact_gate(
    requests: DataFrame, series: DataFrame, quality_counts: DataFrame
) -> DataFrame:
    """Return each requested series' quality counts, failed hard checks and ``passed`` flag.

    ``quality_counts`` comes from ``compute_series_quality_counts``. ``empty_table`` names the first
    table with no rows for the series. ``low_vote_episodes`` is a warning, set only for series that
    pass.
    """
    series_counts = series.groupBy(F.col("tconst").alias("series_id")).agg(
        F.count("*").alias("series_rows")
    )
    counts = (
        requests.select(F.col("tconst").alias("series_id"))
        .join(series_counts, "series_id", "left")
        .join(quality_counts, "series_id", "left")
        .fillna(0)
    )
    empty_table = (
        F.when(F.col("series_rows") == 0, "series")
        .when(F.col("episode_rows") == 0, "episodes")
        .when(F.col("fact_rows") == 0, "ratings")
    )
    failed_checks = violated_rule_names(
        "; ",
        **{
            name: F.col(count_column) > 0
            for name, count_column in HARD_FACT_CHECKS.items()
        },
        cardinality=F.isnotnull("empty_table") | (F.col("series_rows") > 1),
    )
    return (
        counts.withColumn("empty_table", empty_table)
        .withColumn("failed_checks", failed_checks)
        .withColumn("passed", F.isnull("failed_checks"))
        .withColumn(
            "low_vote_episodes", F.when(F.col("passed"), F.col("low_vote_episodes"))
        )
    )


def evaluate_crew_gate(
    title_episode: DataFrame, series_credits: DataFrame, people: DataFrame
) -> DataFrame:
    """Count credits per series with episodes and check that everyone credited has a name record.

    A person without a record would be silently dropped from the rankings. ``series_credits`` are
    credits with a ``series_id`` column.
    """
    per_person = count_credits(series_credits, *SERIES_KEYS)
    per_series = (
        with_names(per_person, people, "left")
        .groupBy(*SERIES_KEYS)
        .agg(
            *(F.sum(f"{role}_credits").alias(f"{role}_rows") for role in ROLES),
            F.count("*").alias("credited_people"),
            F.count_if(~F.col("has_person")).alias("unresolved_people"),
        )
    )
    series_ids = as_episodes(title_episode).select(*SERIES_KEYS).distinct()
    counts = series_ids.join(per_series, "series_id", "left").fillna(0)
    return counts.withColumn("passed", F.col("unresolved_people") == 0)


def fact_failure_message() -> Column:
    """Format the failed checks and violation counts for a row of ``evaluate_fact_gate``."""
    messages = [
        F.when(
            F.col(count_column) > 0,
            F.concat(F.lit(f"{name}: "), violation_message(name)),
        )
        for name, count_column in HARD_FACT_CHECKS.items()
    ]
    cardinality_message = F.coalesce(
        F.concat(F.lit("cardinality: no "), "empty_table"),
        F.when(
            F.col("failed_checks").contains("cardinality"),
            "cardinality: several title rows",
        ),
    )
    return F.concat_ws("; ", *messages, cardinality_message)


def crew_failure_message() -> Column:
    """Format the error message for a failed row of ``evaluate_crew_gate``."""
    message = "credits_resolve: %d person(s) without a name record"
    return F.format_string(message, "unresolved_people")


def enforce_fact_gate(results: DataFrame) -> None:
    """Raise ``ValidationError`` if a series failed."""
    raise_on_failures(
        results.filter(~F.col("passed")).withColumn("failures", fact_failure_message())
    )


def enforce_crew_gate(results: DataFrame) -> None:
    """Raise ``ValidationError`` if a series credits someone who has no name record."""
    raise_on_failures(
        results.filter(~F.col("passed")).withColumn("failures", crew_failure_message())
    )


def raise_on_failures(failed: DataFrame) -> None:
    """Raise one ``ValidationError`` if ``failed`` (series_id, failures) has any rows."""
    message = describe_failures(failed)
    if message:
        raise ValidationError(message, failed)


def describe_failures(failed: DataFrame) -> str | None:
    """Return a message with the failed series count and the first few failures, if any."""
    sample_rows = (
        failed.select("series_id", "failures")
        .orderBy("series_id")
        .take(MAX_LISTED_IN_MESSAGE)
    )
    lines = [f"{row.series_id}: {row.failures}" for row in sample_rows]
    return _format_summary(failed, "series failed validation", lines) if lines else None


def low_vote_warnings(
    facts: DataFrame, threshold: int = LOW_VOTES_THRESHOLD
) -> DataFrame:
    """Return facts with too few votes to be reliable, often a sign of a late or duplicate entry."""
    return facts.filter(has_low_votes(threshold=threshold)).select(
        *EPISODE_COLUMNS, "votes"
    )


def log_low_vote_warnings(warnings: DataFrame) -> None:
    """Log the row count of a ``low_vote_warnings`` result and its lowest-vote episodes."""
    lines = [
        f"{row.episode_id} (season {row.season}, episode {row.episode}): {row.votes} votes"
        for row in warnings.orderBy("votes", "episode_id").take(MAX_LISTED_IN_MESSAGE)
    ]
    if lines:
        log.warning(
            _format_summary(warnings, "episode(s) have suspiciously few votes", lines)
        )


def flag_invalid_facts(facts: DataFrame) -> DataFrame:
    """Return one row per episode with its row count (``copies``) and any failed hard checks."""
    reasons = violated_rule_names(
        ",",
        rating_range=is_rating_out_of_range(),
        unique_episodes=F.col("copies") > 1,
        positive_votes=has_invalid_votes(),
    )
    episodes = facts.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))
    return episodes.withColumn("reasons", reasons)


def _format_summary(df: DataFrame, description: str, lines: list[str]) -> str:
    """Format the total row count followed by detail lines for the first few rows."""
    count = len(lines) if len(lines) < MAX_LISTED_IN_MESSAGE else df.count()
    truncation_note = [f"and {count - len(lines)} more"] if count > len(lines) else []
    return "\n  ".join([f"{count} {description}", *lines, *truncation_note])
