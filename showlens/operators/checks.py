"""Table-level data quality checks that return ``CHECK_RESULT_COLUMNS`` and a ``message``.

Checks only report results. To fail a job, pass the results to ``enforce_checks``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.functions.rules import (
    LOW_VOTES_THRESHOLD,
    is_rating_out_of_range,
    has_invalid_votes,
    has_low_votes,
)
from showlens.operators.credits import build_credit_facts
from showlens.operators.groups import union_by_name

log = logging.getLogger(__name__)

# Maps each fact check to its violation count column in ``count_fact_violations``.
HARD_FACT_CHECKS = {
    "rating_range": "bad_ratings",
    "unique_episodes": "surplus_rows",
    "positive_votes": "bad_votes",
}
FACT_WARNINGS = {"low_votes": "low_vote_episodes"}
FACT_CHECKS = HARD_FACT_CHECKS | FACT_WARNINGS

CHECK_RESULT_COLUMNS = ("check_name", "severity", "violations", "passed")


class ValidationError(Exception):
    """Raised when a hard check fails. The message is a summary; ``failures`` has every failure."""

    def __init__(self, message: str, failures: DataFrame):
        super().__init__(message)
        self.failures = failures


def count_fact_violations(
    facts: DataFrame,
    keys: Sequence[str] = (),
    low_votes_threshold: int = LOW_VOTES_THRESHOLD,
) -> DataFrame:
    """Count fact rows and violations of each rule in one pass, optionally grouped by ``keys``."""
    return facts.groupBy(*keys).agg(
        F.count("*").alias("fact_rows"),
        F.count_if(is_rating_out_of_range()).alias("bad_ratings"),
        (F.count("*") - F.count_distinct("episode_id")).alias("surplus_rows"),
        F.count_if(has_invalid_votes()).alias("bad_votes"),
        F.count_if(has_low_votes(threshold=low_votes_threshold)).alias(
            "low_vote_episodes"
        ),
    )


def violation_message(check_name: str) -> Column:
    """Format a check's violation count for a row of ``count_fact_violations``."""
    if check_name == "unique_episodes":
        distinct_count = F.col("fact_rows") - F.col("surplus_rows")
        return F.format_string(
            "%d rows for %d distinct episodes", "fact_rows", distinct_count
        )
    return F.format_string("%d row(s)", FACT_CHECKS[check_name])


def check_facts(facts: DataFrame, *check_names: str) -> DataFrame:
    """Evaluate the named ``FACT_CHECKS``, or all of them if no names are given."""
    return _explode_check_results(
        count_fact_violations(facts),
        *map(_fact_check_result, check_names or FACT_CHECKS),
    )


def check_cardinality(
    series: DataFrame, episodes: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Report which of the three inputs and the fact table are empty, as a hard check.

    ``ratings`` must hold only the episodes' ratings. At most one row is read from each table.
    """
    tables = {"series_rows": series, "episode_rows": episodes, "fact_rows": ratings}
    counts = [_non_empty_flag(table, name) for name, table in tables.items()]
    return _explode_check_results(_combine_counts(counts), _cardinality_check_result())


def check_credits_resolve(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Count distinct credited people (not credits) with no name record, as a hard check."""
    return _explode_check_results(
        _count_unresolved_people(credits, people), _credits_check_result()
    )


def catalog_checks(
    series: DataFrame,
    episodes: DataFrame,
    facts: DataFrame,
    credits: DataFrame,
    people: DataFrame,
) -> DataFrame:
    """Evaluate all hard checks and the low-vote warning in a single pass over the facts."""
    counts = [
        count_fact_violations(facts),
        _non_empty_flag(series, "series_rows"),
        _non_empty_flag(episodes, "episode_rows"),
        _count_unresolved_people(credits, people),
    ]
    checks = [
        *map(_fact_check_result, FACT_CHECKS),
        _cardinality_check_result(),
        _credits_check_result(),
    ]
    return _explode_check_results(_combine_counts(counts), *checks)


def enforce_checks(results: DataFrame) -> None:
    """Raise one error describing every failed hard check; if there is none, log the warnings."""
    messages: dict[str, list[str]] = {"hard": [], "warning": []}
    failed = results.filter(~F.col("passed"))
    for check in sorted(failed.collect()):
        messages[check.severity].append(f"{check.check_name}: {check.message}")
    if messages["hard"]:
        raise ValidationError(
            "; ".join(messages["hard"]), failed.filter("severity = 'hard'")
        )
    for message in messages["warning"]:
        log.warning(message)


def _fact_check_result(name: str) -> Column:
    return _build_check_result(name, F.col(FACT_CHECKS[name]), violation_message(name))


def _cardinality_check_result() -> Column:
    # Episode ratings are empty if and only if the facts are, so both use the same count.
    count_columns = {
        "series": "series_rows",
        "episodes": "episode_rows",
        "ratings": "fact_rows",
        "facts": "fact_rows",
    }
    empty_tables = F.array_compact(
        F.array(
            *(
                F.when(F.col(column) == 0, name)
                for name, column in count_columns.items()
            )
        )
    )
    message = F.concat(F.lit("no rows in "), F.array_join(empty_tables, ", "))
    return _build_check_result("cardinality", F.size(empty_tables), message)


def _credits_check_result() -> Column:
    message = F.format_string("%d person(s) without a name record", "unresolved_people")
    return _build_check_result("credits_resolve", F.col("unresolved_people"), message)


def _build_check_result(name: str, violations: Column, message: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit("warning" if name in FACT_WARNINGS else "hard").alias("severity"),
        violations.cast("long").alias("violations"),
        (violations == 0).alias("passed"),
        F.when(violations > 0, message).alias("message"),
    )


def _non_empty_flag(table: DataFrame, name: str) -> DataFrame:
    return table.limit(1).agg(F.count("*").alias(name))


def _count_unresolved_people(credits: DataFrame, people: DataFrame) -> DataFrame:
    unresolved = build_credit_facts(credits).join(
        people, F.col("person_id") == F.col("nconst"), "left_anti"
    )
    return unresolved.agg(F.count("*").alias("unresolved_people"))


def _combine_counts(counts: Sequence[DataFrame]) -> DataFrame:
    """Merge single-row DataFrames into one row."""
    combined = union_by_name(counts)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def _explode_check_results(counts: DataFrame, *check_results: Column) -> DataFrame:
    return counts.select(F.inline(F.array(*check_results)))
