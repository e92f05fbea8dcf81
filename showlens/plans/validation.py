"""Validate a catalog as a whole or per series, recording every failure and warning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.functions.rules import LOW_VOTES_THRESHOLD
from showlens.operators import checks, gates, selection
from showlens.operators.credits import listed_credits, explode_roles, with_crew_lists
from showlens.operators.facts import SERIES_KEYS, distinct_episodes, episode_facts
from showlens.operators.groups import salted_join, union_by_name
from showlens.operators.ordered import with_window_measures, row_number
from showlens.sources.catalog import Source
from showlens.sources.scratch import materialize

# One template per check, in log order. The format arguments are subject, found and expected.
MESSAGE_TEMPLATES = {
    "rating_range": "%2$d fact(s) rated outside 1 to 10",
    "unique_episodes": "%2$d facts for %3$d distinct episodes",
    "positive_votes": "%2$d fact(s) without a positive vote count",
    "cardinality": "the %1$s table has no row for the series",
    "low_votes": "%1$s has %2$d votes, fewer than %3$d",
    "credits_resolve": "%2$d credited person(s) without a name record",
}


def check_catalog(source: Source) -> DataFrame:
    """Run every check on the whole catalog, regardless of which series were requested."""
    episodes = source.title_episode
    return checks.catalog_checks(
        selection.get_series_with_episodes(source.title_basics, episodes),
        episodes,
        episode_facts(episodes, source.title_ratings),
        listed_credits(selection.filter_to_episodes(source.title_crew, episodes)),
        source.name_basics,
    )


def validation_log(
    source: Source, requests: DataFrame, vote_threshold: int = LOW_VOTES_THRESHOLD
) -> DataFrame:
    """Return one row per failed check and per low-vote episode, numbered within each series.

    The low-vote and credit checks apply only to series that pass the four fact checks.
    """
    episodes = selection.get_requested_episodes(
        source.title_episode, source.title_basics, requests
    )
    episodes = materialize(episodes, "episodes")
    facts = materialize(episode_facts(episodes, source.title_ratings), "facts")
    series = selection.get_requested_series(source.title_basics, requests)
    fact_gate = gates.evaluate_fact_gate(
        requests, series, gates.compute_series_quality_counts(episodes, facts)
    )
    fact_gate = materialize(fact_gate, "gate")

    passed_series = fact_gate.filter("passed").select(*SERIES_KEYS)
    low_vote_facts = salted_join(
        gates.low_vote_warnings(facts, vote_threshold),
        passed_series,
        SERIES_KEYS,
        "left_semi",
    )
    credits = explode_roles(
        with_crew_lists(distinct_episodes(episodes), source.title_crew)
    )
    crew_gate = gates.evaluate_crew_gate(episodes, credits, source.name_basics).join(
        passed_series, "series_id"
    )
    entries_by_check = {
        "rating_range": fact_gate.filter("bad_ratings > 0").selectExpr(
            *SERIES_KEYS, "bad_ratings AS found"
        ),
        "unique_episodes": fact_gate.filter("surplus_rows > 0").selectExpr(
            *SERIES_KEYS, "fact_rows AS found", "fact_rows - surplus_rows AS expected"
        ),
        "positive_votes": fact_gate.filter("bad_votes > 0").selectExpr(
            *SERIES_KEYS, "bad_votes AS found"
        ),
        "cardinality": fact_gate.selectExpr(
            *SERIES_KEYS, "empty_table AS subject"
        ).dropna(),
        "low_votes": low_vote_facts.withColumn(
            "expected", F.lit(vote_threshold)
        ).withColumnsRenamed({"episode_id": "subject", "votes": "found"}),
        "credits_resolve": crew_gate.filter("NOT passed").selectExpr(
            *SERIES_KEYS, "unresolved_people AS found"
        ),
    }
    log_df = union_by_name(
        [
            df.withColumn("check_name", F.lit(name))
            for name, df in entries_by_check.items()
        ]
    )
    check_order = F.array_position(F.lit(list(MESSAGE_TEMPLATES)), F.col("check_name"))
    format_cols = ("subject", "found", "expected")
    messages = [
        F.when(F.col("check_name") == name, F.format_string(template, *format_cols))
        for name, template in MESSAGE_TEMPLATES.items()
    ]
    return with_window_measures(
        log_df, SERIES_KEYS, [check_order, "found", "subject"], entry_no=row_number()
    ).select(
        *SERIES_KEYS,
        "entry_no",
        "check_name",
        F.when(F.col("check_name") == "low_votes", "warning")
        .otherwise("hard")
        .alias("severity"),
        *("subject", "season", "episode", "found", "expected"),
        F.coalesce(*messages).alias("message"),
    )


def enforce_validation_log(log_df: DataFrame) -> None:
    """Log sample warnings from a materialized log and raise ``ValidationError`` on hard failures."""
    renamed_df = log_df.withColumnsRenamed({"subject": "episode_id", "found": "votes"})
    gates.log_low_vote_warnings(renamed_df.filter(F.col("severity") == "warning"))
    entry = F.struct(
        "entry_no", F.concat_ws(": ", "check_name", "message").alias("text")
    )
    failures = F.array_join(F.sort_array(F.collect_list(entry))["text"], "; ").alias(
        "failures"
    )
    gates.raise_on_failures(
        log_df.filter(F.col("severity") == "hard").groupBy(*SERIES_KEYS).agg(failures)
    )
