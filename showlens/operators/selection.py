"""Filter the dumps to the selected series, preserving all columns and duplicate rows."""

from pyspark.sql import DataFrame

from showlens.operators.groups import salted_join, semi_join
from showlens.operators.screening import split_by_bloom_filter
from showlens.sources.scratch import materialize


def get_requested_series(title_basics: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the title rows for the requested IDs, regardless of start year or title type."""
    candidates, _ = split_by_bloom_filter(title_basics, requests, ["tconst"])
    return candidates.join(requests, "tconst", "left_semi")


def get_series_with_episodes(
    title_basics: DataFrame, title_episode: DataFrame
) -> DataFrame:
    """Return the title rows for every series with at least one episode."""
    parent_ids = title_episode.select("parenttconst").toDF("tconst")
    candidates, _ = split_by_bloom_filter(title_basics, parent_ids, ["tconst"])
    return semi_join(candidates, "tconst", parent_ids, "tconst")


def get_confirmed_series(title_basics: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the title rows that match a request on both ID and start year.

    The year guards against a mistyped ID: such a request gets no episodes and fails the quality gate.
    """
    return title_basics.join(requests, ["tconst", "startyear"], "left_semi")


def get_requested_episodes(
    title_episode: DataFrame, title_basics: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the episodes of the series that match a request on both ID and start year."""
    confirmed_ids = (
        get_confirmed_series(title_basics, requests)
        .select("tconst")
        .toDF("parenttconst")
    )
    confirmed_ids, join_keys = (
        materialize(confirmed_ids, "confirmed"),
        confirmed_ids.columns,
    )
    unconfirmed_ids = materialize(
        title_episode.select(join_keys).subtract(confirmed_ids), "unconfirmed"
    )
    # Only episodes that the Bloom filter flags as possibly unconfirmed need the join.
    maybe_unconfirmed, confirmed = split_by_bloom_filter(
        title_episode, unconfirmed_ids, join_keys
    )
    return confirmed.unionByName(
        salted_join(maybe_unconfirmed, confirmed_ids, join_keys, "left_semi")
    )


def filter_to_episodes(df: DataFrame, title_episode: DataFrame) -> DataFrame:
    """Filter a dump to the rows whose ``tconst`` appears in ``title_episode``."""
    return semi_join(df, "tconst", title_episode, "tconst")


def get_credited_people(name_basics: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the ID and name of every person with at least one credit."""
    return semi_join(
        name_basics.select("nconst", "primaryname"), "nconst", credits, "person_id"
    )
