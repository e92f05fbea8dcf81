"""Detect crew with identical or equivalent names, whom a ranking by name may merge or split."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.operators.credits import with_distinct_credits, with_names
from showlens.operators.facts import SERIES_KEYS, distinct_episodes
from showlens.operators.groups import with_group_aggregates

_SERIES_ROLE_KEYS = (*SERIES_KEYS, "role")


def find_namesakes(
    title_episode: DataFrame, title_crew: DataFrame, people: DataFrame
) -> DataFrame:
    """Find people who share a normalized name within the same series and role.

    ``group_id`` is the lowest person ID in the group. ``merged`` is true if another person has
    exactly the same name, in which case a ranking by name counts them as one.
    """
    credits = with_distinct_credits(distinct_episodes(title_episode), title_crew)
    episode_counts = credits.groupBy(*_SERIES_ROLE_KEYS, "person_id").agg(
        F.count("*").alias("episode_count")
    )
    named_crew = with_names(episode_counts, people).withColumn(
        "look", _normalize_name(F.col("person_name"))
    )
    name_groups = with_group_aggregates(
        named_crew,
        [*_SERIES_ROLE_KEYS, "look"],
        group_id=F.min("person_id"),
        group_size=F.count("*"),
    )
    namesakes = name_groups.filter(F.col("group_size") > 1)
    return with_group_aggregates(
        namesakes, [*_SERIES_ROLE_KEYS, "person_name"], merged=F.count("*") > 1
    ).select(
        *_SERIES_ROLE_KEYS,
        "person_id",
        "person_name",
        "group_id",
        "group_size",
        "merged",
        "episode_count"
    )


def _normalize_name(name: Column) -> Column:
    """Normalize to Unicode NFKC (via a UDF, as Spark lacks it), lowercase, and collapse and trim spaces."""
    nfkc_udf = F.udf(
        lambda text: text and unicodedata.normalize("NFKC", text), useArrow=True
    )
    non_ascii_name = F.when(F.octet_length(name) > F.length(name), name)
    return F.trim(
        F.regexp_replace(F.lower(F.coalesce(nfkc_udf(non_ascii_name), name)), " +", " ")
    )
