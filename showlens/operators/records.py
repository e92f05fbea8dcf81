"""Denormalized episode records that consumers can query without joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.functions.lists import distinct_items
from showlens.operators.credits import ROLE_COLUMNS, find_hot_person_keys, with_names
from showlens.operators.facts import as_ratings, build_episode_guide, deduplicate_titles
from showlens.operators.selection import filter_to_episodes
from showlens.sources.catalog import Source
from showlens.sources.scratch import materialize

_CREW_ARRAY_FIELDS = {"ids": "person_id", "names": "person_name"}


def build_episode_records(source: Source) -> DataFrame:
    """Build one record per episode with titles, rating, votes, and crew IDs and names in credit order.

    Name arrays align with ID arrays, with null for unknown names. An episode without a crew has
    empty arrays.
    """
    crews = _collect_crew_arrays(
        filter_to_episodes(source.title_crew, source.title_episode), source.name_basics
    )
    records = (
        build_episode_guide(
            deduplicate_titles(source.title_episode), source.title_basics
        )
        .join(
            as_ratings(deduplicate_titles(source.title_ratings)), "episode_id", "left"
        )
        .join(crews, "episode_id", "left")
    )
    return records.withColumns(
        {name: F.coalesce(name, F.array()) for name in crews.columns[1:]}
    )


def _collect_crew_arrays(title_crew: DataFrame, people: DataFrame) -> DataFrame:
    role_columns = [F.col(column).alias(role) for role, column in ROLE_COLUMNS.items()]
    credits = (
        deduplicate_titles(title_crew)
        .unpivot("tconst", role_columns, "role", "packed")
        .select(
            F.col("tconst").alias("episode_id"),
            "role",
            F.posexplode(distinct_items("packed")).alias("place", "person_id"),
        )
    )
    credits = materialize(credits, "credits")

    def collect_sorted_credits(role: str) -> Column:
        credit = F.when(
            F.col("role") == role, F.struct("place", *_CREW_ARRAY_FIELDS.values())
        )
        return F.sort_array(F.collect_list(credit))

    array_columns = [
        collect_sorted_credits(role)[field].alias(f"{role}_{suffix}")
        for role in ROLE_COLUMNS
        for suffix, field in _CREW_ARRAY_FIELDS.items()
    ]
    named_credits = with_names(credits, people, "left", find_hot_person_keys(credits))
    return named_credits.groupBy("episode_id").agg(*array_columns)
