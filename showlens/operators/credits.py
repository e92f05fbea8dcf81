"""Director and writer credits, exploded from the crew dump's list columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.functions.lists import all_items, distinct_items
from showlens.operators.facts import distinct_episodes, deduplicate_titles
from showlens.operators.groups import null_safe_join
from showlens.operators.skew import HotKeys

ROLE_COLUMNS = {"director": "directors", "writer": "writers"}
ROLES = tuple(ROLE_COLUMNS)


def explode_roles(
    df: DataFrame,
    parse_list: Callable[[str], Column] = all_items,
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Explode the two crew list columns into ``role`` and ``person_id`` in a single pass."""
    id_columns = [name for name in df.columns if name not in ROLE_COLUMNS.values()]
    list_columns = [F.col(ROLE_COLUMNS[role]).alias(role) for role in roles]
    by_role = df.unpivot(id_columns, list_columns, "role", "packed")
    return by_role.select(
        *id_columns, "role", F.explode(parse_list("packed")).alias("person_id")
    )


def listed_credits(title_crew: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Return one credit per raw list item, including duplicates and empty items."""
    return explode_roles(
        title_crew.withColumnRenamed("tconst", "episode_id"), all_items, roles
    )


def with_crew_lists(episodes: DataFrame, title_crew: DataFrame) -> DataFrame:
    """Add the raw ``directors`` and ``writers`` lists, dropping episodes with no crew row."""
    crew = deduplicate_titles(title_crew).withColumnRenamed("tconst", "episode_id")
    return episodes.join(crew, "episode_id")


def with_distinct_credits(episodes: DataFrame, title_crew: DataFrame) -> DataFrame:
    """Return each episode row once per role and person. Lists are exploded after the join."""
    return explode_roles(with_crew_lists(episodes, title_crew), distinct_items)


def with_names(
    df: DataFrame,
    people: DataFrame,
    how: str = "inner",
    prolific: HotKeys | None = None,
) -> DataFrame:
    """Add ``person_name`` and ``has_person`` by ``person_id``. Records with a null name match too.

    Pass the result of ``find_hot_person_keys`` as ``prolific`` if ``df`` has unaggregated credits.
    """
    names = people.select(
        F.col("nconst").alias("person_id"),
        F.col("primaryname").alias("person_name"),
        F.lit(True).alias("has_person"),
    )
    joined = null_safe_join(df, names, prolific or ["person_id"], how)
    return joined.withColumn("has_person", F.isnotnull("has_person"))


def find_hot_person_keys(credits: DataFrame) -> HotKeys:
    """Estimate which person IDs have too many credits to join in a single task."""
    return HotKeys.estimated(credits, ["person_id"])


def credit_facts(credits: DataFrame, facts: DataFrame, people: DataFrame) -> DataFrame:
    """Join each credit to its episode's rating and the person's name."""
    joined = with_names(
        credits.join(facts, "episode_id"),
        people,
        prolific=find_hot_person_keys(credits),
    )
    return joined.select(
        "series_id", "episode_id", "role", "person_id", "person_name", "rating", "votes"
    )


def build_credit_facts(credits: DataFrame) -> DataFrame:
    """Return the distinct person IDs credited in either role."""
    return credits.select("person_id").distinct()


def count_credits(credits: DataFrame, *keys: str) -> DataFrame:
    """Count total and per-role credits by person and any extra ``keys``, including duplicates."""
    return credits.groupBy(*keys, "person_id").agg(
        F.count("*").alias("credit_count"),
        *(F.count_if(F.col("role") == role).alias(f"{role}_credits") for role in ROLES),
    )


def directed_and_wrote(title_episode: DataFrame, title_crew: DataFrame) -> DataFrame:
    """Return (episode, person) pairs where the person is credited in both roles."""
    return _compare_roles(title_episode, title_crew, F.array_intersect)


def directed_only(title_episode: DataFrame, title_crew: DataFrame) -> DataFrame:
    """Return (episode, person) pairs where the person is credited as director but not writer."""
    return _compare_roles(title_episode, title_crew, F.array_except)


def _compare_roles(
    title_episode: DataFrame,
    title_crew: DataFrame,
    set_op: Callable[[Column, Column], Column],
) -> DataFrame:
    # Both lists are on the same row, so the set operation avoids shuffling individual credits.
    person_ids = set_op(
        all_items("directors"), F.coalesce(all_items("writers"), F.array())
    )
    crews = with_crew_lists(distinct_episodes(title_episode), title_crew)
    return crews.select("episode_id", F.explode(person_ids).alias("person_id"))
