"""Set overlap joins: writer pairs that share episodes, and series pairs that share crew members.

Both jobs are exact, and both use prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): if two
sets must share k items, they still share one after each drops its k - 1 most frequent items.
A one-off list of a thousand writers, or a person credited on every series, thus produces no pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showlens.functions.lists import crew_members, distinct_items
from showlens.functions.measures import EPSILON, mean_from_tenths, to_tenths
from showlens.operators.credits import with_crew_lists
from showlens.operators.facts import SERIES_KEYS, distinct_episodes
from showlens.operators.groups import (
    null_safe_join,
    salted_join,
    join_in_blocks,
    top_n_per_group,
    with_group_aggregates,
)
from showlens.operators.ordered import group_size, with_window_measures, row_number
from showlens.operators.people import MIN_EPISODES
from showlens.sources.scratch import materialize

WRITERS_PER_BLOCK = 128
# A person on more series than this is not a selective join key, so two shared people are required.
MAX_RARE_SERIES = 32
# Two-person keys need a row per pair of crew members, which only pays off up to this crew size.
MAX_PAIRED_CREW = 24


def writing_partners(
    rated_facts: DataFrame, title_crew: DataFrame, min_episodes: int = MIN_EPISODES
) -> DataFrame:
    """Return writer pairs sharing at least ``min_episodes`` in a series, with their average rating.

    A pair is ``inseparable`` if neither wrote an episode of the series without the other.
    """
    memberships = materialize(
        _team_memberships(rated_facts, title_crew), "writing-teams"
    )
    writers = materialize(_regular_writers(memberships, min_episodes), "writers")
    pairs = _pairs_from_retained_teams(memberships, writers)
    for side in "ab":
        renamed = writers.toDF(
            *SERIES_KEYS, f"writer_{side}", f"total_{side}", f"aside_{side}"
        )
        pairs = null_safe_join(pairs, renamed, [*SERIES_KEYS, f"writer_{side}"])

    # Add back each team that was pruned for one writer if the other is also a member.
    other_writer = F.when(F.array_contains("aside_a", F.col("team")), F.col("writer_b"))
    lookups = pairs.withColumn(
        "team", F.explode_outer(F.array_union("aside_a", "aside_b"))
    )
    lookups = lookups.withColumn("writer", other_writer.otherwise(F.col("writer_a")))
    joint_episodes = F.max("joint") + F.zeroifnull(F.sum("episodes"))
    joint_tenths = F.max("joint_tenths") + F.zeroifnull(F.sum("tenths"))
    return (
        null_safe_join(
            lookups, memberships.drop(*SERIES_KEYS), ["team", "writer"], "left"
        )
        .groupBy(*SERIES_KEYS, "writer_a", "writer_b")
        .agg(
            joint_episodes.alias("episode_count"),
            mean_from_tenths(joint_tenths, joint_episodes).alias("avg_rating"),
            (F.max(F.greatest("total_a", "total_b")) == joint_episodes).alias(
                "inseparable"
            ),
        )
        .filter(F.col("episode_count") >= min_episodes)
    )


def _team_memberships(rated_facts: DataFrame, title_crew: DataFrame) -> DataFrame:
    """Return one row per writer and team: a distinct set of episode writers within a series."""
    teams = (
        with_crew_lists(rated_facts, title_crew)
        .groupBy(*SERIES_KEYS, F.sort_array(distinct_items("writers")).alias("members"))
        .agg(F.count("*").alias("episodes"), F.sum(to_tenths()).alias("tenths"))
        .withColumns(
            {"team": F.monotonically_increasing_id(), "crowd": F.size("members")}
        )
    )
    return teams.withColumn("writer", F.explode("members")).drop("members")


def _regular_writers(memberships: DataFrame, min_episodes: int) -> DataFrame:
    """Return writers with at least ``min_episodes`` in a series, and their episode ``total``.

    ``aside`` lists the teams pruned by prefix filtering: the writer's largest teams, for as long
    as their cumulative episode count stays below ``min_episodes``.
    """
    keys = [*SERIES_KEYS, "writer"]
    largest_first = [F.desc("crowd"), "team"]
    running_total = F.sum("episodes").over(
        Window.partitionBy(*keys).orderBy(*largest_first)
    )
    pruned_teams = (
        top_n_per_group(memberships, keys, largest_first, min_episodes - 1)
        .withColumn("so_far", running_total)
        .filter(F.col("so_far") < min_episodes)
        .groupBy(*keys)
        .agg(F.collect_list("team").alias("aside"))
    )
    totals = memberships.groupBy(*keys).agg(F.sum("episodes").alias("total"))
    regulars = totals.filter(F.col("total") >= min_episodes).join(
        pruned_teams, keys, "left"
    )
    return regulars.withColumn("aside", F.coalesce("aside", F.array()))


def _pairs_from_retained_teams(memberships: DataFrame, writers: DataFrame) -> DataFrame:
    """Return writer pairs sharing teams pruned for neither writer, with totals over those teams."""
    retained = salted_join(memberships, writers, [*SERIES_KEYS, "writer"]).filter(
        ~F.array_contains("aside", F.col("team"))
    )
    # A large recurring team produces many true pairs, so generate them in blocks.
    num_blocks = F.ceil(F.col("crowd") / WRITERS_PER_BLOCK)
    block = F.pmod(F.xxhash64("writer"), num_blocks).alias("block")
    partners = retained.select("team", block, F.col("writer").alias("writer_b"))
    return (
        retained.withColumnRenamed("writer", "writer_a")
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .join(partners, ["team", "block"])
        .filter(F.col("writer_a") < F.col("writer_b"))
        .groupBy(*SERIES_KEYS, "writer_a", "writer_b")
        .agg(F.sum("episodes").alias("joint"), F.sum("tenths").alias("joint_tenths"))
    )


def similar_series_by_crew(
    title_crew: DataFrame,
    title_episode: DataFrame,
    min_jaccard: float = 0.5,
    min_people: int = 5,
) -> DataFrame:
    """Return series pairs whose episode crews have Jaccard similarity >= ``min_jaccard``."""
    crews = materialize(
        with_crew_lists(distinct_episodes(title_episode), title_crew)
        .select(*SERIES_KEYS, F.explode(crew_members()).alias("person_id"))
        .distinct(),
        "series-crews",
    )
    candidates = materialize(
        find_candidate_series_pairs(crews, min_jaccard, min_people), "candidates"
    )
    members = crews.toDF("smaller", "person_id")
    smaller_crew = join_in_blocks(candidates, members, ["smaller"], "person_id")
    overlap = F.count("*")
    return (
        smaller_crew.join(
            crews.toDF("larger", "person_id"), ["larger", "person_id"], "left_semi"
        )
        .groupBy(
            F.least("smaller", "larger").alias("series_a"),
            F.greatest("smaller", "larger").alias("series_b"),
        )
        .agg(
            overlap.alias("shared_people"),
            (overlap / (F.max("sizes") - overlap)).alias("jaccard"),
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )


def find_candidate_series_pairs(
    crews: DataFrame, min_jaccard: float, min_people: int
) -> DataFrame:
    """Return candidate (smaller, larger) series pairs using prefix and positional filtering.

    With each crew sorted rarest person first, the suffix from the first shared person bounds the
    overlap. If that person is common and the smaller crew is small, the bound must also hold from
    the next shared person.
    """
    ranked = with_window_measures(
        with_group_aggregates(crews, ["person_id"], series_count=F.count("*")),
        SERIES_KEYS,
        ["series_count", "person_id"],
        nth=row_number(),
        size=group_size(),
    )
    size = F.col("size")
    max_overlap = F.col("room")
    threshold = min_jaccard - EPSILON
    # A matching pair's overlap is at least this fraction of the sum of its two crew sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    eligible = ranked.filter((size >= min_people) & (F.col("series_count") > 1))
    is_common = (F.col("series_count") > MAX_RARE_SERIES) & F.lit(
        threshold * min_people > 1
    )
    suffix_len = (size - F.col("nth") + 1).alias("room")
    prefixes = eligible.select(
        "person_id", *SERIES_KEYS, size, suffix_len, is_common.alias("common")
    )
    prefixes = materialize(
        prefixes.filter(max_overlap + 1 >= threshold * size), "prefixes"
    )
    first_members = prefixes.filter(max_overlap >= threshold * size)

    can_pair = F.col("common") & (size * threshold <= MAX_PAIRED_CREW)
    second_members = prefixes.filter(can_pair).select(
        *SERIES_KEYS, "person_id", max_overlap + 1
    )
    pair_tokens = (
        first_members.filter(can_pair)
        .withColumnRenamed("room", "first_room")
        .join(second_members.toDF(*SERIES_KEYS, "second", "room"), "series_id")
        .filter(max_overlap <= F.col("first_room"))
        .drop("first_room")
    )
    # Represent a single-person token as that person paired with themselves.
    single_tokens = first_members.withColumn("second", F.col("person_id"))
    tokens = materialize(single_tokens.unionByName(pair_tokens), "tokens")
    needs_pair = F.col("common") & (size <= MAX_PAIRED_CREW)
    is_pair = F.col("second") != F.col("person_id")
    smaller = tokens.filter(
        (max_overlap >= 2 * min_overlap_ratio * size) & (is_pair == needs_pair)
    )
    larger = tokens.drop("common").withColumnsRenamed(
        {"series_id": "larger", "size": "larger_size", "room": "larger_room"}
    )
    return (
        join_in_blocks(smaller, larger, ["person_id", "second"], "larger")
        .withColumnRenamed("series_id", "smaller")
        .withColumn("sizes", size + F.col("larger_size"))
        .filter(F.struct("size", "smaller") < F.struct("larger_size", "larger"))
        .filter(F.least("room", "larger_room") >= min_overlap_ratio * F.col("sizes"))
        .select("smaller", "larger", "sizes")
        .distinct()
    )
