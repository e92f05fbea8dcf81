"""Degrees of separation, computed by breadth-first search.

A hop follows a small-team edge, or passes through a large-team node to all of its members.
The search runs in phases: the edge table is shuffled once per phase, and after that only the
frontier is shuffled. Each phase is twice as long as the previous one and prunes visited nodes, so
a long tail of small frontiers avoids full scans and frequent shuffles of the catalog.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.functions.lists import crew_members
from showlens.graph.network import large_team_members, small_team_pairs
from showlens.operators.facts import deduplicate_titles
from showlens.operators.groups import salted_join, union_by_name
from showlens.operators.pinned import PinnedTable
from showlens.sources.folders import Folder
from showlens.sources.scratch import (
    LoopState,
    materialize,
    materialize_job_result,
    scratch_folder,
    write_and_read,
)

# More hops per checkpoint mean fewer writes, but more recomputation after a failure.
HOPS_PER_SAVE = 4
# People and large teams are both nodes. Team IDs use a prefix that cannot occur in a person ID.
_TEAM = ","


def crew_distance(title_crew: DataFrame, source_id: str | None = None) -> DataFrame:
    """Return each person's shortest distance to the source in ``hops``, or null if unreachable.

    The source defaults to the person with the most titles.
    """
    crews = materialize(deduplicate_titles(title_crew).drop("tconst"), "crews")
    credits = crews.select(F.explode(crew_members()).alias("person_id"))
    people = materialize(
        credits.groupBy("person_id").agg(F.count("*").alias("titles")), "people"
    )
    if source_id is None:
        most_credited = people.orderBy(F.desc("titles"), "person_id").first()
        source_id = most_credited.person_id if most_credited else None
    source = F.lit(source_id).cast("string")
    start = crews.sparkSession.range(1).select(
        source.alias("node"), F.col("id").alias("hops")
    )
    distances = materialize_job_result(
        start.sparkSession, "hops", lambda: _breadth_first_search(start, crews, people)
    )
    all_distances = people.join(distances, "person_id", "left")
    return all_distances.select("person_id", source.alias("source_id"), "hops")


def _breadth_first_search(
    frontier: DataFrame, crews: DataFrame, people: DataFrame
) -> DataFrame:
    """Return (person_id, hops) for every reachable person."""
    visited_dir = scratch_folder(frontier.sparkSession, "visited")
    edge_state = LoopState("moves")
    members = large_team_members(crews).withColumn(
        "team", F.concat(F.lit(_TEAM), "team")
    )
    edges = edge_state.save(_build_traversal_edges(crews, people, members))
    depth = 0
    team_members = None if members.isEmpty() else members.toDF("node", "member")
    for phase in count(1):
        with PinnedTable(edges, "node") as pinned_edges:
            for _ in range(2**phase):
                distances = _expand_frontier(
                    frontier, pinned_edges, team_members, depth
                )
                checkpoint = write_and_read(distances, visited_dir / str(depth))
                depth += HOPS_PER_SAVE
                if checkpoint.filter(F.col("hops") == depth).isEmpty():
                    return (
                        _read_visited_nodes(visited_dir)
                        .distinct()
                        .toDF("person_id", "hops")
                    )
                # The graph is undirected, so a hop can only revisit the last two levels.
                frontier = checkpoint.filter(F.col("hops") >= depth - 1)
        visited = _read_visited_nodes(visited_dir).filter(F.col("hops") < depth - 1)
        edges = edge_state.save(salted_join(edges, visited, ["node"], "left_anti"))


def _build_traversal_edges(
    crews: DataFrame, people: DataFrame, members: DataFrame
) -> DataFrame:
    """Build (node, next) edges: bidirectional small-team, person-to-large-team and self-loops."""
    pairs = small_team_pairs(crews).select("a", "b").distinct()
    both_directions = (
        "inline(array(struct(a AS node, b AS next), struct(b AS node, a AS next)))"
    )
    return union_by_name(
        [
            pairs.selectExpr(both_directions),
            members.selectExpr("person_id AS node", "team AS next"),
            people.selectExpr("person_id AS node", "person_id AS next"),
        ]
    )


def _expand_frontier(
    distances: DataFrame, edges: PinnedTable, team_members: DataFrame | None, depth: int
) -> DataFrame:
    """Extend ``distances`` with the people up to ``HOPS_PER_SAVE`` hops beyond ``depth``."""
    is_neighbor = F.col("node") != F.col("next")
    for hop in range(depth, depth + HOPS_PER_SAVE):
        distances = (
            edges.join(distances)
            .filter(~is_neighbor | (F.col("hops") == hop))
            .groupBy(F.col("next").alias("node"))
            .agg(F.min(F.col("hops") + is_neighbor.cast("long")).alias("hops"))
        )
        if team_members is not None:
            distances = (
                distances.join(team_members, "node", "left")
                .groupBy(F.coalesce("member", "node").alias("node"))
                .agg(F.min("hops").alias("hops"))
            )
    return distances


def _read_visited_nodes(folder: Folder) -> DataFrame:
    """Read all checkpoints in one scan. The last two levels of each are duplicated in the next."""
    return folder.spark.read.option("recursiveFileLookup", True).parquet(folder.path)
