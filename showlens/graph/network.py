"""Aggregate over each person's distinct collaborators without enumerating large-team edges.

People on the same set of large teams form an equivalence class, identified by its *home* hub. A
home hub covers every class that shares one of those teams, and its sum is computed once for all its
members. Any uncovered edge must come from a small team, and only small-team edges are stored
explicitly, once each. Two partially overlapping large teams therefore need three classes, rather
than an edge count equal to the product of their sizes.

Collaborators get nearby node IDs, and each *page* of consecutive nodes is processed in one task.
Most messages to a node are therefore combined map-side before the shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.concurrency import run_concurrently
from showlens.functions.lists import crew_members
from showlens.operators.groups import (
    null_safe_join,
    salted_join,
    join_in_blocks,
    union_by_name,
    with_group_aggregates,
)
from showlens.operators.pinned import PinnedTable
from showlens.operators.skew import HotKeys
from showlens.sources.scratch import COMPACT_WRITE_OPTIONS, materialize

# Affects only how edges are represented, not which edges exist.
MAX_SMALL_TEAM = 64
NODES_PER_PAGE = 256


def large_team_members(title_crew: DataFrame) -> DataFrame:
    """Materialize the large teams and return their (team, person_id) rows.

    Titles with identical crews share a team. Team IDs are unique but depend on the input layout.
    """
    teams = _extract_teams(title_crew, MAX_SMALL_TEAM + 1).distinct()
    teams = materialize(
        teams.withColumn("team", F.monotonically_increasing_id()), "teams"
    )
    return teams.select("team", F.explode("members").alias("person_id"))


def small_team_pairs(title_crew: DataFrame) -> DataFrame:
    """Return the member pairs (a < b) and ``team`` ID of each title with a small team.

    Team IDs sort by team size, then by a hash of the members.
    """
    size = F.size("members")
    size_bits = MAX_SMALL_TEAM.bit_length() + 1
    fingerprint = F.shiftright(F.xxhash64("members"), size_bits)
    team_id = F.shiftleft(size.cast("long"), 64 - size_bits) + fingerprint
    teams = (
        _extract_teams(title_crew, 2)
        .filter(size <= MAX_SMALL_TEAM)
        .withColumn("team", team_id)
    )
    exploded = teams.select("*", F.posexplode("members").alias("seat", "a"))
    remaining_members = F.slice("members", F.col("seat") + 2, size)
    return exploded.select("a", F.explode(remaining_members).alias("b"), "team")


@dataclass(frozen=True)
class Network:
    """Graph of people with at least one collaborator, which aggregates messages through hubs.

    ``people`` (person_id, node, home) is the node table; home is null for people on no large team.
    ``spokes`` (node, page, hub, weight) holds the weighted edges from nodes to hubs. ``relays``
    (hub, home) maps each class's hub to the home hubs that cover it. A person's neighbor sum is the
    sum of their home hub plus that of a private hub, keyed by their node ID, which adds uncovered
    neighbors and subtracts their own value. Node IDs are non-negative; home hub IDs are negative.

    A spoke into a private hub also carries the hub owner's ``home``. It is flagged ``close`` if the
    owner has no home hub and the source node is on the owner's largest team.
    """

    people: DataFrame
    spokes: DataFrame
    relays: DataFrame
    crowded_homes: HotKeys
    has_homes: bool

    @classmethod
    def of(cls, title_crew: DataFrame) -> "Network":
        pairs = (
            small_team_pairs(title_crew)
            .groupBy("a", "b")
            .agg(F.max("team").alias("team"))
        )
        edges, members = run_concurrently(
            title_crew.sparkSession,
            lambda: materialize(
                pairs.sortWithinPartitions("a", "b"), "links", **COMPACT_WRITE_OPTIONS
            ),
            lambda: large_team_members(title_crew),
        )
        people = materialize(
            _assign_home_hubs(edges, members), "people", **COMPACT_WRITE_OPTIONS
        )
        home_members = people.select("person_id", "home").filter(F.isnotnull("home"))
        team_homes = (
            salted_join(members, home_members, ["person_id"])
            .select("team", "home")
            .distinct()
        )
        relays = materialize(
            _neighboring_classes(materialize(team_homes, "seats")), "relays"
        )
        spokes = materialize(
            _build_spokes(people, edges, relays), "spokes", **COMPACT_WRITE_OPTIONS
        )
        hot_keys = HotKeys.estimated(home_members, ["home"])
        spokes = spokes.withColumn("page", _page_id())
        return cls(people.drop("team"), spokes, relays, hot_keys, not relays.isEmpty())

    def home_sums(self, messages: DataFrame, *group_keys: str) -> DataFrame:
        """Sum (hub, value) messages by ``home`` and any additional grouping keys."""
        total = F.sum("value").alias("value")
        class_sums = (
            messages.filter(F.col("hub") < 0).groupBy("hub", *group_keys).agg(total)
        )
        return (
            class_sums.join(self.relays, "hub").groupBy("home", *group_keys).agg(total)
        )

    def to_residents(self, home_values: DataFrame) -> DataFrame:
        """Fan out each home hub's rows to every ``node`` assigned to it."""
        home_members = self.people.select("node", "home").filter(F.isnotnull("home"))
        return null_safe_join(home_members, home_values, self.crowded_homes)

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Aggregate (hub, value) messages into one (node, value) sum per person."""
        received = messages.filter(F.col("hub") >= 0).select(
            F.col("hub").alias("node"), "value"
        )
        if self.has_homes:
            received = union_by_name(
                [received, self.to_residents(self.home_sums(messages))]
            )
        return received.groupBy("node").agg(F.sum("value").alias("value"))

    def with_collaborators(self) -> DataFrame:
        """Return ``people`` with each person's number of distinct ``collaborators``."""
        degrees = self.deliver(self.spokes.withColumnRenamed("weight", "value"))
        return self.people.join(
            degrees.withColumnRenamed("value", "collaborators"), "node"
        )


def pack_into_pages(df: DataFrame, column: str) -> DataFrame:
    """Collect a column into one array per page, in node order. Requires exactly one row per node."""
    values = F.sort_array(F.collect_list(F.struct("node", column)))[column]
    # Repartition explicitly to shuffle raw rows, which are smaller than partially aggregated lists.
    by_page = df.select(_page_id().alias("page"), "node", column).repartition("page")
    return by_page.groupBy("page").agg(values.alias(column))


def join_node_values(spokes: PinnedTable, pages: DataFrame, column: str) -> DataFrame:
    """Join each spoke to its node's value in a column built by ``pack_into_pages``."""
    value = F.get(column, (F.col("node") % NODES_PER_PAGE).cast("int"))
    return spokes.join(pages).withColumn(column, value)


def _page_id() -> Column:
    return F.expr(f"node div {NODES_PER_PAGE}")


def _extract_teams(title_crew: DataFrame, min_size: int) -> DataFrame:
    """Return the sorted ``members`` of each title with at least ``min_size`` crew members."""
    has_min_length = (
        F.octet_length(F.concat_ws(",", "directors", "writers")) >= 2 * min_size - 1
    )
    # Wrapping the array in explode() stops Spark from re-parsing the lists for each predicate.
    members = F.explode(F.array(F.sort_array(crew_members()))).alias("members")
    return (
        title_crew.filter(has_min_length)
        .select(members)
        .filter(F.size("members") >= min_size)
    )


def _assign_home_hubs(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return (person_id, node, home, team), where ``team`` is the person's largest small team."""
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("person_id"), "a", "team"
    )
    # Identify each set of large teams by a 128-bit hash, since the full list could be very long.
    is_large = F.isnotnull("large")
    hashes = [
        F.bit_xor(F.when(is_large, F.xxhash64("large", F.lit(seed)))) for seed in (0, 1)
    ]
    people = (
        union_by_name([endpoints, members.withColumnRenamed("team", "large")])
        .groupBy("person_id")
        .agg(
            F.max("team").alias("team"),
            F.when(F.bool_or(is_large), F.struct(*hashes)).alias("large_teams"),
            F.coalesce(F.min("a"), "person_id").alias("via"),
        )
    )
    people = materialize(
        _assign_node_ids(materialize(people, "people", **COMPACT_WRITE_OPTIONS)),
        "people",
        **COMPACT_WRITE_OPTIONS,
    )
    has_large_team = F.isnotnull("large_teams")
    home_members = with_group_aggregates(
        people.filter(has_large_team), ["large_teams"], home=-1 - F.min("node")
    )
    return union_by_name([home_members, people.filter(~has_large_team)]).select(
        "person_id", "node", "home", "team"
    )


def _assign_node_ids(people: DataFrame) -> DataFrame:
    """Assign consecutive node IDs to people who share an anchor, to improve data locality.

    The anchor is found by following the lowest-ID collaborator pointer (``via``) twice.
    """
    anchors = people.select("person_id", "via").toDF("via", "anchor")
    sort_cols = ["anchor", "via", "person_id"]
    partitioned = salted_join(people, anchors, ["via"]).repartitionByRange(*sort_cols)
    ordered = partitioned.sortWithinPartitions(*sort_cols).drop("anchor", "via")
    return ordered.withColumn("node", F.monotonically_increasing_id())


def _neighboring_classes(team_homes: DataFrame) -> DataFrame:
    """Return the (hub, home) pairs of classes that share a large team, including self-pairs."""
    pairs = join_in_blocks(team_homes.toDF("team", "hub"), team_homes, ["team"], "home")
    return pairs.select("hub", "home").distinct()


def _build_spokes(people: DataFrame, edges: DataFrame, relays: DataFrame) -> DataFrame:
    node_edges = edges
    for endpoint in ("a", "b"):
        node_lookup = people.toDF(
            endpoint, f"node_{endpoint}", f"home_{endpoint}", "largest"
        )
        is_close = F.isnull(f"home_{endpoint}") & (F.col("team") == F.col("largest"))
        node_edges = null_safe_join(
            node_edges, node_lookup, HotKeys.estimated(edges, [endpoint])
        )
        node_edges = node_edges.withColumn(f"close_{endpoint}", is_close).drop(
            endpoint, "largest"
        )
    node_edges = materialize(node_edges.drop("team"), "links", **COMPACT_WRITE_OPTIONS)

    both_have_home = F.isnotnull("home_a") & F.isnotnull("home_b")
    covered = relays.toDF("home_a", "home_b")
    uncovered = null_safe_join(
        node_edges.filter(both_have_home), covered, covered.columns, "left_anti"
    )
    both_directions = [
        f"struct(node_{dst} AS hub, node_{src} AS node, home_{dst} AS home, close_{dst} AS close)"
        for dst, src in ("ab", "ba")
    ]
    explicit_edges = union_by_name([node_edges.filter(~both_have_home), uncovered])
    has_home = F.isnotnull("home")
    self_loop_cols = {
        "hub": F.col("node"),
        "weight": -has_home.cast("int"),
        "close": ~has_home,
    }
    return union_by_name(
        [
            explicit_edges.select(
                F.inline(F.array(*map(F.expr, both_directions))),
                F.lit(1).alias("weight"),
            ),
            people.filter(has_home).selectExpr("home AS hub", "node", "1 AS weight"),
            people.select("node", "home").withColumns(self_loop_cols),
        ]
    )
