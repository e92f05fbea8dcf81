"""Community detection on the collaboration graph of directors and writers.

Initial communities group people by main series and connected component. People then move to
neighboring communities as in the first phase of the Louvain method (Blondel et al., 2008). An
iteration is accepted only if it increases modularity, so the result is never worse than the start.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.concurrency import run_concurrently
from showlens.functions.lists import crew_members
from showlens.graph.components import component_labels, assign_group_ids
from showlens.graph.network import Network, pack_into_pages, join_node_values
from showlens.operators.credits import with_crew_lists
from showlens.operators.facts import distinct_episodes
from showlens.operators.groups import (
    null_safe_join,
    union_by_name,
    top_n_per_group,
    with_group_aggregates,
)
from showlens.operators.pinned import PinnedTable
from showlens.operators.skew import HotKeys
from showlens.sources.scratch import COMPACT_WRITE_OPTIONS, LoopState, materialize

_PERSON_COLUMNS = ("person_id", "node", "collaborators")


def detect_crew_communities(
    title_crew: DataFrame, title_episode: DataFrame, min_gain: float = 0.005
) -> DataFrame:
    """Return the community ID and size for each person with a collaborator on an episode.

    The community ID is its lowest person_id. Stops once an iteration improves modularity by no more
    than ``min_gain``. All decisions are based on IDs and integer sums, so the result is
    deterministic regardless of row order or partitioning.
    """
    episodes = distinct_episodes(title_episode).select("episode_id", "series_id")
    # Co-locate each series' crews so that duplicate edges and credits are shuffled only once.
    crews = with_crew_lists(episodes, title_crew).withColumn(
        "source", F.spark_partition_id()
    )
    crews = crews.repartitionByRange("series_id", "source").drop("episode_id", "source")
    crews = materialize(
        crews.sortWithinPartitions("series_id"), "crews", **COMPACT_WRITE_OPTIONS
    )
    network, components = run_concurrently(
        crews.sparkSession, lambda: Network.of(crews), lambda: component_labels(crews)
    )
    state = LoopState("circles")
    communities = state.save(_init_communities(network, crews, components))
    total_degree = communities.agg(F.sum("collaborators")).first()[0]

    # Connected components are the baseline, and their modularity is at least 0.
    prev_modularity, label_col = 0, "circle"
    with PinnedTable(network.spokes, "page") as spokes:
        for step in count() if total_degree else ():
            communities = state.save(
                _apply_proposed_moves(network, spokes, communities, total_degree, step)
            )
            modularity = int(communities.agg(F.sum("modularity")).first()[0])
            gain, prev_modularity = (
                modularity - prev_modularity
            ) / total_degree**2, modularity
            if gain <= max(min_gain, 0):
                label_col = "circle" if gain > 0 else "former"
                break
    labeled = communities.select(
        "person_id", "collaborators", F.col(label_col).alias("label")
    )
    return assign_group_ids(labeled, "community_id", "community_size")


def _init_communities(
    network: Network, crews: DataFrame, components: DataFrame
) -> DataFrame:
    """Set ``circle`` to each person's component and ``proposal`` to their main-series subgroup."""
    episode_counts = (
        crews.select("series_id", F.explode(crew_members()).alias("person_id"))
        .groupBy("person_id", "series_id")
        .agg(F.count("*").alias("episodes"))
    )
    main_series = top_n_per_group(
        episode_counts, ["person_id"], [F.desc("episodes"), "series_id"], 1
    )
    assignments = main_series.join(
        components.withColumnRenamed("label", "circle"), "person_id"
    )
    proposals = with_group_aggregates(
        assignments, ["circle", "series_id"], proposal=F.min("person_id")
    )
    communities = network.with_collaborators().join(proposals, "person_id")
    return communities.select(*_PERSON_COLUMNS, "circle", "proposal")


def _apply_proposed_moves(
    network: Network,
    spokes: PinnedTable,
    communities: DataFrame,
    total_degree: int,
    step: int,
) -> DataFrame:
    """Move each person to their proposed community and compute the next proposal.

    The candidates are the current community, those adjacent outside the person's home hub, and the
    largest within it. People without a home hub use their largest team instead.
    ``modularity`` is the person's contribution to modularity, scaled by ``total_degree`` squared.
    """
    assignments = communities.select(*_PERSON_COLUMNS, "circle", "proposal").toDF(
        *_PERSON_COLUMNS, "former", "own"
    )
    volumes = (
        assignments.groupBy("own").agg(F.sum("collaborators")).toDF("circle", "volume")
    )
    hot_keys = HotKeys.estimated(assignments, ["own"]).named("circle")
    candidates = null_safe_join(
        _count_community_links(network, spokes, assignments), volumes, hot_keys
    )

    is_current = F.col("circle") == F.col("own")
    degree_share = F.col("collaborators") / total_degree
    volume_without_self = F.col("volume") - F.when(
        is_current, F.col("collaborators")
    ).otherwise(0)
    score = F.struct(
        F.col("links") - degree_share * volume_without_self, is_current, "circle"
    )
    best_outside = F.max(F.when(is_current | F.col("outside"), score))
    largest_in_home = F.min(F.struct(-F.col("close"), "circle", score.alias("fit")))[
        "fit"
    ]
    proposal = F.greatest(best_outside, largest_in_home)["circle"]
    links, volume = (F.col(name).cast("decimal(19, 0)") for name in ("links", "volume"))
    modularity = F.when(
        is_current, links * total_degree - F.col("collaborators") * volume
    )
    # Only about half the nodes may move per iteration; updating all at once would oscillate.
    can_move = F.xxhash64(F.lit(step), "person_id") > 0
    return (
        candidates.join(assignments, "node")
        .groupBy("node", *assignments.drop("node").columns)
        .agg(proposal.alias("proposal"), F.sum(modularity).alias("modularity"))
        .withColumn(
            "proposal", F.when(can_move, F.col("proposal")).otherwise(F.col("own"))
        )
        .withColumnRenamed("own", "circle")
    )


def _count_community_links(
    network: Network, spokes: PinnedTable, assignments: DataFrame
) -> DataFrame:
    """Return each node's exact edge count (``links``) into each candidate community (``circle``).

    ``close`` counts the community's spokes flagged as close (see ``Network``), and ``outside`` is
    true if any contribution is not flagged as close.
    """
    messages = join_node_values(spokes, pack_into_pages(assignments, "own"), "own")
    messages = messages.withColumnsRenamed({"own": "circle", "weight": "value"})
    received = (
        messages.filter(F.col("hub") >= 0).drop("node").withColumnRenamed("hub", "node")
    )
    if network.has_homes:
        home_totals = network.home_sums(messages, "circle")
        hot_keys = network.crowded_homes
        largest = top_n_per_group(home_totals, ["home"], [F.desc("value"), "circle"], 1)
        candidates = union_by_name(
            [received.filter(F.isnotnull("home")), network.to_residents(largest)]
        )
        candidates = hot_keys.scatter(
            candidates.select("node", "home", "circle").distinct()
        )
        home_counts = null_safe_join(
            candidates, hot_keys.replicate(home_totals), [*hot_keys.join_keys, "circle"]
        )
        received = union_by_name(
            [received, home_counts.withColumn("close", F.lit(False))]
        )
    return received.groupBy("node", "circle").agg(
        F.sum("value").alias("links"),
        F.count_if("close").alias("close"),
        F.bool_or(~F.col("close")).alias("outside"),
    )
