"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
node merges into its lowest-ranked neighbor in a pseudo-random order. The graph shrinks by a
constant factor per iteration, so even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.functions.lists import crew_members
from showlens.operators.groups import null_safe_join, with_group_aggregates
from showlens.operators.skew import HotKeys
from showlens.sources.scratch import LoopState, materialize, materialize_job_result

# Input edges tend to form stars centered on the lowest node ID. Ranking by ID collapses a star in
# one iteration, whereas a random order only halves it, so the first iterations rank by ID.
STEPS_IN_NODE_ORDER = 2


def crew_components(title_crew: DataFrame) -> DataFrame:
    """Return the ID (lowest person_id) and size of each person's connected component."""
    return assign_group_ids(
        component_labels(title_crew), "component_id", "component_size"
    )


def component_labels(title_crew: DataFrame) -> DataFrame:
    """Return materialized (person_id, label) rows, with one label per connected component."""
    # A star around one crew member gives the same connectivity as all pairwise edges.
    crews = title_crew.select("directors", "writers").distinct()
    edges = crews.withColumn("a", F.array_min(crew_members())).select(
        "a", F.explode(crew_members()).alias("b")
    )
    return connected_components(edges.distinct()).toDF("person_id", "label")


def assign_group_ids(labeled: DataFrame, id_col: str, size_col: str) -> DataFrame:
    """Replace ``label`` with the group's lowest person_id, and add the group size."""
    aggregates = {id_col: F.min("person_id"), size_col: F.count("*")}
    return with_group_aggregates(labeled, ["label"], **aggregates).drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return materialized (node, label) rows for the edge list (a, b). Self-loops are allowed."""
    return materialize_job_result(
        edges.sparkSession, "components", lambda: _contract_graph(edges)
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    state = LoopState("edges")
    edges = state.save(edges)
    merges: list[tuple[DataFrame, HotKeys]] = []
    while not merges or not edges.isEmpty():
        # Only high-degree nodes can become hot keys, so one skew estimate covers every join.
        hot_keys = HotKeys.estimated(
            edges.select(F.explode(F.array("a", "b")).alias("via")), ["via"]
        )
        merge = materialize(
            _find_merge_targets(edges, hot_keys, step=len(merges)), "merges"
        )
        merges.append((merge, hot_keys))
        edges = state.save(_contract_edges(edges, merge.drop("via"), hot_keys))

    labels = merges.pop()[0].select("node", F.col("target").alias("label"))
    for merge, hot_keys in reversed(merges):
        targets = merge.select("via", "target").distinct()
        targets = null_safe_join(
            targets, labels.toDF("target", "label"), hot_keys.named("target"), "left"
        )
        parent_labels = targets.select(
            "via", F.coalesce("label", "target").alias("label")
        )
        labels = null_safe_join(merge, parent_labels, hot_keys).select("node", "label")
    return labels


def _find_merge_targets(edges: DataFrame, hot_keys: HotKeys, step: int) -> DataFrame:
    """Return each node's parent (``via``) and grandparent (``target``), by pointer jumping.

    A node's parent is the lowest-ranked among itself and its neighbors.
    """

    def rank(node_col: str) -> Column:
        return (
            F.col(node_col)
            if step < STEPS_IN_NODE_ORDER
            else F.xxhash64(F.lit(step), node_col)
        )

    min_endpoint = F.when(rank("a") < rank("b"), F.col("a"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        min_endpoint.otherwise(F.col("b")).alias("via"),
    )
    parents = candidates.groupBy("node").agg(F.min_by("via", rank("via")).alias("via"))
    return null_safe_join(parents, parents.toDF("via", "target"), hot_keys).select(
        "node", "via", "target"
    )


def _contract_edges(
    edges: DataFrame, targets: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Map both endpoints to their merge targets, then drop self-loops and duplicate edges."""
    remapped = edges
    for endpoint in ("a", "b"):
        remapped = null_safe_join(
            remapped,
            targets.toDF(endpoint, f"new_{endpoint}"),
            hot_keys.named(endpoint),
        )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return (
        remapped.filter(F.col("new_a") != F.col("new_b")).select(*endpoints).distinct()
    )
