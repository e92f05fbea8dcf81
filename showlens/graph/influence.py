"""PageRank centrality of directors and writers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.graph.network import Network, pack_into_pages, join_node_values
from showlens.operators.pinned import PinnedTable
from showlens.sources.scratch import COMPACT_WRITE_OPTIONS, LoopState, materialize


def crew_influence(
    title_crew: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each person's collaborator count and PageRank (``influence``, which sums to 1).

    People without collaborators are excluded.
    """
    network = Network.of(title_crew)
    people = materialize(
        network.with_collaborators(), "collaborators", **COMPACT_WRITE_OPTIONS
    )
    degrees = materialize(
        pack_into_pages(people, "collaborators"),
        "collaborators",
        **COMPACT_WRITE_OPTIONS
    )

    # Scores average 1 while iterating, and are normalized by the node count at the end.
    scores = people.select("node", F.lit(1.0).alias("score"))
    state = LoopState("influence")
    contrib = F.zip_with(
        "score", "collaborators", lambda score, degree: score / degree
    ).alias("share")
    with PinnedTable(
        network.spokes.select("hub", "node", "page", "weight"), "page"
    ) as spokes:
        for _ in range(iterations):
            contribs = state.save(
                pack_into_pages(scores, "score")
                .join(degrees, "page")
                .select("page", contrib)
            )
            messages = join_node_values(spokes, contribs, "share")
            sums = network.deliver(
                messages.withColumn("value", F.col("weight") * F.col("share"))
            )
            scores = sums.select(
                "node", (1 - damping + damping * F.col("value")).alias("score")
            )
        scores = state.save(scores)
    influence = F.try_divide("score", F.lit(people.count())).alias("influence")
    return people.join(scores, "node").select("person_id", "collaborators", influence)
