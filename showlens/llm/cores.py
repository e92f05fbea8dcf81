"""Find cliques of near-duplicate texts without pairwise comparisons.

Jaccard distance (one minus the similarity) is a metric. By the triangle inequality, texts within
half the maximum link distance of a *centre* are all linked to each other, and form a *core*. A
centre is a shingle set that need not match any text, such as the template behind near duplicates.

Centres are computed from one block per ``home`` (blocking key), which is a uniform sample of its
nodes. They only affect how many comparisons are skipped, since texts outside the cores are searched
as usual.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.llm.lsh_forest import LshForest, ShingleSets
from showlens.llm.words import split_words
from showlens.operators.groups import salted_join

MAX_CENTRES_PER_HOME = 8
NO_CORE = -1


def find_core_members(blocks: DataFrame, forest: LshForest) -> DataFrame:
    """Return (node, core) rows for nodes in a core. ``core`` is an index within the node's home.

    ``blocks`` is a materialized table of block, home and ``members``, each with its node and text.
    """

    def to_shingle_sets(members: pa.Array) -> ShingleSets:
        return forest.shingle_sets(split_words(members.field("text")))

    def compute_centres(samples: pa.Array) -> pa.Array:
        per_home = [
            find_centres(to_shingle_sets(members.values), forest.threshold)
            for members in samples
        ]
        packed = [[centre.tobytes() for centre in centres] for centres in per_home]
        return pa.array(packed, pa.list_(pa.binary()))

    def assign_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, packed in zip(batch["members"], batch["centres"]):
                centres = [
                    np.frombuffer(centre, np.uint64) for centre in packed.as_py()
                ]
                cores = assign_cores(
                    to_shingle_sets(members.values), centres, forest.threshold
                )
                yield pa.record_batch(
                    {"node": members.values.field("node"), "core": cores}
                )

    block_homes = blocks.select("block", "home")
    sample_blocks = (
        block_homes.groupBy("home").agg(F.min("block").alias("block")).drop("home")
    )
    centres_col = F.arrow_udf(compute_centres, "array<binary>")("members").alias(
        "centres"
    )
    home_centres = blocks.join(sample_blocks, "block", "left_semi").select(
        "home", centres_col
    )
    joined = blocks.join(salted_join(block_homes, home_centres, ["home"]), "block")
    assigned = joined.select("members", "centres").mapInArrow(
        assign_members, "node long, core long"
    )
    return assigned.filter(F.col("core") != NO_CORE)


def find_centres(sets: ShingleSets, threshold: float) -> list[np.ndarray]:
    """Greedily build centres from majority shingles of the most central text and its matches."""
    remaining = np.ones(len(sets.sizes), bool)
    centres = []
    while remaining.any() and len(centres) < MAX_CENTRES_PER_HOME:
        centrality = (
            np.bincount(sets.text, sets.holders(remaining)[sets.shingle]) / sets.sizes
        )
        seed = sets.of_text(np.argmax(centrality * remaining))
        is_similar = remaining & (sets.similarity_to(seed) >= threshold)
        centres.append(sets.hashes[2 * sets.holders(is_similar) > is_similar.sum()])
        remaining &= ~is_similar
    return centres


def assign_cores(
    sets: ShingleSets, centres: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Return the index of each text's first centre within the core radius, or ``NO_CORE``."""
    in_radius = np.array(
        [sets.similarity_to(centre) > (1 + threshold) / 2 for centre in centres]
    )
    return np.where(in_radius.any(axis=0), in_radius.argmax(axis=0), NO_CORE)
