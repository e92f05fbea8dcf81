"""Corpus self-join on the Jaccard similarity of word shingles, and near-duplicate removal.

1. Documents with identical words are deduplicated into one *node*, however many there are.
2. Each tree of the LSH forest is shuffled by the shortest prefix that a search can reach. Nodes
   that share no subtree with another node, usually the majority, need no further work.
3. The remaining nodes are partitioned by shared subtrees into *blocks* of bounded size.
4. A *tile* is one block, or two that share a subtree. A task searches a tile's tries and verifies
   the candidates exactly. Each pair of nodes belongs to one tile, and a tile emits one row per node
   rather than per pair: a link count, and one edge (``tie``) that keeps its class connected.

A large set of distinct but similar texts would need a tile per pair of its blocks. To avoid this,
*groups* are found first, in one pass, and their members are not compared with each other. When
links are counted, a group is a core, in which every pair is guaranteed to be linked. Near-duplicate
removal needs no counts, and uses the connected components from a chain of tiles. Many texts that
share subtrees but form no group, such as those quoting the same passage, are labelled ``CROWD``.
They are compared with each other only if they share one of their rarest shingles.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.graph.components import connected_components
from showlens.llm.arrays import pack_bytes, pack_struct, unpack_bytes
from showlens.llm.cores import find_core_members
from showlens.llm.lsh_forest import LEVEL_TYPE, LshForest
from showlens.llm.rare_shingles import rarest_shingles
from showlens.llm.tables import (
    KEY_COLUMNS,
    pack_row,
    document_key,
    materialize_step,
    join_texts,
    unpack_row,
)
from showlens.llm.tasks import map_chunks
from showlens.llm.words import split_words
from showlens.operators.groups import (
    null_safe_join,
    salted_join,
    join_in_blocks,
    with_group_aggregates,
)
from showlens.operators.skew import HotKeys
from showlens.sources.scratch import materialize

BLOCK_WORDS = 500_000
# Fixed overhead added to each node's word count, which limits a block to about 1000 nodes.
NODE_WORDS = 500
# Up to this many blocks per home (blocking key), finding groups costs more than it saves.
MAX_UNGROUPED_BLOCKS = 5
# Sentinel group ID for nodes compared by their rarest shingles. Other group IDs are node IDs.
CROWD = -1


def jaccard_join(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``forest.threshold``.

    Returns each input row's doc_id and:

    - class_id: the minimum doc_id in its connected component, and class_size
    - n_links: the number of other rows it is linked to, including exact duplicates
    - copy_of: the minimum doc_id with exactly the same words
    - kept: whether it is the first document of its class

    There are no false positives, and a pair at the threshold is found with probability
    ``forest.target_recall``. A text shorter than a shingle is linked only to its exact duplicates,
    and a null or blank one is never linked. Repeated rows are exact duplicates and get the same
    result. Null IDs sort last, so class_id is null only if every ID in the class is null. Other
    columns are ignored. An empty table gives an empty result.
    """
    return _find_duplicate_classes(
        documents, forest, block_words, _group_by_cores
    ).drop(*KEY_COLUMNS)


def drop_near_duplicates(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the rows ``jaccard_join`` keeps, with all columns. Repeated rows appear once."""
    representatives = _find_duplicate_classes(
        documents, forest, block_words, _group_by_chain
    ).filter("kept")
    deduped = documents.select(*document_key(), pack_row()).dropDuplicates(KEY_COLUMNS)
    return unpack_row(
        deduped.join(
            representatives.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_semi"
        )
    )


@dataclass(frozen=True)
class _SearchContext:
    """Settings and materialized input tables for a similarity search."""

    forest: LshForest
    block_words: int
    nodes: DataFrame
    subtrees: DataFrame


# Takes the nodes of oversized homes and their materialized blocks. Returns (node, links, tie) rows
# and (node, group) rows.
_GroupingStrategy = Callable[
    [DataFrame, DataFrame, _SearchContext], tuple[DataFrame, DataFrame]
]


def _find_duplicate_classes(
    documents: DataFrame,
    forest: LshForest,
    block_words: int,
    grouping: _GroupingStrategy,
) -> DataFrame:
    spark = documents.sparkSession
    prefix_levels = forest.shortest_prefix()

    def compute_classes() -> DataFrame:
        signatures = materialize(_compute_signatures(documents, forest), "signatures")
        nodes = materialize(_build_nodes(signatures), "nodes")
        subtrees = _shared(_assign_subtrees(nodes, forest, prefix_levels))
        search = _SearchContext(forest, block_words, nodes, subtrees)
        links = materialize_step(
            spark, "links", lambda: _find_links(documents, search, grouping)
        )
        return _assign_document_classes(signatures, _assign_node_classes(nodes, links))

    return materialize_step(spark, "classes", compute_classes)


def _find_links(
    documents: DataFrame, search: _SearchContext, grouping: _GroupingStrategy
) -> DataFrame:
    """Return (node, links, tie) rows. A node linked in several tiles has several rows."""
    is_large = F.isnull("group") & (F.col("parts") > MAX_UNGROUPED_BLOCKS)
    blocks = _blocks(_assign_home_nodes(search), search)
    large = blocks.filter(is_large)
    if large.isEmpty():
        return _find_cross_group_links(documents, blocks, search)

    candidate_keys = search.nodes.join(blocks, "node", "left_semi").select(
        "node", "original.*"
    )
    candidates = materialize(join_texts(documents, candidate_keys), "candidates")
    links, groups = grouping(
        large, _materialize_blocks(candidates, large, search), search
    )
    blocks = _blocks(
        blocks.select("node", "home", "weight").join(groups, "node", "left"), search
    )
    large_ungrouped = blocks.filter(is_large)
    if not large_ungrouped.isEmpty():
        rarest = rarest_shingles(
            candidates.join(large_ungrouped, "node", "left_semi"), search.forest
        )
        rare_search = replace(
            search, subtrees=_shared(materialize(rarest, "rarest-shingles"))
        )
        links = links.unionByName(
            _find_cross_group_links(
                candidates,
                _blocks(_assign_home_nodes(rare_search), rare_search),
                rare_search,
            )
        )
        blocks = blocks.withColumn(
            "group", F.when(is_large, CROWD).otherwise(F.col("group"))
        )
    return links.unionByName(_find_cross_group_links(candidates, blocks, search))


def _find_cross_group_links(
    documents: DataFrame, blocks: DataFrame, search: _SearchContext
) -> DataFrame:
    """Find links between nodes that share a subtree and are not in the same group."""
    return _search_tiles(
        _materialize_blocks(documents, blocks, search),
        _candidate_block_pairs(blocks, search),
        search,
    )


def _group_by_cores(
    large: DataFrame, filled: DataFrame, search: _SearchContext
) -> tuple[DataFrame, DataFrame]:
    """Group nodes by core, linking each member to every other row in its core."""
    members = large.join(find_core_members(filled, search.forest), "node").join(
        search.nodes, "node"
    )
    labelled = members.select("node", "weight", "copies", "home", "core")
    cores = with_group_aggregates(
        labelled, ["home", "core"], group=_group_id(search), rows=F.sum("copies")
    )
    cores = cores.filter(F.col("group").isNotNull())
    links = cores.select("node", F.col("rows") - F.col("copies"), "group")
    return links.toDF("node", "links", "tie"), cores.select("node", "group")


def _group_by_chain(
    large: DataFrame, filled: DataFrame, search: _SearchContext
) -> tuple[DataFrame, DataFrame]:
    """Group nodes by searching each block and its predecessor. Finds classes, not every link."""
    adjacent_pairs = (
        large.filter(F.col("part") > 0)
        .select("block", _block(F.col("part") - 1))
        .distinct()
    )
    links = materialize(
        _search_tiles(filled, adjacent_pairs.toDF("a", "b"), search), "chained"
    )
    labelled = large.select("node", "weight").join(_label_components(links), "node")
    return links, with_group_aggregates(
        labelled, ["label"], group=_group_id(search)
    ).select("node", "group")


def _group_id(search: _SearchContext) -> Column:
    """Return the minimum node ID if the nodes' total weight exceeds one block, otherwise null."""
    return F.when(F.sum("weight") > search.block_words, F.min("node"))


def _compute_signatures(documents: DataFrame, forest: LshForest) -> DataFrame:
    """Compute each row's signature and ``wording``, a 128-bit hash of its words (null if none)."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        word_counts = np.diff(words.bounds)
        signatures = forest.signatures(*forest.shingles(words))
        content_hashes = [
            xxhash.xxh3_128_digest(words.of_text(i)) for i in range(len(texts))
        ]
        return pack_struct(
            wording=pa.array(content_hashes, pa.binary(), mask=word_counts == 0),
            n_words=word_counts,
            paths=pack_bytes(
                signatures.ravel(), np.arange(len(texts) + 1) * signatures.shape[1]
            ),
        )

    signature = map_chunks(
        F.col("text"), hash_texts, "wording binary, n_words long, paths binary"
    )
    sort_key = F.struct(*document_key(), F.col("doc_id").cast("long").alias("doc_id"))
    hashed = documents.select(sort_key.alias("place"), signature.alias("signature"))
    return hashed.select("place", "signature.*")


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Build one node per content hash. Node IDs affect only partitioning, never the result."""
    nodes = (
        signatures.filter(F.col("wording").isNotNull())
        .groupBy("wording", "n_words")
        .agg(
            F.min("place").alias("original"),
            F.count("*").alias("copies"),
            F.first("paths").alias("paths"),
        )
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _assign_subtrees(
    nodes: DataFrame, forest: LshForest, prefix_levels: int
) -> DataFrame:
    """Assign each node to one subtree per tree by hashing its path prefix."""
    path_bytes, prefix_bytes = (
        n * LEVEL_TYPE.itemsize for n in (forest.depth, prefix_levels)
    )
    prefixes = [
        F.xxhash64(
            F.lit(tree), F.substring("paths", 1 + tree * path_bytes, prefix_bytes)
        )
        for tree in range(forest.trees)
    ]
    return nodes.select("node", F.explode(F.array(*prefixes)))


def _shared(entries: DataFrame) -> DataFrame:
    """Materialize the entries of multi-node subtrees, with the minimum node ID as ``home``."""
    entries = entries.toDF("node", "subtree")
    sizes = entries.groupBy("subtree").agg(
        F.min("node").alias("home"), F.count("*").alias("size")
    )
    shared = salted_join(
        entries, sizes.filter(F.col("size") > 1).drop("size"), ["subtree"]
    )
    return materialize(shared, "subtrees")


def _assign_home_nodes(search: _SearchContext) -> DataFrame:
    """Return each node's weight, home (the minimum node ID within two hops) and a null group."""
    min_home = F.min("home").alias("home")
    entries = search.subtrees.drop("home")
    one_hop = entries.join(search.subtrees.groupBy("node").agg(min_home), "node")
    two_hop = salted_join(
        entries, one_hop.groupBy("subtree").agg(min_home), ["subtree"]
    )
    weights = search.nodes.select(
        "node", (F.col("n_words") + NODE_WORDS).alias("weight")
    )
    weighted_nodes = two_hop.groupBy("node").agg(min_home).join(weights, "node")
    return weighted_nodes.withColumn("group", F.lit(None).cast("long"))


def _blocks(nodes: DataFrame, search: _SearchContext) -> DataFrame:
    """Hash-partition the nodes of each (home, group) into ``parts`` blocks."""
    num_parts = F.ceil(F.sum("weight") / search.block_words)
    with_parts = with_group_aggregates(nodes, ["home", "group"], parts=num_parts)
    partitioned = with_parts.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    return materialize(partitioned.withColumn("block", _block(F.col("part"))), "blocks")


def _block(part: Column) -> Column:
    return F.xxhash64("home", "group", part)


def _candidate_block_pairs(blocks: DataFrame, search: _SearchContext) -> DataFrame:
    """Return block pairs (a, b) that share a subtree and are not in the same group."""
    side = F.coalesce("group", "block").alias("side")
    block_subtrees = (
        search.subtrees.join(blocks, "node").select("block", "subtree", side).distinct()
    )
    block_subtrees = materialize(block_subtrees, "present")
    sides = block_subtrees.select("subtree", F.col("side").alias("other")).distinct()
    left_blocks = salted_join(block_subtrees, sides, ["subtree"]).filter(
        F.col("side") < F.col("other")
    )
    pairs = left_blocks.join(
        block_subtrees.toDF("b", "subtree", "other"), ["subtree", "other"]
    )
    return pairs.select(F.col("block").alias("a"), "b").distinct()


def _materialize_blocks(
    documents: DataFrame, blocks: DataFrame, search: _SearchContext
) -> DataFrame:
    """Materialize one row per block, with its home, group and ``members``."""
    block_nodes = search.nodes.join(blocks, "node").select(
        "original.id",
        "original.digest",
        "block",
        "home",
        "group",
        "node",
        "copies",
        "paths",
    )
    members = F.collect_list(F.struct("node", "copies", "paths", "text")).alias(
        "members"
    )
    block_members = (
        join_texts(documents, block_nodes)
        .groupBy("block", "home", "group")
        .agg(members)
    )
    return materialize(block_members, "members")


def _search_tiles(
    filled: DataFrame, pairs: DataFrame, search: _SearchContext
) -> DataFrame:
    """Search within ungrouped blocks and across block pairs, returning (node, links, tie) rows."""
    tile_blocks = materialize(pairs, "tiles").select(
        F.struct("a", "b").alias("tile"), F.explode(F.array("a", "b")).alias("block")
    )
    paired_blocks = filled.select("block", "members").join(
        tile_blocks.select("block").distinct(), "block"
    )
    # One block may pair with every block of a group, so spread its replication across tasks.
    tile_sides = join_in_blocks(paired_blocks, tile_blocks, ["block"], "tile")
    cross_block_tiles = tile_sides.groupBy("tile").agg(
        F.collect_list("members").alias("sides")
    )
    single_block_tiles = filled.filter(F.isnull("group")).select(
        F.array("members").alias("sides")
    )
    tiles = single_block_tiles.unionByName(cross_block_tiles.select("sides"))
    forest = search.forest

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [_search_tile(tile.values, forest) for tile in batch["sides"]]
            )

    return tiles.mapInArrow(search_batches, "node long, links long, tie long")


def _search_tile(sides: pa.Array, forest: LshForest) -> pa.RecordBatch:
    nodes, copies, paths, texts = sides.flatten().flatten()
    nodes = nodes.to_numpy()
    copies = copies.to_numpy()
    left_size = len(sides[0])
    signatures = unpack_bytes(paths)[0].view(LEVEL_TYPE).reshape(len(nodes), -1)
    left = slice(left_size)
    right = slice(left_size if len(sides) > 1 else 0, None)
    left_idx, right_idx = forest.links(signatures, split_words(texts), left, right)
    src = np.concatenate((left_idx, right_idx))
    dst = np.concatenate((right_idx, left_idx))
    link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    linked = link_counts > 0
    roots = _min_reachable_nodes(nodes, src, dst)
    return pa.record_batch(
        {"node": nodes[linked], "links": link_counts[linked], "tie": roots[linked]}
    )


def _min_reachable_nodes(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's minimum reachable node ID. Edges must be given in both directions."""
    sorted_nodes, ranks = np.unique(nodes, return_inverse=True)
    src = ranks[src]
    dst = ranks[dst]
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return sorted_nodes[roots[ranks]]


def _label_components(found: DataFrame) -> DataFrame:
    edges = found.filter(F.col("node") != F.col("tie")).select("node", "tie").distinct()
    return connected_components(edges.toDF("a", "b"))


def _assign_node_classes(nodes: DataFrame, found: DataFrame) -> DataFrame:
    linked_nodes = (
        found.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(_label_components(found), "node")
        .join(nodes.select("node", "original", "copies"), "node")
    )
    classes = with_group_aggregates(
        linked_nodes, ["label"], leader=F.min("original"), size=F.sum("copies")
    )
    return nodes.join(
        classes.select("node", "links", "leader", "size"), "node", "left"
    ).select(
        "wording",
        "original",
        F.coalesce("leader", "original").alias("leader"),
        F.coalesce("size", "copies").alias("size"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )


def _assign_document_classes(
    signatures: DataFrame, node_classes: DataFrame
) -> DataFrame:
    doc_hashes = signatures.select("place", "wording")
    joined = null_safe_join(
        doc_hashes, node_classes, HotKeys.estimated(doc_hashes, ["wording"]), "left"
    )
    representative = F.coalesce("leader", "place")
    return joined.select(
        "place.*",
        representative["doc_id"].alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        F.coalesce("original", "place")["doc_id"].alias("copy_of"),
        (representative == F.col("place")).alias("kept"),
    )
