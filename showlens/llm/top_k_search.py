"""Exact top-k maximum inner product search, using one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, so neither side is broadcast and
a task holds one tree and one block at a time. Each block searches the shards in rounds of
increasing size. Each query's current k-th best score is the threshold for the next round, where it
prunes the trees from the root and filters out candidates that cannot reach the top k.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.llm.kd_tree import GREATEST, NO_SCORE, KdTree
from showlens.operators.groups import top_n_per_group
from showlens.sources.scratch import LoopState, materialize

ROWS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 1024
WAVE_GROWTH_FACTOR = 8


def quantise(embedding: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top matches per query as query_id, rank (1-based), vec_id and score.

    Both inputs need a vec_id and an integer array ``vector``; other columns are ignored. Ties are
    broken by ascending vec_id, and a query never matches its own ID.

    Rows with a null ID, vector or component are dropped. Rows are deduplicated by ID, keeping the
    lexicographically greatest vector. Shorter vectors are zero-padded, and scores are clamped to
    the 64-bit range. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_shards = max(math.ceil(vectors.count() / rows_per_shard), 1)
    sharded = _clean_vectors(vectors).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), num_shards)
    )
    trees = sharded.groupBy("shard").applyInArrow(
        _build_tree, "shard long, tree binary"
    )
    trees = materialize(trees, "trees")
    queries = materialize(_clean_vectors(queries).toDF("query_id", "vector"), "queries")
    num_blocks = max(math.ceil(queries.count() / queries_per_block), 1)

    state = LoopState("top-lists")
    top_k = vectors.sparkSession.range(0).selectExpr(
        "id AS query_id", "id AS vec_id", "id AS score", "id AS place"
    )
    shards_searched = 0
    while shards_searched < num_shards:
        shard_offsets = range(
            shards_searched,
            min(max(shards_searched * WAVE_GROWTH_FACTOR, 1), num_shards),
        )
        bounded_queries = queries.join(
            top_k.filter(F.col("place") == k), "query_id", "left"
        )
        candidates = _search_shards(
            trees,
            _assign_blocks_to_shards(
                bounded_queries, num_blocks, shard_offsets, num_shards
            ),
            k,
        )
        order_by = [F.desc("score"), "vec_id"]
        top_k = state.save(
            top_n_per_group(
                top_k.drop("place").union(candidates), ["query_id"], order_by, k
            )
        )
        shards_searched = shard_offsets.stop
    return top_k.select(
        "query_id", F.col("place").cast("int").alias("rank"), "vec_id", "score"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid = typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _build_tree(shard: pa.Table) -> pa.Table:
    tree = KdTree.build(
        shard["vec_id"].to_numpy(), _to_matrix(shard["vector"].combine_chunks())
    )
    return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})


def _assign_blocks_to_shards(
    queries: DataFrame, num_blocks: int, shard_offsets: range, num_shards: int
) -> DataFrame:
    """Replicate each query block once per shard in this round, staggering the starting shards."""
    block_queries = F.collect_list(
        F.struct("query_id", "vector", "score", "vec_id")
    ).alias("queries")
    shard_offset = F.explode(
        F.sequence(F.lit(shard_offsets.start), F.lit(shard_offsets.stop - 1))
    )
    return (
        queries.groupBy(F.pmod(F.xxhash64("query_id"), num_blocks).alias("block"))
        .agg(block_queries)
        .withColumn("step", shard_offset)
        .select(
            ((F.col("block") + F.col("step")) % num_shards).alias("shard"), "queries"
        )
    )


def _search_shards(trees: DataFrame, query_blocks: DataFrame, k: int) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["queries"]):
                yield _search_block(KdTree.from_bytes(tree.as_py()), block.values, k)

    tree_block_pairs = trees.join(query_blocks, "shard").select("tree", "queries")
    return tree_block_pairs.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )


def _search_block(tree: KdTree, block: pa.Array, k: int) -> pa.RecordBatch:
    """Return up to k candidates per query from one shard that outrank its current k-th match."""
    query_ids, vectors, kth_scores, kth_ids = block.flatten()
    query_ids = query_ids.to_numpy()
    kth_ids = kth_ids.fill_null(GREATEST).to_numpy()[:, None]
    scores = np.repeat(kth_scores.fill_null(NO_SCORE).to_numpy()[:, None], k, axis=1)
    ids = np.repeat(kth_ids, k, axis=1)
    tree.search(query_ids, _to_matrix(vectors), scores, ids)
    new_indices = np.nonzero((ids != kth_ids) & (scores != NO_SCORE))
    candidates = {
        "query_id": query_ids[new_indices[0]],
        "vec_id": ids[new_indices],
        "score": scores[new_indices],
    }
    return pa.record_batch(candidates)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
