"""NumPy blocks keyed by block ID, so iterative algorithms avoid shuffling state every iteration.

Blocks are pair RDDs, which unlike DataFrames preserve partitioning across Python transformations.
"""

import pickle
from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import Any

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from showlens.sources.scratch import LoopState

_BLOCK_SCHEMA = "block long, content binary"


def build_blocks(
    df: DataFrame, key: str, num_blocks: int, build: Callable[[pa.Table], Any]
) -> RDD:
    """Group rows by the block ID column ``key`` and apply ``build`` to each group."""

    def build_serialized_block(table: pa.Table) -> pa.Table:
        return pa.table(
            {"block": [table[key][0].as_py()], "content": [pickle.dumps(build(table))]}
        )

    return _deserialize_blocks(
        df.groupBy(key).applyInArrow(build_serialized_block, _BLOCK_SCHEMA), num_blocks
    )


def zip_blocks(function: Callable[..., Any], *rdds: RDD) -> RDD:
    """Apply ``function`` to the blocks that share an ID across ``rdds``, without a shuffle."""
    tagged = [
        rdd.mapValues(lambda block, i=i: {i: block}) for i, rdd in enumerate(rdds)
    ]
    merged = reduce(RDD.union, tagged).reduceByKey(or_, rdds[0].getNumPartitions())
    return merged.mapValues(
        lambda blocks: function(*(blocks[i] for i in sorted(blocks)))
    )


def shuffle_blocks(outgoing: RDD) -> RDD:
    """Shuffle ``(source, {destination: value})`` pairs into ``(destination, {source: value})``."""
    messages = outgoing.flatMap(
        lambda pair: [(dest, (pair[0], value)) for dest, value in pair[1].items()]
    )
    return messages.groupByKey(outgoing.getNumPartitions()).mapValues(dict)


def checkpoint_blocks(blocks: RDD, state: LoopState) -> RDD:
    """Checkpoint the blocks to truncate their lineage."""
    checkpoint = state.save(blocks.mapValues(pickle.dumps).toDF(_BLOCK_SCHEMA))
    return _deserialize_blocks(checkpoint, blocks.getNumPartitions())


def _deserialize_blocks(serialized: DataFrame, num_blocks: int) -> RDD:
    return serialized.rdd.map(tuple).partitionBy(num_blocks).mapValues(pickle.loads)
