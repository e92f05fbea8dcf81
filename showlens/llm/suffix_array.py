"""Build a sparse word-level suffix array over a corpus and find matches between adjacent suffixes.

For each window of ``min_words`` words, only the suffix at its minimiser is sampled: the start of
the half-window block with the smallest hash (Grabowski and Raniszewski, 2015). Sampling depends
only on content, so identical windows yield suffixes at the same offset, starting with the same
block. About 1 in 13 suffixes is sampled for 50-word windows.

Suffixes are compared by their block hashes, up to the length of one window. The sort is
range-partitioned, so even a passage shared by a third of all documents is spread over many tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showlens.llm.arrays import element_row_indices, pack_struct
from showlens.llm.tables import document_key
from showlens.llm.tasks import iter_chunks
from showlens.llm.words import split_words, window_hashes, window_minima
from showlens.sources.scratch import materialize

_POSITION_SCHEMA = "struct<id long, digest long, at int>"
_SUFFIX_SCHEMA = "head long, tail int, id long, digest long, at int"
_NEIGHBOUR_SCHEMA = f"head long, one {_POSITION_SCHEMA}, other {_POSITION_SCHEMA}, crowded boolean, edge long"
_NO_EDGE = -1


def block_words(min_words: int) -> int:
    return (min_words + 1) // 2


def sample_suffixes(documents: DataFrame, min_words: int) -> DataFrame:
    """Sample suffixes as head and tail (first two block hashes), document and word index ``at``."""

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _select_minimisers(batch[chunk], min_words)
                for chunk in iter_chunks(batch["text"])
            )

    return documents.select(*document_key(), "text").mapInArrow(
        sample_partition, _SUFFIX_SCHEMA
    )


def find_neighbour_matches(documents: DataFrame, min_words: int) -> DataFrame:
    """Return the ``earlier`` and ``later`` positions of adjacent suffixes sharing a first block.

    ``crowded`` is false only if no third suffix shares that block.
    """
    suffixes = materialize(sample_suffixes(documents, min_words), "suffixes")
    suffix_array = suffixes.repartitionByRange(*suffixes.columns).sortWithinPartitions(
        *suffixes.columns
    )
    neighbours = materialize(
        suffix_array.mapInArrow(_compare_neighbours, _NEIGHBOUR_SCHEMA), "neighbours"
    )

    # Each partition also emits its first and last suffix, so the window sees two rows from each.
    previous = F.lag("one").over(Window.partitionBy("head").orderBy("edge"))
    boundary_pairs = neighbours.filter(F.col("edge") != _NO_EDGE).withColumn(
        "other", previous
    )
    boundary_pairs = boundary_pairs.filter(F.col("edge") % 2 == 0)
    pairs = neighbours.filter(F.col("edge") == _NO_EDGE).unionByName(boundary_pairs)
    positions = F.least("one", "other").alias("earlier"), F.greatest(
        "one", "other"
    ).alias("later")
    return pairs.filter(F.col("one") != F.col("other")).select(*positions, "crowded")


def _select_minimisers(documents: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words = split_words(documents["text"])
    block_size = block_words(min_words)
    block_hashes = window_hashes(words.hashes, block_size)
    # Pack the position into the low bits to break ties leftmost and recover each minimum's index.
    keys = block_hashes >> 32 << 32 | np.arange(len(block_hashes), dtype=np.uint64)
    window_starts, offsets = words.windows(min_words)
    minimisers = (
        window_minima(keys, min_words - block_size + 1)[window_starts] & 0xFFFFFFFF
    ).view(np.int64)
    is_new = np.diff(minimisers, prepend=-1) > 0
    suffix_starts = minimisers[is_new]
    doc_indices = element_row_indices(offsets)[is_new]
    has_tail = suffix_starts + 2 * block_size <= words.bounds[doc_indices + 1]
    tails = np.where(
        has_tail, block_hashes.take(suffix_starts + block_size, mode="clip") >> 33, 0
    )
    return pa.record_batch(
        {
            "head": block_hashes[suffix_starts].view(np.int64),
            "tail": tails.astype(np.int32),
            "id": documents["id"].take(doc_indices),
            "digest": documents["digest"].take(doc_indices),
            "at": (suffix_starts - words.bounds[doc_indices]).astype(np.int32),
        }
    )


def _compare_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's adjacent matches, plus its first and last suffix numbered by ``edge``."""
    first_edge = 2 * TaskContext.get().partitionId()
    last_row = None
    for batch in batches:
        if last_row is None:
            yield _build_pair_batch(batch[:1], batch[:1], True, first_edge)
        else:
            batch = pa.concat_batches([last_row, batch])
        heads = batch["head"].to_numpy()
        # Suffixes outside this batch are unknown, so conservatively assume that they match.
        matches = np.concatenate(([True], heads[:-1] == heads[1:], [True]))
        indices = np.flatnonzero(matches[1:-1])
        may_have_more = matches[indices] | matches[indices + 2]
        yield _build_pair_batch(
            batch.take(indices), batch.take(indices + 1), may_have_more, _NO_EDGE
        )
        last_row = batch[-1:]
    if last_row is not None:
        yield _build_pair_batch(last_row, last_row, True, first_edge + 1)


def _build_pair_batch(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    may_have_more: np.ndarray | bool,
    edge: int,
) -> pa.RecordBatch:
    def pack_positions(suffixes: pa.RecordBatch) -> pa.Array:
        return pack_struct(
            id=suffixes["id"], digest=suffixes["digest"], at=suffixes["at"]
        )

    return pa.record_batch(
        {
            "head": left["head"],
            "one": pack_positions(left),
            "other": pack_positions(right),
            "crowded": np.full(len(left), may_have_more),
            "edge": np.full(len(left), edge),
        }
    )
