"""Pack documents into training sequences with little padding and no unnecessary splits.

Pieces are distributed evenly across partitions of bounded size, and each partition is packed with
best-fit decreasing. Dual feasible functions (Fekete and Schepers, 2001) give a lower bound on a
partition's sequence count, and a partition that meets its bound is final. Unfilled sequences from
the other partitions are reshuffled and repacked, keeping the new packing only where it is no larger.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.llm.arrays import (
    lengths_to_bounds,
    element_row_indices,
    pack_bytes,
    concat_ranges,
)
from showlens.llm.tables import ROW, pack_row, unpack_row, sanitize_text
from showlens.llm.tasks import iter_chunks
from showlens.llm.tokenizing import shared_encoder
from showlens.operators.groups import union_by_name
from showlens.sources.scratch import materialize

CAPACITY = 2048
PIECES_PER_PARTITION = 50_000
MAX_REPACK_ROUNDS = 3
# Number of staircase functions evaluated for the lower bound.
NUM_DUAL_FEASIBLE_FUNCTIONS = 20

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLAN_SCHEMA = "item long, length long, sequence_id long, offset long, part long, gap long, unfilled boolean"


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise the documents into rows of doc_id, piece, start, length and binary ids.

    ``end_id`` is appended to each document, so a null or empty text yields only that token. A
    document longer than ``capacity`` is split into full pieces, with the remainder in the first.
    Every row produces pieces, including duplicates and rows with null IDs. Other columns are ignored.
    """
    encoder = shared_encoder(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunks(batch["text"]):
                token_ids, bounds = encoder.get().encode(batch["text"][rows], end_id)
                yield _build_piece_batch(
                    batch["doc_id"][rows], token_ids, bounds, capacity
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_repack_rounds: int = MAX_REPACK_ROUNDS,
) -> DataFrame:
    """Add sequence_id and offset to rows that have a ``length`` from 1 to ``capacity``.

    Also adds ``gap``, the number of sequences by which the piece's final partition exceeds its lower
    bound; 0 means provably optimal. Repacking stops when at most one partition has a gap, or after
    ``max_repack_rounds``; every piece is assigned either way. The pieces are materialized once, and
    only their lengths are used for packing.

    Duplicate rows are assigned separately, and empty input returns an empty result. A null or
    out-of-range length fails the job.
    """
    indexed = pieces.select(F.monotonically_increasing_id().alias("item"), pack_row())
    items = materialize(indexed, "pieces")
    length = F.col(ROW)["length"].cast("long").alias("length")
    pending = items.select("item", length, F.col("item").alias("sequence_id"))
    pending_count, final_plans = items.count(), []
    for round_index in range(max_repack_rounds + 1):
        num_partitions = max(math.ceil(pending_count / pieces_per_partition), 1)
        plan = materialize(
            _pack_partitions(pending, num_partitions, capacity, round_index), "packing"
        )
        needs_repack = (F.col("gap") > 0) & F.col("unfilled")
        pending = plan.filter(needs_repack)
        pending_count, partitions_with_gaps = pending.agg(
            F.count("*"), F.count_distinct("part")
        ).first()
        if partitions_with_gaps < 2 or round_index == max_repack_rounds:
            final_plans.append(plan)
            break
        # The remaining rows are optimal: their partition meets its bound or their sequence is full.
        final_plans.append(
            plan.filter(~needs_repack).withColumn("gap", F.lit(0).cast("long"))
        )
    output_columns = {name: F.col(name) for name in ("sequence_id", "offset", "gap")}
    return unpack_row(items.join(union_by_name(final_plans), "item"), **output_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary ids and its pieces' doc_ids and offsets in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, assigning items longest first to the fullest bin that fits them."""
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r of the mask is set while some bin has exactly r free slots.
    free_space_mask = num_bins = 0
    bins = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function rescales items so that any set that fits in one bin still fits, making
    the total rescaled size a bound. This evaluates the identity and staircase functions, each after
    rounding items below a threshold to zero and items within that threshold of capacity to a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    functions = [sizes]
    for k in range(1, NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        steps, remainders = np.divmod(sizes * (k + 1), capacity)
        functions.append(np.where(remainders == 0, sizes * k, steps * capacity))
    thresholds = np.arange(capacity // 2 + 1)
    large_cutoffs = capacity - thresholds + 1
    large_counts = len(lengths) - lengths_to_bounds(counts)[large_cutoffs]
    best_bound = 0
    for rescaled in functions:
        prefix_sums = lengths_to_bounds(counts * rescaled)
        medium_totals = prefix_sums[large_cutoffs] - prefix_sums[thresholds]
        best_bound = max(
            best_bound,
            int((large_counts - (-medium_totals // rescaled[capacity])).max()),
        )
    return best_bound


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-np.diff(bounds) // capacity)
    doc_index = element_row_indices(lengths_to_bounds(counts))
    piece_index = concat_ranges(np.zeros_like(counts), counts)
    piece_bounds = np.concatenate(
        ([0], bounds[doc_index + 1] - capacity * (counts[doc_index] - 1 - piece_index))
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_bounds[:-1] - bounds[doc_index],
            "length": np.diff(piece_bounds),
            "ids": pack_bytes(token_ids, piece_bounds),
        }
    )


def _pack_partitions(
    pending: DataFrame, num_partitions: int, capacity: int, seed: int
) -> DataFrame:
    """Hash-partition the pieces by sequence_id and repack each partition."""

    def pack_partition(group: pa.Table) -> pa.Table:
        group = group.sort_by("item")
        items = group["item"].to_numpy()
        lengths = group["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        previous_bins = np.unique(group["sequence_id"].to_numpy(), return_inverse=True)[
            1
        ]
        bins = min(best_fit_decreasing(lengths, capacity), previous_bins, key=np.max)
        order = np.lexsort((-lengths, bins))
        items = items[order]
        lengths = lengths[order]
        bins = bins[order]
        bin_bounds = lengths_to_bounds(np.bincount(bins))
        token_offsets = lengths_to_bounds(lengths)
        bin_starts = bin_bounds[bins]
        bin_ends = bin_bounds[bins + 1]
        return pa.table(
            {
                "item": items,
                "length": lengths,
                "sequence_id": items[bin_starts],
                "offset": token_offsets[:-1] - token_offsets[bin_starts],
                "part": group["part"],
                "gap": np.full(
                    len(items), bins[-1] + 1 - lower_bound(lengths, capacity)
                ),
                "unfilled": token_offsets[bin_ends] - token_offsets[bin_starts]
                < capacity,
            }
        )

    partition_key = F.pmod(
        F.xxhash64("sequence_id", F.lit(seed)), num_partitions
    ).alias("part")
    keyed = pending.select("item", "length", "sequence_id", partition_key)
    return keyed.groupBy("part").applyInArrow(pack_partition, _PLAN_SCHEMA)
