import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from showlens.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    lower_bound,
    pack_pieces,
)
from showlens.llm.queries import packed_pieces, packing_plan, read_table
from showlens.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.llm.test_tokens import BYTE_BPE, reference_token_ids


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate([*loads, 0])
    ]
    return min(
        min_bin_count(rest, capacity, new_loads)
        for new_loads in candidates
        if max(new_loads) <= capacity
    )


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = reference_token_ids(BYTE_BPE, text, 0)
        offsets = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
            yield doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=7), st.sampled_from([20, 21, 30])
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    bound = lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= min_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(30, 35), 100) == 15


def test_sample_corpus_pieces_match_reference_and_packing_is_near_optimal(
    spark, small_catalog
):
    rows = (
        read_table(spark, small_catalog, "documents").select("doc_id", "text").collect()
    )
    results = collect_records(packed_pieces(spark, small_catalog))
    assert sorted(tuple(row.values())[:5] for row in results) == sorted(
        expected_pieces(rows, 2048)
    )
    bound = lower_bound(np.array([row["length"] for row in results]), 2048)
    assert (
        count_gapless_sequences(results, 2048)
        == bound + results[0]["gap"]
        <= 1.02 * bound
    )


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(0)
    pieces_df = table(
        spark, [(rng.randint(20, 50),) for _ in range(1500)], "length int"
    )
    sequence_counts = []
    for exchanges in (0, 3):
        packed_rows = collect_records(
            pack_pieces(with_conflicting_columns(pieces_df), 100, 60, exchanges)
        )
        assert len(packed_rows) == 1500
        assert_columns_preserved(packed_rows)
        sequence_counts.append(count_gapless_sequences(packed_rows, 100))
    assert sequence_counts[1] < sequence_counts[0]


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    documents_df = with_conflicting_columns(table(spark, make_edge_case_rows()))
    packed_df = pack_pieces(
        split_into_pieces(documents_df, tokenizer_file(BYTE_BPE), 0, 64), 64
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    }
    actual = Counter()
    for row in collect_records(packed_df):
        ids = sequences[row["sequence_id"]][4 * row["offset"] :][: 4 * row["length"]]
        actual[
            row["doc_id"], row["piece"], row["start"], row["length"], zlib.crc32(ids)
        ] += 1
    assert actual == Counter(expected_pieces(make_edge_case_rows(), 64))


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(PythonException, match="length from 1 to 10"):
        pack_pieces(table(spark, [(11,)], "length int"), 10)


def test_empty_table(spark):
    assert packing_plan(table(spark, [])).count() == 0
