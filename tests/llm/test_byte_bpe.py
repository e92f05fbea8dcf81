from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from showlens.llm.byte_bpe import Codec, decode_ids, encode_texts, read_ranks
from showlens.llm.characters import class_table
from showlens.llm.pretokenizer import Pretokenizer
from showlens.llm.queries import bpe_round_trip, read_table
from showlens.llm.tokenizing import ID_TYPE, tokenizer_file
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    collect_records,
    table,
    with_conflicting_columns,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization regex that corresponds to the ranks file.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRETOKENIZER = Pretokenizer(class_table())


@cache
def encoders():
    ranks = read_ranks(tokenizer_file(RANKS_FILE))
    reference = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Codec(ranks, class_table()), reference


def encode_with_tiktoken(text):
    return np.array(encoders()[1].encode_ordinary(text or ""), ID_TYPE)


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.text("'''srelvtX1!  \n é", max_size=14), min_size=1, max_size=4))
def test_pretokenizer_matches_reference_regex(texts):
    starts = np.flatnonzero(PRETOKENIZER.piece_starts(pa.array(texts))).tolist()
    pieces = [
        "".join(texts)[start:end] for start, end in zip(starts, [*starts[1:], None])
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("ab= ", max_size=300), min_size=1))
def test_token_ids_match_tiktoken(texts):
    actual = encoders()[0].encode(pa.array(texts)).field("ids").to_pylist()
    assert actual == [encode_with_tiktoken(text).tobytes() for text in texts]


def test_sample_corpus_round_trips(spark, small_catalog):
    expected = []
    for row in read_table(spark, small_catalog, "documents").collect():
        ids = encode_with_tiktoken(row.text)
        digests = (sha256(data).hexdigest() for data in (ids, row.text.encode()))
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(bpe_round_trip(spark, small_catalog).collect()) == sorted(expected)


def test_edge_case_rows_round_trip_with_correct_token_offsets(spark):
    encoded = encode_texts(
        with_conflicting_columns(table(spark, make_edge_case_rows())),
        tokenizer_file(RANKS_FILE),
    )
    records = collect_records(decode_ids(encoded, tokenizer_file(RANKS_FILE)))
    assert_columns_preserved(records)
    assert len(records) == len(make_edge_case_rows())
    for row in records:
        text_bytes, ids, offsets = (
            (row["text"] or "").encode(),
            encode_with_tiktoken(row["text"]),
            row["offsets"],
        )
        assert (row["ids"], row["decoded"]) == (ids.tobytes(), text_bytes)
        token_bytes = [
            text_bytes[start:end] for start, end in zip(offsets, [*offsets[1:], None])
        ]
        assert token_bytes == encoders()[1].decode_tokens_bytes(ids.tolist())


def test_empty_table_and_null_ids(spark):
    assert (
        collect_records(encode_texts(table(spark, []), tokenizer_file(RANKS_FILE)))
        == []
    )
    decoded = decode_ids(
        table(spark, [(None,)], "ids binary"), tokenizer_file(RANKS_FILE)
    )
    assert decoded.first().decoded == b""
