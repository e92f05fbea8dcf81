"""Tests for tokenization with a word cache and for token file I/O."""

import json
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from showlens.llm import tokenizing
from showlens.llm.queries import read_table, token_file_contents
from showlens.llm.token_files import TokenFile, read_token_files, write_token_files
from showlens.llm.tokenizing import ID_TYPE, LibraryEncoder, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    prose,
    collect_records,
    table,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


@cache
def library(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def encoder(name):
    return LibraryEncoder(Path(tokenizer_file(name)).read_text())


def reference_token_ids(name, text, eos_id):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, eos_id], ID_TYPE)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=300)
@example([" ".join(f"{char} a{char}b" for char in map(chr, range(0x250)))])
@given(
    st.lists(st.text("".join(filter(None, EDGE_CASE_TEXTS))) | st.text("a' \n \xa0"))
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()), 7)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == reference_token_ids(name, text, 7).tolist()


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_each_distinct_word_is_encoded_once(name, monkeypatch):
    requested_pieces = []

    def fake_encode_pieces(_, pieces):
        requested_pieces.extend(pieces)
        return [[1]] * len(pieces)

    monkeypatch.setattr(LibraryEncoder, "_encode_pieces", fake_encode_pieces)
    fresh_encoder = encoder.__wrapped__(name)
    for text in ("a b b c", "a c b"):
        fresh_encoder.encode(pa.array([text]), 0)
    assert requested_pieces == [b"a", b" b", b" c"]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_file(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = LibraryEncoder(json.dumps(config)).encode(pa.array(["one\ntwo"]), 0)
    assert (
        ids[:-1].tolist()
        == Tokenizer.from_str(json.dumps(config)).encode("one\ntwo").ids
    )


def test_full_cache_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_PIECES", 20)
    for text in map(prose, range(5)):
        ids, _ = encoder(BYTE_BPE).encode(pa.array([text]), 0)
        assert ids.tolist() == reference_token_ids(BYTE_BPE, text, 0).tolist()


def test_sample_corpus_round_trips_in_doc_id_order(spark, small_catalog):
    expected, start = [], 0
    for row in sorted(read_table(spark, small_catalog, "documents").collect()):
        ids = reference_token_ids(WORD_BPE, row.text, 2)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_file_contents(spark, small_catalog).collect()) == expected


def test_edge_case_rows_round_trip_and_sequences_are_views(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    output_dir = tmp_path / "token files"
    documents_df = with_conflicting_columns(table(spark, make_edge_case_rows()))
    manifest_df = write_token_files(
        documents_df, str(output_dir), tokenizer_file(WORD_BPE), 2, 16, files=3
    )
    # Simulate a truncated file left by an executor lost mid-write.
    (output_dir / "tokens-000000-lost.arrows").write_bytes(b"cut short")

    results = sorted(
        collect_records(read_token_files(spark, str(output_dir))),
        key=lambda row: row["start"],
    )
    expected = [
        (doc_id, reference_token_ids(WORD_BPE, text, 2).tobytes())
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter((row["doc_id"], row["ids"]) for row in results) == Counter(expected)
    sort_keys = [(row["doc_id"] is None, row["doc_id"] or 0) for row in results]
    assert sort_keys == sorted(sort_keys)

    stream = b""
    for entry in sorted(manifest_df.collect()):
        assert entry.start * ID_TYPE.itemsize == len(stream)
        sequences = TokenFile(str(output_dir / entry.file))
        assert len(sequences) == entry.n_sequences
        for ids, mask in sequences:
            assert len(ids) == len(mask) == 16 and not ids.flags.owndata
            stream += ids[np.array(mask)].astype(ID_TYPE).tobytes()
    assert stream == b"".join(row["ids"] for row in results)


def test_empty_table_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    args = table(spark, []), str(tmp_path), tokenizer_file(WORD_BPE), 2
    assert write_token_files(*args).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)
