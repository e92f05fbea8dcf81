"""Byte-level BPE encoding and decoding from a ranks file, producing the same IDs as tiktoken.

Each direction is a single pass with no shuffle. The pretokenizer splits a whole chunk of texts into
pieces at once, and BPE merges run only for pieces missing from the worker's cache.
"""

import base64
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showlens.llm.arrays import (
    lengths_to_bounds,
    pack_bytes,
    pack_lists,
    pack_struct,
    unpack_bytes,
)
from showlens.llm.characters import character_starts, class_table
from showlens.llm.pretokenizer import Pretokenizer
from showlens.llm.tables import pack_row, unpack_row, sanitize_text
from showlens.llm.tasks import WorkerSingleton, iter_chunks, map_chunks
from showlens.llm.tokenizing import ID_TYPE, PieceCache

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a file with one base64 token and rank per line. The rank is also the token ID."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add binary token ``ids`` and ``offsets``, each token's UTF-8 byte offset in the text.

    Offsets let a range of tokens be decoded by slicing the text. There are no special tokens. Null
    or empty text has no tokens, and runtime is proportional to text length even without spaces.
    Only the text is read, so every row is encoded, and an empty table gives an empty result.
    """
    codec = _shared_codec(documents.sparkSession, ranks_path)
    tokens = map_chunks(
        sanitize_text(),
        lambda texts: codec.get().encode(texts),
        "ids binary, offsets array<int>",
    )
    encoded = documents.select(pack_row(), tokens.alias("tokens"))
    return unpack_row(encoded, ids=F.col("tokens.ids"), offsets=F.col("tokens.offsets"))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode binary ``ids`` into a ``decoded`` column. Null decodes to empty bytes.

    The result is binary rather than text because a range of tokens can end mid-character. An
    out-of-vocabulary ID fails the job.
    """
    codec = _shared_codec(encoded.sparkSession, ranks_path)
    decoded = map_chunks(F.col("ids"), lambda ids: codec.get().decode(ids), "binary")
    return encoded.withColumn("decoded", decoded)


def encode_and_decode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Return doc_id, ids and decoded, as ``encode_texts`` followed by ``decode_ids`` would.

    Uses one Python worker per task instead of two, and holds one chunk in memory at a time.
    """
    codec = _shared_codec(documents.sparkSession, ranks_path)

    def round_trip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                ids = codec.get().encode(batch["text"][chunk]).field("ids")
                columns = [batch["doc_id"][chunk], ids, codec.get().decode(ids)]
                yield pa.record_batch(columns, ["doc_id", "ids", "decoded"])

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(round_trip, "doc_id long, ids binary, decoded binary")


class Codec:
    """Encodes and decodes chunks of texts within one worker."""

    def __init__(self, ranks: Ranks, char_classes: np.ndarray):
        self._pretokenizer = Pretokenizer(char_classes)
        self._cache = PieceCache(
            lambda pieces: (merge_pairs(piece, ranks) for piece in pieces)
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._token_sizes = np.diff(unpack_bytes(self._tokens)[1])

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_bounds = unpack_bytes(texts)
        starts = character_starts(data)[self._pretokenizer.piece_starts(texts)]
        ids, bounds = self._cache.encode(data, starts, text_bounds)
        offsets = lengths_to_bounds(self._token_sizes.take(ids))[:-1]
        offsets -= np.repeat(text_bounds[:-1], np.diff(bounds))
        return pack_struct(
            ids=pack_bytes(ids, bounds),
            offsets=pack_lists(offsets.astype(np.int32), bounds),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, bounds = unpack_bytes(packed_ids)
        tokens = self._tokens.take(ids.view(ID_TYPE))
        if tokens.null_count:
            raise ValueError("a token ID is not in the vocabulary")
        data, offsets = unpack_bytes(tokens)
        return pack_bytes(data, offsets[bounds // ID_TYPE.itemsize])


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Encode a piece by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    get_rank, size = ranks.get, len(piece)
    if piece in ranks:
        return [ranks[piece]]
    # The token starting at i ends at ends[i], which is -1 once merged into the previous token.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = (
        (get_rank(piece[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = [pair for pair in pairs if pair[0] is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle < 0 or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, -1, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end > 0]


def _shared_codec(spark: SparkSession, ranks_path: str) -> WorkerSingleton:
    return WorkerSingleton(
        spark, lambda tables: Codec(*tables), (read_ranks(ranks_path), class_table())
    )
