"""Encode text with a tokenizer file, caching token IDs per word for speed.

In tables, a document's IDs are stored as one binary value of little-endian uint32 integers, so
Spark can move them without per-element overhead and ``numpy.frombuffer`` can read them zero-copy.
"""

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Sequence
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from showlens.llm.arrays import pack_bytes, unpack_bytes
from showlens.llm.tasks import WorkerSingleton
from showlens.llm.words import is_whitespace

ID_TYPE = np.dtype("<u4")
# About 150 MB per Python worker.
MAX_CACHED_PIECES = 1_000_000
MAX_CACHED_PIECE_BYTES = 48
PIECES_PER_CALL = 1000

# Tokenizer steps that process whitespace-separated words independently. The splitting steps also
# force a token boundary where whitespace begins and between a letter and a following non-letter.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_NEUTRAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "NFC"},
    {"type": "Lowercase"},
)
# Latin-1 letters in UTF-8, with an optional leading space. The steps above never split such a word.
_PLAIN_WORD = re.compile(rb" ?[A-Za-z]*(?:\xC3[^\x97\xB7][A-Za-z]*)*(?<! )")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class PieceCache:
    """Encodes texts that are already split into pieces, tokenising only the cache misses."""

    def __init__(self, encode_fn: Callable[[list[bytes]], Iterable[Sequence[int]]]):
        self._encode = encode_fn
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, piece_starts: np.ndarray, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-text offsets. Each text must start on a piece boundary."""
        pieces = pack_bytes(
            data, np.append(piece_starts, len(data))
        ).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._look_up(unique_pieces), pa.large_binary()).take(
            pieces.indices
        )
        ids, piece_bounds = unpack_bytes(encoded)
        bounds = piece_bounds[piece_starts.searchsorted(text_bounds)]
        return ids.view(ID_TYPE), bounds // ID_TYPE.itemsize

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, pieces))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        # Evict the newest entries first (LIFO), since frequent pieces tend to be cached early.
        while self._known and len(self._known) + len(miss_indices) > MAX_CACHED_PIECES:
            self._known.popitem()
        for i, ids in zip(
            miss_indices, self._encode([pieces[i] for i in miss_indices])
        ):
            encoded[i] = array("I", ids).tobytes()
            if len(pieces[i]) <= MAX_CACHED_PIECE_BYTES:
                self._known[pieces[i]] = encoded[i]
        return encoded


class LibraryEncoder:
    """Encodes text with the ``tokenizers`` library, without adding or recognising special tokens.

    When the tokenizer pipeline allows it, texts are encoded and cached word by word.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        self._by_word = _encodes_words_independently(settings)
        self._step_types = [step["type"] for step in _tokenizer_steps(settings)]
        self._byte_characters = _byte_characters()
        self._cache = PieceCache(self._encode_pieces)
        self.max_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-text offsets, with ``end_id`` appended to each text."""
        data, text_bounds = unpack_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = _token_boundary_mask(data)
        is_boundary[text_bounds] = True
        ids, bounds = self._cache.encode(
            data, np.flatnonzero(is_boundary[:-1]), text_bounds
        )
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode_pieces(self, pieces: list[bytes]) -> Iterable[Sequence[int]]:
        tokenize = self._tokenizer.model.tokenize
        # The library returns large objects, so encode in batches to limit memory use.
        for start in range(0, len(pieces), PIECES_PER_CALL):
            batch = pieces[start : start + PIECES_PER_CALL]
            plain_mask = [
                self._by_word and _PLAIN_WORD.fullmatch(piece) for piece in batch
            ]
            word_tokens = map(tokenize, self._spelled(compress(batch, plain_mask)))
            texts = [
                piece.decode()
                for piece, is_plain in zip(batch, plain_mask)
                if not is_plain
            ]
            encodings = iter(
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            )
            for is_plain in plain_mask:
                yield (
                    [token.id for token in next(word_tokens)]
                    if is_plain
                    else next(encodings).ids
                )

    def _spelled(self, plain_words: Iterable[bytes]) -> list[str]:
        """Normalise and pre-tokenise plain words into the form the tokenizer's model expects.

        This bypasses the library's steps, whose per-character alignment tracking takes three times
        as long as the merges.
        """
        words = b"\n".join(plain_words).decode()
        for step_type in self._step_types:
            if step_type == "Lowercase":
                words = words.lower()
            elif step_type == "Split":
                words = words.replace(" ", "")
            elif step_type == "ByteLevel":
                words = charmap_decode(words.encode(), "strict", self._byte_characters)[
                    0
                ]
                return words.split(self._byte_characters[ord("\n")])
        return words.split("\n")


def shared_encoder(spark: SparkSession, tokenizer_path: str) -> WorkerSingleton:
    """Return a per-worker ``LibraryEncoder`` singleton. Only the driver needs to read the file."""
    return WorkerSingleton(
        spark, LibraryEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that no token can span."""
    is_space = is_whitespace(data)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    # Non-ASCII whitespace is two UTF-8 bytes starting with C2, or three starting with E1 to E3.
    may_end_whitespace = is_space.copy()
    may_end_whitespace[1:] |= data[:-1] == 0xC2
    may_end_whitespace[2:] |= data[:-2] - np.uint8(0xE1) <= 2
    ends_letter_run = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    return ends_letter_run | (is_space[1:] & ~may_end_whitespace[:-1])


def _byte_characters() -> str:
    """Return the byte-level alphabet: printable bytes map to Latin-1, others to U+0100 and up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    extra_code_points = iter(range(256, 512))
    return "".join(
        chr(byte if byte in printable else next(extra_code_points))
        for byte in range(256)
    )


def _tokenizer_steps(settings: dict) -> list[dict]:
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := settings.get(stage):
            steps += step.get(sequence_key, [step])
    return steps


def _encodes_words_independently(settings: dict) -> bool:
    def matches_any(step: dict, known_steps: Sequence[dict]) -> bool:
        return any(options.items() <= step.items() for options in known_steps)

    steps = _tokenizer_steps(settings)
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _NEUTRAL_STEPS) for step in steps)
        and all(step["type"] != "ByteLevel" for step in steps[:-1])
        and all(token["special"] for token in settings["added_tokens"])
    )
