"""Conversion of texts to code point arrays, and a Unicode character class lookup table."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showlens.llm.arrays import lengths_to_bounds, pack_bytes, unpack_bytes

LETTER, CAPITAL, NUMBER, WHITE, MARK, OTHER = range(6)

# The code points with Unicode's White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and row bounds of texts, which must be non-null, valid UTF-8."""
    data, _ = unpack_bytes(texts)
    codepoints = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return codepoints, lengths_to_bounds(pc.utf8_length(texts).to_numpy())


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 data."""
    return np.flatnonzero((data & 0xC0) != 0x80)


@cache
def class_table() -> np.ndarray:
    """Return the character class of each code point. Build this once and pass it to the tasks."""
    codepoints = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(str(codepoints, "utf-32-le").encode(), np.uint8)
    characters = pack_bytes(data, np.append(character_starts(data), len(data))).cast(
        pa.string()
    )
    table = np.full(0x110000, OTHER, np.uint8)
    for char_class, mask in (
        (MARK, pc.match_substring_regex(characters, r"\pM")),
        (NUMBER, pc.utf8_is_numeric(characters)),
        (LETTER, pc.utf8_is_alpha(characters)),
        (CAPITAL, pc.and_(pc.utf8_is_alpha(characters), pc.utf8_is_upper(characters))),
    ):
        table[codepoints[mask.to_numpy(zero_copy_only=False)]] = char_class
    table[WHITE_SPACE] = WHITE
    return table
