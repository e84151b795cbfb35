"""Pre-tokenize texts into the pieces within which byte-level BPE merges are applied.

As in tiktoken, only characters defined in Unicode 16 count as letters or digits.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex

# The pre-tokenization regex of the GPT-2 tokenizer family. Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and digits newer than Unicode 16 that the ``regex`` package recognizes.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
)
# Match one wide range first so that most characters skip the check against all the narrow ranges.
_NEWER_CHARACTER = re.compile(f"[{_NEWER[0]}-{_NEWER[-1]}](?<=[{_NEWER}])")
_UNASSIGNED = "\uffff"

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_OTHER, _LETTER, _DIGIT, _SPACE = range(4)


def split_text(text: str, pattern: str) -> list[bytes]:
    """Return the pattern's matches as UTF-8, treating post-Unicode 16 characters as unassigned."""
    matches = regex.finditer(pattern, _NEWER_CHARACTER.sub(_UNASSIGNED, text))
    return [text[match.start() : match.end()].encode() for match in matches]


def split_texts(texts: Sequence[str], pattern: str) -> pa.ListArray:
    """Split each text into pieces, using a vectorized fast path for ``SPLIT_PATTERN``."""
    if pattern != SPLIT_PATTERN:
        return pa.array(
            [split_text(text, pattern) for text in texts], pa.list_(pa.binary())
        )
    joined = "".join(texts)
    text_starts = np.cumsum([0, *map(len, texts)])
    starts = _mark_piece_starts(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), text_starts
    )

    encoded = joined.encode()
    # UTF-8 continuation bytes start with the bits 10.
    is_lead_byte = np.append(np.frombuffer(encoded, np.uint8) >> 6 != 0b10, True)
    byte_starts = np.zeros_like(is_lead_byte)
    byte_starts[is_lead_byte] = starts
    offsets = np.flatnonzero(byte_starts).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    pieces = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(np.flatnonzero(starts), text_starts), pieces
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, digit, whitespace or other."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    characters = _NEWER_CHARACTER.sub(_UNASSIGNED, characters)
    char_classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _mark_piece_starts(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of ``SPLIT_PATTERN`` match starts in concatenated texts, plus the end offset."""
    char_classes = _build_char_class_table()[code_points]
    is_space = char_classes == _SPACE
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_starts] = True

    starts = is_text_start.copy()
    starts[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last character of a whitespace run; if it is a space, it starts the next piece.
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
    starts[:-2] |= is_last_space
    starts[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1], starts[matches + len(contraction)] = False, True
    return starts
