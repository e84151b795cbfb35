"""Vectorized word and shingle hashing with NumPy, applied to bounded slices of each batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from flowsieve.runtime import ship_package

_SLICE_BYTES = 1 << 18
_WORDS_PER_CHUNK = 1 << 13
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def slice_batch(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Split a batch into row slices of at most ``slice_bytes`` plus the slice's first text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return [slice(start, stop) for start, stop in pairwise([*starts, len(texts)])]


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    slice_bytes: int = _SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to an array of ``return_type``.

    The first column must contain non-null texts as bytes. Batches are split with
    :func:`slice_batch`, so the memory used by ``func`` scales with the longest text rather than
    with Spark's batch size.
    """
    ship_package(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_batch(columns[0], slice_bytes):
                yield func(*(column[row_slice] for column in columns))

    return F.arrow_udf(apply_to_slices, return_type)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mix of unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build a ragged array with one row of bytes per text."""
        text_list = pa.ListArray.from_arrays([0, len(texts)], texts)
        joined = pc.binary_join(text_list, pa.scalar(b"", texts.type))[0].as_py()
        return cls.of_sizes(
            np.frombuffer(joined, np.uint8), pc.binary_length(texts).to_numpy()
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build a ragged array from an Arrow array of numeric lists."""
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Split texts on ASCII whitespace, lowercase A-Z and return a 64-bit hash of each word."""
    data = texts.values
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    after_boundary = np.append(True, ~in_word)
    after_boundary[texts.offsets] = True
    is_word_start = in_word & after_boundary[:-1]

    chars = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(chars))
    hashes = np.empty(len(word_offsets) - 1, np.uint64)
    for start in range(0, len(hashes), _WORDS_PER_CHUNK):
        chunk = word_offsets[start : start + _WORDS_PER_CHUNK + 1]
        pos = np.arange(chunk[0], chunk[-1]) - np.repeat(chunk[:-1], np.diff(chunk))
        packed = (pos << 8 | _LOWERCASE_TABLE.take(chars[chunk[0] : chunk[-1]])).view(
            np.uint64
        )
        sums = np.add.reduceat(splitmix64(packed), chunk[:-1] - chunk[0])
        hashes[start : start + len(sums)] = splitmix64(sums)
    return RaggedArray(
        hashes, np.searchsorted(np.flatnonzero(is_word_start), texts.offsets)
    )


def shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each text's distinct shingles of ``width`` words as 64-bit hashes.

    A text with fewer words yields a single shingle of all its words, or none if it has no words.
    """
    counts = np.minimum(words.sizes, np.maximum(words.sizes - width + 1, 1))
    # Zero-pad each text so that short texts still produce a full-width shingle.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[offset : offset + len(hashes)]
    starts = words.offsets[:-1] + np.arange(len(counts)) * (width - 1)
    shingles = RaggedArray.of_sizes(
        splitmix64(hashes[concat_ranges(starts, counts)]), counts
    )

    for row in shingles:
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        shingles.values[unique_idx], np.searchsorted(unique_idx, shingles.offsets)
    )
