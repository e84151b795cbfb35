"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that its bytes encode to the same two tokens (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). Of the tokens ending at a given byte, exactly one is therefore compatible with
the last token of the preceding prefix. A table of each prefix's last token represents the encodings
of all prefixes. It is built in linear time, appends only extend it, and edits change it only
locally. Each task builds the tables for the distinct pieces in a megabyte of text in a vectorised
pass, one byte position at a time.

Token ids match tiktoken for the same ranks and pattern, without special tokens. No operation here
shuffles. Null text is treated as empty, invalid UTF-8 becomes U+FFFD, and duplicate rows encode
identically. Result columns overwrite input columns of the same name. Empty input returns no rows.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.frames import array_literal, text_bytes
from flowsieve.llm.pieces import SPLIT_PATTERN, split_text, split_texts
from flowsieve.llm.texts import RaggedArray, make_text_udf

# Larger batches have a smaller fraction of distinct pieces to encode.
_BYTES_AT_ONCE = 1 << 20
# One vectorised step costs about as much as this many scalar steps.
_FEWEST_SIDE_BY_SIDE = 32
_MEMO_BITS, _SINGLE_STEPS_KEPT = 20, 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """Tokens ordered by rank, which is also their id, and the pre-tokenisation pattern."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if sorted(self.tokens[:256]) != [bytes([byte]) for byte in range(256)]:
            raise ValueError("the first 256 tokens must be the single bytes")

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        by_rank = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        return cls(tuple(by_rank[rank] for rank in range(len(by_rank))), pattern)


class _PairCache:
    """A 12 MB direct-mapped cache for a function of two integers."""

    def __init__(self, compute: Callable[[int, int], int]) -> None:
        self.of_one = lru_cache(_SINGLE_STEPS_KEPT)(compute)
        self._keys = np.full(1 << _MEMO_BITS, -1, np.int64)
        self._results = np.zeros(1 << _MEMO_BITS, np.int32)

    def of_many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the result for each pair. A cache miss evicts the entry in its hash slot."""
        keys = left.astype(np.int64) << 32 | right
        slots = (keys * 0x5851F42D4C957F2D >> 64 - _MEMO_BITS) & (len(self._keys) - 1)
        results = self._results[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            _, first_idx, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            pairs = left[misses[first_idx]].tolist(), right[misses[first_idx]].tolist()
            results[misses] = np.fromiter(map(self.of_one, *pairs), np.int32)[inverse]
            self._keys[slots[misses]] = keys[misses]
            inserted = misses[self._keys[slots[misses]] == keys[misses]]
            self._results[slots[inserted]] = results[inserted]
        return results


def _find_longest_suffix(text: bytes, lookup: Mapping[bytes, int]) -> int:
    """Return the value of the longest key that is a suffix of ``text``, or -1 if there is none."""
    while text and text not in lookup:
        text = text[1:]
    return lookup.get(text, -1)


class PrefixEncoder:
    """A BPE encoder that finds the last token of each prefix of a piece, then backtracks.

    Candidate tokens come from an Aho-Corasick automaton, whose state is the longest token prefix
    that the input so far ends with. Candidates are tried longest first.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pattern = vocabulary.pattern
        self._tokens = vocabulary.tokens
        self._sizes = np.array(list(map(len, self._tokens)))
        self._max_size = int(self._sizes.max())
        self._ranks: dict[bytes, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._states = {b"": 0}
        for rank, token in enumerate(self._tokens):
            if len(token) > 1:
                self._halves[rank] = self._last_merge(token)
            self._ranks[token] = rank
            for size in range(1, len(token) + 1):
                self._states.setdefault(token[:size], len(self._states))

        self._tails = list(self._states)
        self._longest = np.array(
            [_find_longest_suffix(tail, self._ranks) for tail in self._tails]
        )
        self._shorter = np.array(
            [_find_longest_suffix(tok[1:], self._ranks) for tok in self._tokens]
        )
        self._steps, self._fits = _PairCache(self._next_state), _PairCache(
            self._stay_apart
        )

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        """Return the two lower-ranked tokens whose merge produces ``token``."""
        for split_at in range(1, len(token)):
            pair = self._ranks.get(token[:split_at]), self._ranks.get(token[split_at:])
            if None not in pair and self._stay_apart(*pair):
                return pair
        raise ValueError(
            f"merging tokens of lower rank never gives the token {token!r}"
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between two tokens by undoing their merges."""
        next_merge = math.inf
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], math.inf)
            >= next_merge
        ):
            if left < 256 and right < 256:
                return True
            # Merges of equal rank are applied left to right.
            if left > right:
                next_merge, left = left, self._halves[left][1]
            else:
                next_merge = right + 1
                right = self._halves[right][0]
        return False

    def _next_state(self, state: int, byte: int) -> int:
        return _find_longest_suffix(self._tails[state] + bytes([byte]), self._states)

    def _complete(self, table: list[int], piece: bytes) -> list[int]:
        """Extend a partial prefix table in place to cover the whole piece."""
        state = 0
        for pos in range(max(0, len(table) - self._max_size), len(piece)):
            state = self._steps.of_one(state, piece[pos])
            if pos < len(table):
                continue
            token = self._longest.item(state)
            while (size := self._sizes.item(token)) <= pos:
                if self._fits.of_one(table[-size], token):
                    break
                token = self._shorter.item(token)
            table.append(token)
        return table

    def _fill_side_by_side(self, pieces: RaggedArray) -> np.ndarray:
        """Return the concatenated prefix tables, as a vectorised :meth:`_complete`.

        Pieces must be sorted by descending length.
        """
        table = np.empty(len(pieces.values), np.int64)
        states = np.zeros_like(pieces.sizes)
        active_counts = len(states) - np.cumsum(np.bincount(pieces.sizes))[:-1]
        for pos, n_pieces in enumerate(active_counts):
            idx = pieces.offsets[:n_pieces] + pos
            states = self._steps.of_many(states[:n_pieces], pieces.values[idx])
            table[idx] = self._longest[states]
            idx = idx[self._sizes[table[idx]] <= pos]
            while len(idx):
                tokens = table[idx]
                idx = idx[
                    self._fits.of_many(table[idx - self._sizes[tokens]], tokens) == 0
                ]
                table[idx] = self._shorter[table[idx]]
        return table

    def _encode_side_by_side(self, pieces: RaggedArray) -> pa.Array:
        """Return each piece's token ids, using a vectorised form of :meth:`ids_of`."""
        table = self._fill_side_by_side(pieces)
        is_token_end = np.zeros(len(pieces.values), bool)
        starts = pieces.offsets[:-1]
        idx = pieces.offsets[1:] - 1
        while len(active := np.flatnonzero(idx >= starts)):
            starts, idx = starts[active], idx[active]
            is_token_end[idx] = True
            idx -= self._sizes[table[idx]]
        token_ends = np.flatnonzero(is_token_end)
        ids = table[token_ends].astype(np.int32)
        return RaggedArray(ids, np.searchsorted(token_ends, pieces.offsets)).to_arrow()

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. The longest are too few to vectorise, so they use the scalar path."""
        order = np.argsort(-pc.binary_length(pieces).to_numpy())
        long, short = (
            pieces.take(part) for part in np.split(order, [_FEWEST_SIDE_BY_SIDE])
        )
        long_ids = [
            self.ids_of(self._complete([], piece)) for piece in long.to_pylist()
        ]
        short_ids = self._encode_side_by_side(RaggedArray.of_bytes(short))
        return pa.concat_arrays([pa.array(long_ids, short_ids.type), short_ids]).take(
            np.argsort(order)
        )

    def ids_of(self, table: Sequence[int]) -> list[int]:
        """Recover token ids from a prefix table by backtracking from the last token."""
        ids, end = [], len(table)
        while end:
            ids.append(token := table[end - 1])
            end -= len(self._tokens[token])
        return ids[::-1]

    def encode_all(self, texts: Sequence[str]) -> RaggedArray:
        """Return the token ids of each text."""
        pieces = split_texts(texts, self._pattern)
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return RaggedArray(
            ids.values.to_numpy(), ids.offsets.take(pieces.offsets).to_numpy()
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return self.encode_all([text]).values

    def revise(
        self, text: str, old_text: str = "", old_table: Sequence[int] = ()
    ) -> list[int]:
        """Build the prefix table for ``text``, reusing unaffected entries from ``old_table``."""
        new = split_text(text, self._pattern)
        old = split_text(old_text, self._pattern)
        prefix = commonprefix([new, old])
        new, old = new[len(prefix) :], old[len(prefix) :]
        suffix = commonprefix([new[::-1], old[::-1]])

        start = sum(map(len, prefix))
        n_unchanged = len(commonprefix([new[0], old[0]])) if new and old else 0
        table = list(old_table[:start])
        reused = list(old_table[start : start + n_unchanged])
        for piece in new[: len(new) - len(suffix)]:
            table += self._complete(reused, piece)
            reused = []
        return table + list(old_table[len(old_table) - sum(map(len, suffix)) :])


_get_cached_encoder = lru_cache(maxsize=1)(PrefixEncoder)


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    return _get_cached_encoder(vocabulary).encode_all(_decode_utf8(texts)).to_arrow()


def _count(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    return _encode_batch(vocabulary, texts).value_lengths().cast(pa.int64())


def _encode_revision_batch(
    vocabulary: Vocabulary, texts: pa.Array, olds: pa.Array, tables: pa.Array
) -> pa.Array:
    encoder = _get_cached_encoder(vocabulary)
    new_tables = [
        encoder.revise(text, old, table) if table else encoder.revise(text)
        for text, old, table in zip(
            _decode_utf8(texts), _decode_utf8(olds), tables.to_pylist()
        )
    ]
    fields = new_tables, [encoder.ids_of(table) for table in new_tables]
    arrays = [pa.array(field, pa.list_(pa.int32())) for field in fields]
    return pa.StructArray.from_arrays(arrays, ["last_tokens", "token_ids"])


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids``, the untruncated encoding of each text."""
    batch_fn = partial(_encode_batch, vocabulary)
    encode_udf = make_text_udf(
        docs.sparkSession, batch_fn, "array<int>", _BYTES_AT_ONCE
    )
    return docs.withColumn("token_ids", encode_udf(text_bytes(text)))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text."""
    count_udf = make_text_udf(
        docs.sparkSession, partial(_count, vocabulary), "long", _BYTES_AT_ONCE
    )
    return docs.withColumn("n_tokens", count_udf(text_bytes(text)))


def encode_revisions(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    old_text: str | None = None,
) -> DataFrame:
    """Add ``token_ids`` and ``last_tokens``, the prefix table with one token per byte of text.

    To re-encode incrementally after appends or edits, set ``old_text`` to the column that
    ``last_tokens`` was computed from. Only the changed span is then encoded. Rows whose table is
    null or does not match the old text's byte length are encoded from scratch.
    """
    old_bytes = text_bytes(F.lit(""))
    old_table = F.lit(None).cast("array<int>")
    if old_text is not None:
        old_bytes = text_bytes(old_text)
        old_table = F.when(
            F.size("last_tokens") == F.length(old_bytes), F.col("last_tokens")
        )
    schema = "last_tokens array<int>, token_ids array<int>"
    revise_udf = make_text_udf(
        docs.sparkSession, partial(_encode_revision_batch, vocabulary), schema
    )
    revised = revise_udf(text_bytes(text), old_bytes, old_table)
    return docs.withColumns(
        {name: revised[name] for name in ("token_ids", "last_tokens")}
    )


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Return null for a null array or an unknown id."""
    hex_tokens = array_literal([token.hex() for token in vocabulary.tokens], "string")
    return F.unhex(
        F.array_join(F.transform(ids, lambda token: F.get(hex_tokens, token)), "", "??")
    )
