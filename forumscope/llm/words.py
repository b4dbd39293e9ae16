"""Vectorised word splitting and hashing for text batches, without a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumscope.llm.batches import (
    get_bytes_and_offsets,
    group_offsets,
    positions_in_group,
)

_BLOCK_BYTES = 8
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_BLOCK_BYTES + 1)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values, seeded by ``salt``."""
    values = values + np.atleast_1d(salt).astype(np.uint64) * _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges. ``counts`` is the word count per text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: str = string.whitespace) -> Words:
        """Lowercase A-Z in non-null ``texts`` and split them on the ASCII ``separators``."""
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        raw, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = raw.tobytes().translate(translation_table) + b" " * _BLOCK_BYTES
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
        )
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        blocks = np.ndarray(
            len(self.data) - _BLOCK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return blocks[starts] & _PREFIX_MASKS[np.minimum(lengths, _BLOCK_BYTES)]

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Return each word's prefix of ``n_bytes`` (at most eight), packed into a uint64."""
        return self._read(self.starts, np.minimum(self.lengths, n_bytes))

    def endings(self, n_bytes: int) -> np.ndarray:
        """Return each word's suffix of ``n_bytes`` (at most eight), packed into a uint64."""
        lengths = np.minimum(self.lengths, n_bytes)
        return self._read(self.starts + self.lengths - lengths, lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(mix64(self._read(self.starts, self.lengths)), self.lengths)
        long_idx = np.flatnonzero(self.lengths > _BLOCK_BYTES)
        n_tail_blocks = (self.lengths[long_idx] - 1) // _BLOCK_BYTES
        word_idx = np.repeat(long_idx, n_tail_blocks)
        offsets = (positions_in_group(n_tail_blocks) + 1) * _BLOCK_BYTES
        blocks = self._read(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(blocks), -offsets), group_offsets(n_tail_blocks)[:-1]
        )
        return hashes


def find(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``known_hashes``, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(hashes), pa.array(known_hashes)).fill_null(-1).to_numpy()
    )


def count_pair_occurrences(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two index arrays, with the count of each pair."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
