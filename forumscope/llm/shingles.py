"""Sets of hashed word shingles for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from forumscope.llm.batches import (
    get_bytes_and_offsets,
    group_offsets,
    group_indices,
    positions_in_group,
    to_binary_array,
)
from forumscope.llm.words import Words, mix64

_HASH_MULTIPLIER = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class ShingleSets:
    """Contiguously stored sets of the given ``sizes``, each as sorted, unique 64-bit ``hashes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ``width``-word shingles. A shorter text yields one, or none if it has no words."""
        words = Words.split(texts)
        # Zero-pad each text so that one shorter than the width still yields a full shingle.
        starts = group_offsets(words.counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[np.arange(len(words.starts)) + width * group_indices(words.counts)] = (
            words.hashes()
        )
        windows = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            windows *= _HASH_MULTIPLIER
            windows += padded[shift : shift + len(windows)]
        sizes = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = mix64(
            windows[np.repeat(starts[:-1], sizes) + positions_in_group(sizes)]
        )
        offsets = group_offsets(sizes)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        duplicates = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        duplicates = duplicates[~np.isin(duplicates, offsets)]
        return cls(
            np.delete(hashes, duplicates),
            sizes - np.diff(np.searchsorted(duplicates, offsets)),
        )

    @classmethod
    def from_arrow(cls, sets: pa.Array) -> ShingleSets:
        data, offsets = get_bytes_and_offsets(sets)
        return cls(data.view(np.uint64), np.diff(offsets) // 8)

    def to_arrow(self) -> pa.Array:
        return to_binary_array(self.hashes, self.sizes)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit content hash for each set."""
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes)])
        return mix64(np.diff(prefix_sums[group_offsets(self.sizes)]), self.sizes).view(
            np.int64
        )

    def split(self) -> list[np.ndarray]:
        return [
            self.hashes[start:stop]
            for start, stop in pairwise(group_offsets(self.sizes).tolist())
        ]

    def overlaps(self, other: ShingleSets) -> np.ndarray:
        """Return each set's intersection size with the set at the same index in ``other``."""
        merged = (
            np.sort(np.concatenate(pair)) for pair in zip(self.split(), other.split())
        )
        return np.array(
            [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in merged], np.int64
        )
