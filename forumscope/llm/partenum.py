"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Two similar sets differ in few elements. The domain is split into enough partitions that some
contain at most one difference, and each partition is split into three cells. A signature hashes a
set's elements in two of a partition's three cells, so both sets share the signature that excludes
the differing element. The number of partitions depends on the size band of the smaller set.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from forumscope.llm.batches import group_offsets, group_indices, positions_in_group
from forumscope.llm.shingles import ShingleSets
from forumscope.llm.words import mix64

SIGNATURE_SCHEMA = "set_id bigint, size bigint, band int, n_spare int, signature bigint"

_CELLS = 3
_MAX_SET_SIZE = 1 << 31
# Partitions beyond the minimum, as a fraction and a fixed count. They add redundant signatures.
_EXTRA_SHARE, _EXTRA_PARTITIONS = 0.05, 2


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets with a Jaccard similarity of at least ``percent`` / 100."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"The similarity must be from 1 to 100 percent, not {self.percent}."
            )

    @cached_property
    def _band_starts(self) -> np.ndarray:
        """Band lower bounds, spaced so a set's smaller matches are in the same or previous band."""
        starts = [1]
        while starts[-1] <= _MAX_SET_SIZE:
            starts.append(starts[-1] * 100 // min(self.percent, 90) + 1)
        return np.array(starts)

    def _band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._band_starts, sizes, side="right") - 1

    def _max_differences(self, smaller_sizes: np.ndarray) -> np.ndarray:
        return smaller_sizes * (100 - self.percent) // self.percent

    def is_similar(self, left: ShingleSets, right: ShingleSets) -> np.ndarray:
        """Check element-wise whether the exact Jaccard similarity meets the threshold."""
        overlap = left.overlaps(right)
        return 100 * overlap >= self.percent * (left.sizes + right.sizes - overlap)

    def signatures(self, sets: ShingleSets) -> pa.Table:
        """Compute signatures for non-empty sets, with the columns of :data:`SIGNATURE_SCHEMA`.

        Two similar sets share more than ``n_spare`` signatures in the smaller set's band. Each can
        therefore drop its last ``n_spare`` under any global ordering and still share at least one.
        """
        bands = self._band(sets.sizes)
        min_bands = self._band(-(-sets.sizes * self.percent // 100))
        spans_bands = min_bands < bands
        cross_band_sets = ShingleSets(
            sets.hashes[np.repeat(spans_bands, sets.sizes)], sets.sizes[spans_bands]
        )
        return pa.concat_tables(
            [
                self._sign(sets, bands),
                self._sign(cross_band_sets, min_bands[spans_bands]),
            ]
        )

    def _sign(self, sets: ShingleSets, bands: np.ndarray) -> pa.Table:
        max_sizes = self._band_starts[bands + 1] - 1
        min_partitions = self._max_differences(max_sizes) // 2 + 1
        n_partitions = (
            min_partitions
            + (min_partitions * _EXTRA_SHARE).astype(np.int64)
            + _EXTRA_PARTITIONS
        )
        # A partition with d differences has at least 2 - d matching signatures.
        n_spare = (
            2 * n_partitions
            - self._max_differences(np.minimum(sets.sizes, max_sizes))
            - 1
        )
        n_cells = n_partitions * _CELLS
        top_bits = (sets.hashes >> np.uint64(34)).view(np.int64)
        cell_indices = top_bits * np.repeat(n_cells, sets.sizes) >> 30
        cell_sums = np.zeros(n_cells.sum(), np.uint64)
        np.add.at(
            cell_sums,
            np.repeat(group_offsets(n_cells)[:-1], sets.sizes) + cell_indices,
            sets.hashes,
        )
        other_cell_sums = (
            np.repeat(cell_sums.reshape(-1, _CELLS).sum(axis=1), _CELLS) - cell_sums
        )
        set_indices = group_indices(n_cells)
        return pa.table(
            {
                "set_id": sets.fingerprints()[set_indices],
                "size": sets.sizes[set_indices],
                "band": bands[set_indices].astype(np.int32),
                "n_spare": n_spare[set_indices].astype(np.int32),
                "signature": mix64(
                    mix64(other_cell_sums, positions_in_group(n_cells)),
                    bands[set_indices],
                ).view(np.int64),
            }
        )
