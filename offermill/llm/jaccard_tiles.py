"""Per-task step of the Jaccard join: find all links between two blocks of sets.

Uses two optimizations from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017):

- Each inverted list is split into blocks by set size, each sorted by position. A probe scans only the blocks of
  feasible sizes, and stops each scan at the first entry that fails the positional filter.
- A set that is highly similar to an already processed set skips the index probe. Its overlaps are derived from
  that set's, adjusted for the few elements in which the two differ.

Elements are weighted. Positions are expressed as ``rest``, the suffix weight from an element to the end of its set.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offermill.session import pickle_module_by_value

# A set within this Jaccard distance of a probed set derives its overlaps from that set's results.
_DERIVATION_RADIUS = 0.2


class _TileIndex:
    """Forward and inverted index over the sets in a tile."""

    def __init__(self, sizes: np.ndarray, segments: pa.ListArray):
        rests, shingles, weights = (
            segments.flatten().field(name).to_numpy()
            for name in ("rest", "shingle", "weight")
        )
        _, first_indices, self.elements = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        self.sizes = sizes
        self.span = int(sizes.max()) + 1
        self.rests = rests
        self.weights = weights[first_indices]
        set_indices = pc.list_parent_indices(segments).to_numpy()
        self.set_starts = np.searchsorted(set_indices, np.arange(len(sizes) + 1))

        order = np.lexsort((-rests, sizes[set_indices], self.elements))
        self.listed = set_indices[order]
        self.list_starts = np.searchsorted(
            self.elements[order], np.arange(len(self.weights) + 1)
        )
        keys = self.elements[order] * self.span + sizes[self.listed]
        self.block_keys, self.block_starts, blocks = np.unique(
            keys, return_index=True, return_inverse=True
        )
        self.entry_keys = blocks * self.span - rests[order]

    def search(self, probe: int, threshold: float) -> np.ndarray:
        """Return the candidate sets that pass the size and positional filters for ``probe``."""
        probe_slice = slice(*self.set_starts[probe : probe + 2])
        size = self.sizes[probe]
        max_sizes = np.minimum(
            self.rests[probe_slice] * (1 + 1 / threshold) - size, self.span - 1
        ).astype(np.int64)
        base_keys = self.elements[probe_slice] * self.span
        first_blocks = np.searchsorted(
            self.block_keys, base_keys + int(threshold * size)
        )
        blocks, _ = _expand_ranges(
            first_blocks,
            np.searchsorted(self.block_keys, base_keys + max_sizes, "right"),
        )
        min_overlaps = (
            threshold / (1 + threshold) * (size + self.block_keys[blocks] % self.span)
        ).astype(np.int64)
        stops = np.searchsorted(
            self.entry_keys, blocks * self.span - min_overlaps, "right"
        )
        entries, _ = _expand_ranges(self.block_starts[blocks], stops)
        return np.flatnonzero(np.bincount(self.listed[entries]))

    def overlaps(self, probe: int, others: np.ndarray) -> np.ndarray:
        """Return the weighted overlap of ``probe`` with each set in ``others``."""
        entries, range_ids = _expand_ranges(
            self.set_starts[others], self.set_starts[others + 1]
        )
        return np.bincount(
            range_ids, self._as_vector(probe)[self.elements[entries]], len(others)
        ).astype(np.int64)

    def correction(self, probe: int, similar: int) -> np.ndarray:
        """Return each set's overlap with ``similar`` minus its overlap with ``probe``."""
        difference = self._as_vector(similar) - self._as_vector(probe)
        changed = np.flatnonzero(difference)
        entries, range_ids = _expand_ranges(
            self.list_starts[changed], self.list_starts[changed + 1]
        )
        return np.bincount(
            self.listed[entries], difference[changed][range_ids], len(self.sizes)
        ).astype(np.int64)

    def _as_vector(self, index: int) -> np.ndarray:
        elements = self.elements[self.set_starts[index] : self.set_starts[index + 1]]
        vector = np.zeros_like(self.weights)
        vector[elements] = self.weights[elements]
        return vector


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link the sets in block ``left`` with those in block ``right``, which may be the same block.

    Returns one row per linked set rather than per pair: ``set_id``, the ``root`` of its connected component
    within this tile, and ``n_links``, the sum of ``copies`` over the sets it links with.
    """
    sizes, copies, ids = (
        tile[name].to_numpy() for name in ("size", "copies", "set_id")
    )
    is_left, is_right = (
        pc.equal(tile["block"], tile[side]).to_numpy() for side in ("left", "right")
    )
    index = _TileIndex(sizes, tile["segments"].combine_chunks())
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    is_pending = is_left.copy()

    def record_links(probe: int, others: np.ndarray, overlaps: np.ndarray) -> None:
        is_match = (
            overlaps * threshold.denominator
            >= (sizes[probe] + sizes[others] - overlaps) * threshold.numerator
        )
        # Within a block, record each link only from the set with the lower index.
        matches = others[
            is_match & is_right[others] & ((others > probe) | ~is_left[others])
        ]
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        if (roots[matches] != roots[probe]).any():
            roots[np.isin(roots, roots[matches])] = roots[probe]
        is_pending[probe] = False

    # Jaccard distance obeys the triangle inequality, so widening the search by the radius finds all
    # matches of every set within that radius.
    radius = min(_DERIVATION_RADIUS, float(threshold) / 2)
    for probe in np.flatnonzero(is_left):
        if is_pending[probe]:
            candidates = index.search(probe, float(threshold) - radius - 1e-9)
            overlaps = index.overlaps(probe, candidates)
            record_links(probe, candidates, overlaps)
            is_similar = overlaps >= (1 - radius) * (
                sizes[probe] + sizes[candidates] - overlaps
            )
            for similar in candidates[is_similar & is_pending[candidates]]:
                record_links(
                    similar,
                    candidates,
                    overlaps + index.correction(probe, similar)[candidates],
                )
    return pa.table({"set_id": ids, "root": ids[roots], "n_links": link_counts}).filter(
        link_counts > 0
    )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the ranges, and the index of the range each value came from."""
    lengths = np.maximum(stops - starts, 0)
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
        range_ids,
    )


pickle_module_by_value(__name__)
