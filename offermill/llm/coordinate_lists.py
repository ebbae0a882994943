"""Task-level top-k inner product search of one anchor block against one shard of rows.

Based on LEMP (Teflioudi et al., "Fast Retrieval of Large Entries in a Matrix Product", 2015). The shard is
bucketed by vector norm, in descending order. An anchor's score threshold divided by the two norms gives a
minimum cosine similarity. If it exceeds 1, the whole bucket is pruned. Otherwise it bounds each coordinate of a
row's unit vector to a contiguous range of that coordinate's sorted list. A row is a candidate only if it is in
range for all of the anchor's focus coordinates (those with the largest magnitude).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offermill.session import pickle_module_by_value

# The first bucket is small because it only seeds the anchors' score thresholds. Later buckets double in size.
_FIRST_BUCKET, _LARGEST_BUCKET = 64, 2048
_ANCHOR_BATCH_SIZE = 128

# Margin added to every bound, well above any floating-point rounding error.
_TOLERANCE = 1e-6


class NormalizedVectors:
    """Integer ``vectors`` with their norms (``lengths``) and unit vectors (``units``). Zero vectors normalize to 0."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.units = vectors / np.maximum(self.lengths, 1)[:, None]

    def focus(self, count: int) -> np.ndarray:
        """Return the indices of each vector's top ``count`` coordinates, by descending magnitude."""
        return np.argsort(-np.abs(self.units), axis=1, kind="stable")[:, :count]


class LengthBucket(NormalizedVectors):
    """Rows with similar norms, indexed by one sorted list per unit vector coordinate."""

    def __init__(self, vectors: np.ndarray):
        super().__init__(vectors)
        columns = np.ascontiguousarray(self.units.T)
        order = np.argsort(columns, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._places, order, np.arange(len(vectors)), axis=1)
        self._lists = self._in_list(
            np.arange(len(order))[:, None], np.take_along_axis(columns, order, 1)
        ).ravel()

    def least_cosines(self, scores: np.ndarray, anchor_norms: np.ndarray) -> np.ndarray:
        """Return a lower bound on the cosine that a row in this bucket needs to reach each anchor's score."""
        norm_products = anchor_norms * np.where(
            scores > 0, self.lengths.max(), self.lengths.min()
        )
        return scores / np.maximum(norm_products, _TOLERANCE) - _TOLERANCE

    def candidates(
        self, focus: np.ndarray, values: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return an anchor-by-row candidate mask, given each anchor's ``values`` at its ``focus`` coordinates."""
        axis_angle = np.arccos(values.clip(-1, 1))
        max_angle = np.arccos(cosines.clip(-1, 1))[:, None]
        lower = np.cos(np.minimum(axis_angle + max_angle, np.pi))
        upper = np.cos(np.maximum(axis_angle - max_angle, 0))
        bounds = self._in_list(
            focus, np.stack([lower - _TOLERANCE, upper + _TOLERANCE])
        )
        starts, stops = (
            np.searchsorted(self._lists, bounds) - focus * len(self.vectors)
        ).astype(self._places.dtype)
        feasible = np.ones((len(focus), len(self.vectors)), bool)
        for coordinate, start, stop in zip(focus.T, starts.T, stops.T):
            positions = self._places[coordinate]
            feasible &= (positions >= start[:, None]) & (positions < stop[:, None])
        return feasible

    @staticmethod
    def _in_list(coordinate: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Offset values in [-1, 1] into a disjoint range per coordinate, so one binary search covers all lists."""
        return 4 * coordinate + value


class _TopKTracker:
    """Tracks the top-k rows per anchor and score band. Once a band is full, its floor rises to the k-th score."""

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, count: int):
        self.floors = floors
        self.ceilings = ceilings
        self.count = count
        self.last_ids = np.full(floors.shape, np.iinfo(np.int64).max)
        self.bands = self.scores = self.ids = np.empty(0, np.int64)

    def needed(self) -> np.ndarray:
        """Return, for each anchor, the minimum score that any of its bands still accepts."""
        return np.where(
            self.floors <= self.ceilings, self.floors, np.iinfo(np.int64).max
        ).min(axis=1)

    def offer(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        floors = self.floors[anchors]
        score = scores[:, None]
        meets_floor = (score > floors) | (
            (score == floors) & (ids[:, None] <= self.last_ids[anchors])
        )
        accepted, bands = np.nonzero(meets_floor & (score <= self.ceilings[anchors]))
        bands = np.append(self.bands, anchors[accepted] * self.floors.shape[1] + bands)
        scores = np.append(self.scores, scores[accepted])
        ids = np.append(self.ids, ids[accepted])
        order = np.lexsort((ids, -scores, bands))
        rank = np.arange(len(order)) - np.searchsorted(bands[order], bands[order]) + 1
        top_k = order[rank <= self.count]
        kth = order[rank == self.count]
        self.bands, self.scores, self.ids = bands[top_k], scores[top_k], ids[top_k]
        self.floors.flat[bands[kth]], self.last_ids.flat[bands[kth]] = (
            scores[kth],
            ids[kth],
        )


class _AnchorBatchSearch:
    """Search state for one batch of anchors, updated bucket by bucket."""

    def __init__(
        self,
        anchors: pa.Table,
        vectors: np.ndarray,
        labels: np.ndarray,
        count: int,
        focus_count: int,
    ):
        self.ids = anchors["vec_id"].to_numpy()
        self.labels = labels
        self.own = NormalizedVectors(vectors)
        self.focus = self.own.focus(focus_count)
        self.values = np.take_along_axis(self.own.units, self.focus, axis=1)
        self.leaders = _TopKTracker(
            _to_padded_matrix(anchors["floors"], fill=1),
            _to_padded_matrix(anchors["ceilings"]),
            count,
        )

    def visit(
        self,
        bucket: LengthBucket,
        ids: np.ndarray,
        labels: np.ndarray,
        same_label: bool,
    ) -> None:
        min_scores = self.leaders.needed()
        cosines = bucket.least_cosines(min_scores, self.own.lengths)
        active = np.flatnonzero(cosines <= 1)
        if not len(active):
            return
        candidates = bucket.candidates(
            self.focus[active], self.values[active], cosines[active]
        )
        candidates &= (self.labels[active, None] == labels) == same_label
        rows = np.flatnonzero(candidates.any(axis=0))
        # float64 matmul is much faster than int64, and is exact as long as no sum can exceed 2^53.
        dtype = (
            np.float64
            if self.own.lengths.max() * bucket.lengths.max() < 2**52
            else np.int64
        )
        scores = (
            self.own.vectors[active].astype(dtype)
            @ bucket.vectors[rows].astype(dtype).T
        )
        anchor, row = np.nonzero(
            candidates.take(rows, axis=1)
            & (scores >= min_scores[active, None].astype(dtype))
        )
        not_self = self.ids[active[anchor]] != ids[rows[row]]
        anchor, row = anchor[not_self], row[not_self]
        self.leaders.offer(
            active[anchor], scores[anchor, row].astype(np.int64), ids[rows[row]]
        )

    def result(self) -> pa.Table:
        anchor, band = np.divmod(self.leaders.bands, self.leaders.floors.shape[1])
        return _found(self.ids[anchor], band, self.leaders.ids, self.leaders.scores)


def find_top_k(
    anchors: pa.Table, rows: pa.Table, *, count: int, same_label: bool, focus_count: int
) -> pa.Table:
    """Find the top ``count`` rows in each score band of each anchor, excluding self-matches.

    Both tables have ``vec_id``, ``label`` and ``vector``. An anchor's bands are bounded by its ``floors`` and
    ``ceilings``. Returns ``anchor_id``, the ``band`` index, ``vec_id`` and ``score``.
    """
    if not len(anchors) or not len(rows):
        return _found(*np.empty((4, 0), np.int64))
    combined = pa.concat_tables(
        [table.select(["label", "vector"]) for table in (anchors, rows)],
        promote_options="default",
    )
    labels = pc.index_in(combined["label"], pc.unique(combined["label"])).to_numpy()
    anchor_labels, labels = np.split(labels, [len(anchors)])
    anchor_vectors, vectors = np.split(
        _to_padded_matrix(combined["vector"]), [len(anchors)]
    )
    searches = [
        _AnchorBatchSearch(
            anchors.take(batch),
            anchor_vectors[batch],
            anchor_labels[batch],
            count,
            focus_count,
        )
        for batch in _group_by_dominant_axis(anchor_vectors)
    ]
    ids = rows["vec_id"].to_numpy()
    for indices in _bucket_by_length(vectors, ids):
        bucket = LengthBucket(vectors[indices])
        for search in searches:
            search.visit(bucket, ids[indices], labels[indices], same_label)
    return pa.concat_tables(search.result() for search in searches)


def _bucket_by_length(vectors: np.ndarray, ids: np.ndarray) -> Iterator[np.ndarray]:
    order = np.lexsort((ids, -np.linalg.norm(vectors, axis=1)))
    start = 0
    size = _FIRST_BUCKET
    while start < len(order):
        yield order[start : start + size]
        start = start + size
        size = min(2 * size, _LARGEST_BUCKET)


def _group_by_dominant_axis(vectors: np.ndarray) -> list[np.ndarray]:
    """Batch anchors by direction. Similar anchors share most candidates, which one matrix product can verify."""
    order = np.argsort(np.hstack([vectors, -vectors]).argmax(axis=1), kind="stable")
    return np.split(order, range(_ANCHOR_BATCH_SIZE, len(order), _ANCHOR_BATCH_SIZE))


def _to_padded_matrix(lists: pa.ChunkedArray, fill: int = 0) -> np.ndarray:
    """Convert integer lists to matrix rows, padding shorter lists with ``fill``."""
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(sizes), max(sizes.max(), 1)), fill, np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _found(*columns: np.ndarray) -> pa.Table:
    return pa.table(list(columns), names=["anchor_id", "band", "vec_id", "score"])


pickle_module_by_value(__name__)
