"""Exact change point detection that splits binary event sequences into constant-rate segments.

A segment's cost is concave in the position of its endpoints within a run of equal events, so optimal change points
fall only between runs. Spark reduces each sequence, however large, to its run boundaries. These are streamed in
order through optimal partitioning (Jackson et al., 2005), keeping only the few candidates that may still be optimal.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import compress, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.operators.ordered import (
    preceding_min,
    next_row,
    with_window_columns,
    position,
    running_sum,
)
from offermill.operators.skew import materialize_and_measure
from offermill.session import pickle_module_by_value, shuffle_partitions

# Segmentations whose costs differ by at most this tolerance are treated as tied.
TIE = 1e-7

# A candidate is pruned only if its excess cost is well above the tie tolerance and any rounding error.
_SAFE_MARGIN = 1e-3

# Minimum number of candidates added between pruning passes, and rate interval bisections per pass.
_SPARE_CUTS, _REFINEMENTS = 128, 20

_RESULT = ("group", "segment_no", "first", "last", "events", "hits")
_BATCH_ROWS = 10_000


def segment_by_rate(
    events: DataFrame,
    group_col: str,
    order_col: str,
    hit: Column,
    penalty_factor: float = 2.0,
) -> DataFrame:
    """Find the optimal segmentation per string ``group_col``, ordered by the unique integers in ``order_col``.

    A segment costs -2 times the log-likelihood of its hits at its own rate. Each change point adds a penalty of
    ``penalty_factor`` * log(group size). Ties go to the segmentation with the longest last segment, then the longest
    second-to-last, and so on. Returns ``group``, a 1-based ``segment_no``, the ``first`` and ``last`` order values,
    and the counts of ``events`` and ``hits``.
    """
    projected = events.select(
        F.col(group_col).alias("group"),
        F.col(order_col).alias("last"),
        hit.cast("int").alias("hit"),
    )
    projected, key_stats = materialize_and_measure(projected, ["group"])
    window_cols = {
        "events": position(),
        "hits": running_sum(F.col("hit")),
        "next": next_row("hit", "last"),
    }
    cumulative = with_window_columns(
        projected,
        ["group"],
        ["last"],
        window_cols | {"first": preceding_min(F.col("last"))},
        key_stats,
    )
    run_ends = cumulative.filter(~F.col("next.hit").eqNullSafe(F.col("hit")))
    boundaries = run_ends.select(
        "group",
        "events",
        "hits",
        "last",
        F.col("next.last").alias("following"),
        "first",
    )
    repartitioned = boundaries.repartition(
        shuffle_partitions(events.sparkSession), "group"
    )
    # The search needs each group in one task. A window guarantees that, whereas Spark may optimize away a repartition.
    group_window = Window.partitionBy("group")
    candidates = repartitioned.withColumns(
        {
            "first": F.coalesce("first", "last"),
            "size": F.max("events").over(group_window),
        }
    )

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        segments = []
        for (group, first, size), group_rows in groupby(rows, itemgetter(0, 5, 6)):
            end = _search_change_points(
                _Cut(0, 0, None, first, []),
                (row[1:5] for row in group_rows),
                penalty_factor * math.log(size),
            )
            segments += [
                (group, segment_no, *segment)
                for segment_no, segment in enumerate(_backtrack_segments(end), 1)
            ]
            if len(segments) >= _BATCH_ROWS:
                yield _to_record_batch(segments)
                segments = []
        if segments:
            yield _to_record_batch(segments)

    schema = (
        "group string, segment_no long, first long, last long, events long, hits long"
    )
    return candidates.sortWithinPartitions("group", "events").mapInArrow(
        segment_partition, schema
    )


class _Cut(NamedTuple):
    """A candidate change point between two runs, with cumulative counts and the order values on either side.

    ``origins`` holds the predecessors tied for the optimum as (excess cost, predecessor) pairs, earliest first.
    """

    events: int
    hits: int
    last: int | None
    following: int | None
    origins: list[tuple[float, "_Cut"]]


def _search_change_points(
    start: _Cut, boundaries: Iterable[tuple], penalty: float
) -> _Cut:
    """Find the optimal predecessors of each run boundary in order, and return the final boundary."""
    candidates, state, prune_threshold = [start], np.zeros((3, 1)), _SPARE_CUTS
    for events, hits, last, following in boundaries:
        lengths = events - state[0]
        costs = state[2] + lengths * _unit_cost((hits - state[1]) / lengths)
        min_cost = costs.min()
        predecessors = [
            (costs[i] - min_cost, candidates[i])
            for i in np.flatnonzero(costs <= min_cost + TIE)
        ]
        candidates.append(_Cut(events, hits, last, following, predecessors))
        state = np.column_stack([state, (events, hits, min_cost + penalty)])
        if len(candidates) > prune_threshold:
            keep_mask = _may_be_best(state)
            candidates, state = (
                list(compress(candidates, keep_mask)),
                state[:, keep_mask],
            )
            prune_threshold = 2 * len(candidates) + _SPARE_CUTS
    return candidates[-1]


def _may_be_best(state: np.ndarray) -> np.ndarray:
    """Return a mask of candidates that may still start an optimal segment, given their events, hits and minimum costs.

    Uses functional pruning (Maidstone et al., 2017): a candidate is dominated if, for every future rate, another is
    cheaper. To prove this, rates are split into intervals, refined where the best candidate changes, and each candidate
    is compared with the best one in each interval. Their cost difference is convex or concave in the rate, so its
    minimum is at an interval endpoint or at the hit rate between the two candidates. Without pruning, a constant-rate
    segment would take quadratic time.
    """
    events, hits, costs = state

    def find_best_candidates(rates: np.ndarray) -> np.ndarray:
        return (costs - _cost_at(rates[:, None], events, hits)).argmin(axis=1)

    trailing_rates = (hits[-1] - hits[:-1]) / (events[-1] - events[:-1])
    edges = np.unique(
        np.append([0, 1], trailing_rates[:_SPARE_CUTS]).clip(1e-16, 1 - 1e-16)
    )
    for _ in range(_REFINEMENTS):
        split_indices = np.flatnonzero(np.diff(find_best_candidates(edges)))
        edges = np.union1d(edges, (edges[split_indices] + edges[split_indices + 1]) / 2)
    low = edges[:-1, None]
    high = edges[1:, None]
    best = find_best_candidates(edges[:-1])[:, None]
    deltas = events[best] - events, hits[best] - hits
    segment_rate = (deltas[1] / (deltas[0] + (deltas[0] == 0))).clip(low, high)
    excess = (
        costs
        - costs[best]
        + np.minimum.reduce(
            [_cost_at(rate, *deltas) for rate in (low, high, segment_rate)]
        )
    )
    return (excess <= _SAFE_MARGIN).any(axis=0)


def _backtrack_segments(end: _Cut) -> list[tuple[int, int, int, int]]:
    """Backtrack from ``end``, picking the earliest predecessor that keeps the total cost within the tie tolerance."""
    segments, tolerance = [], TIE
    while end.origins:
        excess, start = next(origin for origin in end.origins if origin[0] <= tolerance)
        segments.append(
            (
                start.following,
                end.last,
                end.events - start.events,
                end.hits - start.hits,
            )
        )
        end, tolerance = start, tolerance - excess
    return segments[::-1]


def _cost_at(rate: np.ndarray, events: np.ndarray, hits: np.ndarray) -> np.ndarray:
    return -2 * (hits * np.log(rate) + (events - hits) * np.log1p(-rate))


def _unit_cost(rates: np.ndarray) -> np.ndarray:
    return -2 * (
        rates * np.log(rates + (rates == 0))
        + (1 - rates) * np.log(1 - rates + (rates == 1))
    )


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(map(pa.array, zip(*rows))), names=_RESULT)


pickle_module_by_value(__name__)
