"""Sort a corpus into shards of equal byte size with a single shuffle, using histogram sort.

A range partitioner estimates its bounds from a sample of rows. This module instead counts the exact bytes
below candidate bounds, on a narrow table of keys and sizes, and refines the candidates until they are within
tolerance (Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm", 1993).
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.functions.columns import constant_array, count_below
from offermill.llm.corpus import unused_column_name
from offermill.session import materialize, shuffle_partitions

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Number of new candidate bounds per round, and the minimum per unresolved range.
_PROBES_PER_ROUND = 4096
_PROBES_PER_RANGE = 4


class _Bound(NamedTuple):
    """An inclusive upper bound in the sort order: rows equal to it count as below it."""

    key: int
    tie: int


@dataclass(frozen=True)
class _Splitter:
    bound: _Bound
    rows_below: int
    bytes_below: int


@dataclass(frozen=True)
class _Range:
    """The rows between two adjacent candidate bounds, with the min and max of their keys and tiebreakers."""

    start: _Splitter
    end: _Splitter
    keys: tuple[int, int]
    ties: tuple[int, int]

    def probes(self, count: int) -> set[_Bound]:
        """Return evenly spaced bounds over the key range, or over the tiebreaker range if there is only one key."""
        is_single_key = self.keys[0] == self.keys[1]
        low, high = self.ties if is_single_key else self.keys
        points = {
            low + (high - low) * step // (count + 1) for step in range(1, count + 1)
        } - {high}
        return {
            _Bound(self.keys[0], point) if is_single_key else _Bound(point, _HIGHEST)
            for point in points
        }


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    *,
    key: Column | None = None,
    tolerance: float = 1e-4,
    group_slack: float = 0.01,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one for a separator), ``shard``, and ``slot`` (0-based position in the shard).

    key: integer sort key. Defaults to a hash of the text, which randomizes the corpus order and keeps
        identical texts adjacent.
    tolerance: maximum deviation of a shard boundary from its target, as a fraction of the shard size. If no
        row boundary is that close, the nearest one is used.
    group_slack: deviation allowed to keep rows with the same key together. Larger groups are split; a fourth
        column, ``group_cut``, flags every row whose key spans multiple shards.

    A null text has size 1, null keys sort first, and ties are broken by a hash of ``doc_id``, even if null. Rows
    with the same key and id stay together and each get a slot. Texts are never split, so one larger than a shard
    leaves other shards empty. Empty input gives empty output. Existing columns with the four new names are
    replaced; all others are preserved. ``docs`` is read twice and must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    order_col = unused_column_name(docs, "order")
    partition_col = unused_column_name(docs, "piece")
    sort_key = F.coalesce(
        (F.xxhash64("text") if key is None else key).cast("bigint"), F.lit(_LOWEST)
    )
    composite_key = F.struct(
        sort_key.alias("key"), F.shiftright(F.xxhash64("doc_id"), 1).alias("tie")
    )
    keyed_docs = docs.withColumns(
        {
            order_col: composite_key,
            "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1,
        }
    )

    # Each shard is sorted in several partitions. Their row offsets are known, so slots need no second pass.
    partitions_per_shard = math.ceil(shuffle_partitions(docs.sparkSession) / num_shards)
    keys = materialize(keyed_docs.select(F.col(order_col).alias("order"), "size"))
    starts = _find_splitters(
        keys, num_shards, partitions_per_shard, tolerance, group_slack
    )
    slot_offsets = [
        start.rows_below - starts[i - i % partitions_per_shard].rows_below
        for i, start in enumerate(starts)
    ]
    split_keys = {
        start.bound.key
        for start in starts[::partitions_per_shard]
        if start.bound.tie not in (_LOWEST, _HIGHEST)
    }

    assigned_docs = keyed_docs.withColumn(
        partition_col,
        _count_bounds_below([start.bound for start in starts[1:]], F.col(order_col)),
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(
            F.col(order_col)["key"], F.col(order_col)["tie"]
        )
    )
    shard_columns = {
        "shard": F.floor(F.col(partition_col) / partitions_per_shard).cast("int"),
        "slot": constant_array(slot_offsets, "bigint")[F.col(partition_col)]
        + row_number
        - 1,
        "group_cut": F.col(order_col)["key"].isin(sorted(split_keys)),
    }
    return (
        assigned_docs.repartitionById(len(starts), partition_col)
        .withColumns(shard_columns)
        .drop(order_col, partition_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write one ``shard=N`` Parquet directory per shard. Reading its files in name order gives rows in slot order."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _find_splitters(
    keys: DataFrame,
    num_shards: int,
    partitions_per_shard: int,
    tolerance: float,
    group_slack: float,
) -> list[_Splitter]:
    """Find the start of each partition. Collected data is bounded by the partition count, regardless of row count."""
    num_partitions = num_shards * partitions_per_shard
    min_splitter = _Splitter(_Bound(_LOWEST, _LOWEST), 0, 0)
    bounds = set()
    while ranges := _histogram(
        keys, min_splitter, sorted(bounds | {_Bound(_HIGHEST, _HIGHEST)})
    ):
        total_bytes = ranges[-1].end.bytes_below
        splitters = [min_splitter]
        unresolved = set()
        bounds = set()
        for i in range(1, num_partitions):
            target_bytes, starts_shard = (
                total_bytes * i / num_partitions,
                i % partitions_per_shard == 0,
            )
            target_range = ranges[
                bisect_right(ranges, target_bytes, key=lambda r: r.start.bytes_below)
                - 1
            ]
            nearest = min(
                target_range.start,
                target_range.end,
                key=lambda edge: abs(edge.bytes_below - target_bytes),
            )
            # Boundaries within a shard only balance load, so a tolerance of 10% of a partition is enough.
            max_error = tolerance if starts_shard else 0.1 / partitions_per_shard
            if (
                starts_shard
                and target_range.keys[0] == target_range.keys[1]
                and nearest.bound.tie in (_LOWEST, _HIGHEST)
            ):
                max_error = max(tolerance, group_slack)
            if abs(
                nearest.bytes_below - target_bytes
            ) > max_error * total_bytes / num_shards and target_range.probes(1):
                unresolved.add(target_range)
            splitters.append(nearest)
            bounds |= {target_range.start.bound, target_range.end.bound}
        if not unresolved:
            return splitters
        for key_range in unresolved:
            bounds |= key_range.probes(
                max(_PROBES_PER_RANGE, _PROBES_PER_ROUND // len(unresolved))
            )
    return [min_splitter] * num_partitions


def _histogram(
    keys: DataFrame, start: _Splitter, bounds: Sequence[_Bound]
) -> list[_Range]:
    """Count the rows and bytes below every bound in one pass, and return the non-empty ranges."""
    min_max_exprs = [
        agg_func(f"order.{field}")
        for field in _Bound._fields
        for agg_func in (F.min, F.max)
    ]
    binned_keys = keys.withColumn("range", _count_bounds_below(bounds, F.col("order")))
    range_stats = binned_keys.groupBy("range").agg(
        F.count("*"), F.sum("size"), *min_max_exprs
    )
    ranges = []
    for range_id, num_rows, num_bytes, min_key, max_key, min_tie, max_tie in sorted(
        range_stats.collect()
    ):
        end = _Splitter(
            bounds[range_id], start.rows_below + num_rows, start.bytes_below + num_bytes
        )
        ranges.append(_Range(start, end, (min_key, max_key), (min_tie, max_tie)))
        start = end
    return ranges


def _count_bounds_below(bounds: Sequence[_Bound], composite_key: Column) -> Column:
    return count_below(
        constant_array(
            [bound._asdict() for bound in bounds], "struct<key: bigint, tie: bigint>"
        ),
        composite_key,
    )
