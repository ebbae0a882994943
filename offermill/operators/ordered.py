"""Skew-tolerant window functions over groups of any size.

A plain window sorts a whole group in one task. ``with_window_columns`` does that only for groups known
to be small. It range-partitions hot groups by their sort order, evaluates each range independently, and
carries state between ranges through one summary row per range.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offermill.operators.skew import KeyDistribution, measure_keys
from offermill.session import materialize, shuffle_partitions

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class WindowColumn:
    """A window function decomposed for evaluation over range partitions.

    summary: aggregates one range, given its rows' sort key.
    carry: computes the state carried into a range, given the summary column and a window over its group's ranges.
    value: computes a row's result, given a window over its range and the carried state, which may be null.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[WindowSpec, Column], Column]


def running_sum(amount: Column) -> WindowColumn:
    """Sum a non-null ``amount`` up to and including the current row."""
    return WindowColumn(
        summary=lambda _: F.sum(amount),
        carry=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        value=lambda window, carry: F.sum(amount).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        + F.coalesce(carry, F.lit(0)),
    )


def position() -> WindowColumn:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_distinct_count(value: Column) -> WindowColumn:
    """Count distinct non-null doubles up to and including the current row. Values must ascend in the sort order."""

    def compute_carry(summary: Column, window: WindowSpec) -> Column:
        preceding = window.rowsBetween(*_PRECEDING_FRAME)
        prev_max = F.max(summary["high"]).over(preceding)
        # A value that spans several ranges is counted only in the first.
        new_count = summary["count"] - F.when(summary["low"] == prev_max, 1).otherwise(
            0
        )
        return F.struct(prev_max, F.sum(new_count).over(preceding))

    def compute_count(window: WindowSpec, carry: Column) -> Column:
        carry = carry.cast("struct<high: double, count: bigint>")
        prev_max = F.greatest(
            F.max(value).over(window.rowsBetween(*_PRECEDING_FRAME)), carry["high"]
        )
        is_new = value.isNotNull() & ~value.eqNullSafe(prev_max)
        return running_sum(is_new.cast("int")).value(window, carry["count"])

    aggregates = (
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count_distinct(value).alias("count"),
    )
    return WindowColumn(
        summary=lambda _: F.struct(*aggregates),
        carry=compute_carry,
        value=compute_count,
    )


def preceding_min(value: Column) -> WindowColumn:
    """Return the minimum value over all rows before the current row."""
    return WindowColumn(
        summary=lambda _: F.min(value),
        carry=lambda minima, window: F.min(minima).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        value=lambda window, carry: F.least(
            F.min(value).over(window.rowsBetween(*_PRECEDING_FRAME)), carry
        ),
    )


def running_max(value: Column) -> WindowColumn:
    """Return the maximum value up to and including the current row."""
    return WindowColumn(
        summary=lambda _: F.max(value),
        carry=lambda maxima, window: F.max(maxima).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        value=lambda window, carry: F.greatest(
            F.max(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)), carry
        ),
    )


def previous_row(*cols: str) -> WindowColumn:
    """Return the given columns of the previous row as a struct, or null for a group's first row."""
    return _offset_window_column(F.struct(*cols), F.max_by, F.lag)


def next_row(*cols: str) -> WindowColumn:
    """Return the given columns of the next row as a struct, or null for a group's last row."""
    return _offset_window_column(F.struct(*cols), F.min_by, F.lead)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, WindowColumn],
    key_stats: KeyDistribution | None = None,
) -> DataFrame:
    """Add ``columns``, evaluated per key in ascending order of ``order_by``, which must be unique within a group.

    If ``key_stats`` is omitted, the key distribution of ``df`` is measured first.
    """
    key_stats = key_stats or measure_keys(df, keys)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    window_exprs = {
        name: column.value(group_window, F.lit(None))
        for name, column in columns.items()
    }
    if not key_stats.hot_buckets:
        return df.withColumns(window_exprs)
    num_ranges = min(
        sum(key_stats.hot_buckets.values()), 4 * shuffle_partitions(df.sparkSession)
    )
    hot_results = _evaluate_over_ranges(
        df.filter(key_stats.is_hot()), keys, order_by, columns, num_ranges
    )
    return (
        df.filter(~key_stats.is_hot())
        .withColumns(window_exprs)
        .unionByName(hot_results)
    )


def _offset_window_column(
    row: Column, boundary_fn: Callable[..., Column], offset_fn: Callable[..., Column]
) -> WindowColumn:
    return WindowColumn(
        summary=lambda sort_key: boundary_fn(row, sort_key),
        carry=lambda boundary_rows, window: offset_fn(boundary_rows).over(window),
        value=lambda window, carry: F.coalesce(offset_fn(row).over(window), carry),
    )


def _evaluate_over_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, WindowColumn],
    num_ranges: int,
) -> DataFrame:
    # Range bounds are sampled, so materialize to give both downstream branches the same partitioning.
    with_range_id = df.repartitionByRange(num_ranges, *keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(with_range_id).withColumn("_group", F.struct(*keys))
    carry_cols = {f"_carry_{name}": column for name, column in columns.items()}
    summary_window = Window.partitionBy("_group").orderBy("_range")
    carries = (
        partitioned.groupBy("_group", "_range")
        .agg(
            *(
                column.summary(F.struct(*order_by)).alias(name)
                for name, column in carry_cols.items()
            )
        )
        .withColumns(
            {
                name: column.carry(F.col(name), summary_window)
                for name, column in carry_cols.items()
            }
        )
    )
    row_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    values = {
        name: column.value(row_window, F.col(f"_carry_{name}"))
        for name, column in columns.items()
    }
    # Hot groups compress well, so without an explicit repartition AQE would coalesce their ranges into a few tasks.
    repartitioned = partitioned.repartition(num_ranges, "_group", "_range")
    return (
        repartitioned.join(carries, ["_group", "_range"])
        .withColumns(values)
        .drop("_group", "_range", *carry_cols)
    )
