"""Exact quantiles per group. Avoids Spark's ``percentile``, which holds all values of a group in one task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.operators.ordered import with_window_columns, running_sum
from offermill.operators.skew import (
    KeyDistribution,
    lookup,
    measure_keys,
    prune_by_keys,
)
from offermill.session import materialize

# Log-scale histogram bins are about 1.6% wide, so fewer than 100,000 bins cover all doubles.
_BANDS_PER_LOG_UNIT = 64


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, tuple[str, float]],
    key_stats: KeyDistribution | None = None,
) -> DataFrame:
    """Return one row per key with a non-null value, and a quantile column for each ``name: (column, q)`` entry.

    Quantile q is linearly interpolated at position q * (n - 1) of a column's sorted non-null values.
    If ``key_stats`` is omitted, the key distribution of ``df`` is measured first.
    """
    measures = sorted({column for column, _ in quantiles.values()})
    values = df.select(
        *keys, F.posexplode(F.array(*measures)).alias("measure", "value")
    ).dropna(subset="value")
    positions = {
        name: F.when(F.col("measure") == measures.index(column), q * (F.col("n") - 1))
        for name, (column, q) in quantiles.items()
    }
    group_keys = [*keys, "measure"]
    if (key_stats or measure_keys(df, keys)).hot_buckets:
        ranked = _rank_near_quantiles(values, group_keys, positions.values())
    else:
        ranked = values.withColumns(_rank_columns(group_keys, "value", F.lit(1)))

    def interpolate(pos: Column) -> Column:
        lower, upper = (
            F.min(F.when(F.col("up_to") > round_fn(pos), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        fraction = F.max(pos - F.floor(pos))
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    return ranked.groupBy(*keys).agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def _rank_columns(
    group_keys: Sequence[str], order_col: str, count: Column
) -> dict[str, Column]:
    """Build window columns for the inclusive cumulative count (``up_to``) and the group's total count (``n``)."""
    window = Window.partitionBy(*group_keys).orderBy(order_col)
    frame_ends = {"up_to": Window.currentRow, "n": Window.unboundedFollowing}
    return {
        name: F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, end))
        for name, end in frame_ends.items()
    }


def _rank_near_quantiles(
    values: DataFrame, group_keys: Sequence[str], positions: Iterable[Column]
) -> DataFrame:
    """Rank only the values near the target positions, so most values of a large group are never shuffled.

    A histogram identifies the narrow bins that contain those positions and the number of values below each bin.
    """
    bin_cols = [*group_keys, "band"]
    value = F.col("value")
    binned = values.withColumn(
        "band", F.rint(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    )
    histogram = (
        binned.groupBy(*bin_cols)
        .count()
        .withColumns(_rank_columns(group_keys, "band", F.col("count")))
    )
    count_below = F.col("up_to") - F.col("count")
    contains_pos = F.array(
        *(
            (count_below <= F.ceil(pos)) & (F.floor(pos) < F.col("up_to"))
            for pos in positions
        )
    )
    # Wrapping the keys in a struct makes the join null-safe.
    bin_key = F.struct(*bin_cols).alias("cell")
    target_bins = materialize(
        histogram.filter(F.array_contains(contains_pos, True)).select(
            bin_key, count_below.alias("below"), "n"
        )
    )

    candidates = prune_by_keys(
        binned.select(bin_key, value), target_bins, measure_keys(target_bins, ["cell"])
    )
    value_counts = materialize(candidates.groupBy("cell", "value").count())
    key_stats = measure_keys(value_counts, ["cell"])
    joined = lookup(value_counts, target_bins, ["cell"], load=key_stats)
    cumulative = with_window_columns(
        joined, ["cell"], ["value"], {"so_far": running_sum(F.col("count"))}, key_stats
    )
    return cumulative.select(
        "cell.*", value, (F.col("below") + F.col("so_far")).alias("up_to"), "n"
    )
