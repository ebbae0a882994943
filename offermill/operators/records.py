"""Deduplication, join and union helpers. Deduplication aggregates, so hot keys are reduced before the shuffle."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus any ``aggregates`` over all rows of that key."""
    return _deduplicate(df, keys, order_by, F.max, aggregates)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any ``aggregates`` over all rows of that key."""
    return _deduplicate(df, keys, order_by, F.min, aggregates)


def hash_prefixed_keys(*keys: str) -> list[Column]:
    """Return grouping or join keys prefixed with their hash as ``_hash``.

    Spark's prefix sort is fast only when the first eight bytes of the first key differ, and URLs all share theirs.
    """
    return [F.xxhash64(*keys).alias("_hash"), *map(F.col, keys)]


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value. Ties go to the smallest value."""
    return F.min(F.when(value.isNotNull(), F.struct(-count, value.alias("value"))))[
        "value"
    ]


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates on their grouping columns with null-safe equality, matching ``groupBy`` semantics."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(label_col: str, dfs: Mapping[str | bool, DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, prepending each one's key in ``dfs`` as ``label_col``."""
    labelled = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    # The remaining columns break ties, so the result is deterministic across task retries.
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("_row"), *aggregates
    )
    original_cols = [
        name if name in keys else F.col("_row")[name].alias(name) for name in df.columns
    ]
    return deduplicated.select(*original_cols, *deduplicated.columns[len(keys) + 1 :])
