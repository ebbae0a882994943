"""Detects hot keys and handles data skew in joins.

Adaptive query execution (AQE) splits a skewed join only if both sides come straight from a shuffle.
Here the other side is nearly always an aggregate on the join key, so hot keys are salted explicitly.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.operators.bloom import build_filter, probe_filter, shard_count
from offermill.session import materialize, run_with_metrics, shuffle_partitions

# Session config keys and their defaults: the minimum row threshold for a hot key, the maximum number
# of 8-byte key hashes to broadcast, and the maximum size in bytes of a broadcast table.
HOT_KEY_ROWS = ("spark.offermill.hotKeyRows", "50000")
BROADCAST_KEYS = ("spark.offermill.broadcastKeys", "2000000")
BROADCAST_BYTES = ("spark.offermill.broadcastBytes", "32000000")

# The number of keys a Bloom filter holds in the memory used by one broadcast hash, and the maximum
# factor by which it may exceed its capacity. At that factor it still rejects 5 in 6 non-matching keys.
_FILTER_KEYS_PER_HASH = 16
_FILTER_OVERFILL = 4

# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 64

_EXACT_TYPES = ("string", "int", "bigint", "date", "timestamp")


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of a table's rows by key, counted in a fixed number of hash buckets.

    The counts are upper bounds, so they also hold for any subset or aggregate of the measured rows and
    for any composite key that includes ``keys``. Keys that share a bucket with a hot key are treated as
    hot, which adds a little overhead but does not affect results.

    hot_buckets: maps each skewed bucket to its number of salt values, a power of two.
    """

    keys: tuple[str, ...]
    rows: int
    buckets: int
    hot_buckets: Mapping[int, int]

    def is_hot(self) -> Column:
        """Return whether a row's key may have too many rows for one task."""
        return _bucket(self.keys, self.buckets).isin(*self.hot_buckets)

    def shares(self) -> Column:
        """Return the number of salt values for a row's key, or 1 if the key is not hot."""
        bucket = _bucket(self.keys, self.buckets)
        buckets_by_salt_count = defaultdict(list)
        for bucket_id, salt_count in self.hot_buckets.items():
            buckets_by_salt_count[salt_count].append(bucket_id)
        return F.coalesce(
            *(
                F.when(bucket.isin(ids), count)
                for count, ids in buckets_by_salt_count.items()
            ),
            F.lit(1)
        )


def measure_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> KeyDistribution:
    """Count the rows per key hash bucket in one pass. ``df`` should be a scan or materialized.

    max_rows: a known upper bound on the row count. If it rules out hot keys, the pass is skipped.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    num_buckets = max(256, 8 * num_partitions)
    if max_rows is not None and max_rows <= int(spark.conf.get(*HOT_KEY_ROWS)):
        return KeyDistribution(tuple(keys), max_rows, num_buckets, {})
    counts = dict(df.groupBy(_bucket(keys, num_buckets)).count().collect())
    total_rows = sum(counts.values())
    # Half an average partition, which is at least four average buckets.
    threshold = max(
        int(spark.conf.get(*HOT_KEY_ROWS)), total_rows // (2 * num_partitions), 1
    )
    # Salt counts are proportional to row counts, so they sum to at most the number of buckets. Replicating
    # a lookup table's rows for every salt value therefore at most doubles it, however many keys are hot.
    hot_buckets = {
        bucket: 2 ** (2 * count // threshold).bit_length()
        for bucket, count in sorted(counts.items())
        if count > threshold
    }
    return KeyDistribution(tuple(keys), total_rows, num_buckets, hot_buckets)


def materialize_and_measure(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, KeyDistribution]:
    """Materialize ``df`` and measure its keys. Rows are counted in the same pass, so small tables need no rescan."""
    materialized_df, metrics = run_with_metrics(df, materialize, rows=F.count("*"))
    return materialized_df, measure_keys(materialized_df, keys, metrics["rows"])


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the broadcast size of ``df`` in bytes; 0 only if it is empty. ``df`` should be materialized."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    load: KeyDistribution | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    Hot keys are salted across several tasks, and the matching lookup rows are replicated for each salt value.
    ``load`` is the key distribution of ``rows``; if omitted, it is measured first.
    """
    load = load or measure_keys(rows, keys)
    rows, table, salt_cols = _salt(rows, table, load, "_salt")
    return rows.join(table, [*keys, *salt_cols], how).drop(*salt_cols)


def lookup_small(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``table`` is small enough, otherwise fall back to ``lookup``.

    AQE would also switch to a broadcast join, but only after shuffling ``rows``. If the table's ``size``
    in bytes is omitted, it is materialized and measured first.
    """
    if size is None:
        table = materialize(table)
        size = estimate_broadcast_bytes(table)
    if size <= int(table.sparkSession.conf.get(*BROADCAST_BYTES)):
        return rows.join(F.broadcast(table), list(keys), how)
    return lookup(rows, table, keys, how)


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either or both sides. Both sides are measured first."""
    left_distribution = measure_keys(left, keys)
    right_distribution = measure_keys(right, keys)
    left, right, left_salt_cols = _salt(left, right, left_distribution, "_left_salt")
    right, left, right_salt_cols = _salt(right, left, right_distribution, "_right_salt")
    return left.join(right, [*keys, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )


def prune_by_keys(
    table: DataFrame,
    filter_df: DataFrame,
    load: KeyDistribution,
    *,
    invert: bool = False
) -> DataFrame:
    """Pre-filter a large table during the scan, dropping rows whose key is not in ``filter_df``.

    ``load`` bounds the size of ``filter_df``. Small key sets are broadcast as hashes, and larger ones as a
    Bloom filter of bounded size. Beyond that nothing is dropped, so an exact join must always follow.
    ``invert`` returns the dropped rows instead.
    """
    max_broadcast_keys = int(table.sparkSession.conf.get(*BROADCAST_KEYS))
    keys_df = _align_key_types(filter_df, table, load.keys)
    key_hash = F.xxhash64(*load.keys)
    if load.rows <= max_broadcast_keys:
        hashes = keys_df.select(key_hash.alias("_wanted"))
        return table.join(
            F.broadcast(hashes),
            key_hash == F.col("_wanted"),
            "left_anti" if invert else "left_semi",
        )
    capacity = min(load.rows, max_broadcast_keys * _FILTER_KEYS_PER_HASH)
    if load.rows > capacity * _FILTER_OVERFILL:
        return table.limit(0) if invert else table
    bloom_filter = F.broadcast(build_filter(keys_df, key_hash, capacity))
    probed_df = probe_filter(
        table, key_hash, bloom_filter, shard_count(capacity), "_wanted"
    )
    return probed_df.filter(F.col("_wanted") != invert).drop("_wanted")


def _salt(
    rows: DataFrame, table: DataFrame, load: KeyDistribution, salt_col: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys in ``rows`` and replicate their matches in ``table``; return both and the extra join keys."""
    if not load.hot_buckets:
        return rows, table, []
    # The salt must be deterministic across task retries, so it depends on neither row order nor computed doubles.
    hash_cols = [column for column, dtype in rows.dtypes if dtype in _EXACT_TYPES]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hash_cols), load.shares())
    salt_values = F.sequence(F.lit(0), load.shares() - 1)
    salted_df = rows.withColumn(salt_col, F.when(load.is_hot(), salt).otherwise(0))
    return (
        salted_df,
        _align_key_types(table, rows, load.keys).withColumn(
            salt_col, F.explode(salt_values)
        ),
        [salt_col],
    )


def _bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def _align_key_types(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast ``keys`` to their types in ``reference_df``, since equal keys need the same type to get the same hash."""
    return df.withColumns(
        {key: F.col(key).cast(reference_df.schema[key].dataType) for key in keys}
    )
