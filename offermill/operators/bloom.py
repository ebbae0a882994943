"""A Bloom filter stored as a table of small shards, so building and probing are both fully distributed."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These give a false positive rate of about 0.02%.
BITS_PER_KEY = 20
NUM_HASHES = 7

# The bitmap size used by Spark's bitmap aggregate functions.
_MAX_SHARD_BYTES = 4096


def shard_count(capacity: int) -> int:
    """Return the number of shards in a filter sized for ``capacity`` hashes."""
    return math.ceil(_size_in_bytes(capacity) / _MAX_SHARD_BYTES)


def build_filter(df: DataFrame, key_hash: Column, capacity: int) -> DataFrame:
    """Build a Bloom filter sized for ``capacity`` 64-bit hashes.

    Returns ``shard``, ``shards`` (the shard count) and ``bits``. Exceeding the capacity raises the false positive
    rate but not the filter size.
    """
    num_shards = shard_count(capacity)
    shard_bytes = math.ceil(_size_in_bytes(capacity) / num_shards)
    # Shuffle hashes rather than bitmaps, since every task would send one bitmap per shard. Each shard
    # receives a few thousand distinct hashes regardless of key skew.
    hashes = df.groupBy(F.pmod(key_hash, F.lit(num_shards)).alias("shard")).agg(
        F.collect_set(key_hash).alias("hashes")
    )
    bit_positions = hashes.select("shard", F.explode("hashes").alias("hash")).select(
        "shard",
        F.explode(F.array(*_places(F.col("hash"), F.lit(shard_bytes)))).alias("place"),
    )
    bits = F.substring(F.bitmap_construct_agg("place"), 1, shard_bytes)
    return bit_positions.groupBy("shard").agg(
        F.lit(num_shards).alias("shards"), bits.alias("bits")
    )


def probe_filter(
    df: DataFrame, key_hash: Column, bloom: DataFrame, num_shards: int, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is false only if the row's hash is definitely not in the filter."""

    def is_bit_set(bit_position: Column) -> Column:
        byte = F.substring("bits", F.shiftright(bit_position, 3).cast("int") + 1, 1)
        return (
            F.getbit(
                F.conv(F.hex(byte), 16, 10).cast("int"), (bit_position % 8).cast("int")
            )
            == 1
        )

    all_bits_set = reduce(and_, map(is_bit_set, _places(key_hash, F.length("bits"))))
    joined = df.withColumn("shard", F.pmod(key_hash, F.lit(num_shards))).join(
        bloom, "shard", "left"
    )
    return joined.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
    )


def _size_in_bytes(capacity: int) -> float:
    return max(1, capacity) * BITS_PER_KEY / 8


def _places(key_hash: Column, shard_bytes: Column) -> list[Column]:
    return [
        F.pmod(F.xxhash64(key_hash, F.lit(hash_index)), shard_bytes * 8)
        for hash_index in range(NUM_HASHES)
    ]
