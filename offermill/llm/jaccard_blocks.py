"""Partition distinct shingle sets into bounded tasks that together find all links (similar pairs).

1. Shingles that occur in exactly the same sets, such as those of a copied passage, are merged into a weighted
   *segment*. Each set becomes a short list of segments, rarest first; unshared shingles only count toward its size.
2. Sets that share most of their weight with the same set form a *family*, which is split into *blocks*.
3. Sets that need no pairwise comparison form a *group*: near-duplicates that are guaranteed to link or, if only
   connected components are needed, sets already connected by a pass over adjacent blocks.
4. Two blocks form a *tile* if they are not in the same group and share an index entry that passes the
   positional filter.

The layout affects performance only. Every link is found regardless of how families and blocks are assigned.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offermill.llm.jaccard_tiles import link_tile
from offermill.operators.graph import connected_components
from offermill.operators.ordered import with_window_columns, running_sum
from offermill.operators.skew import (
    KeyDistribution,
    lookup,
    lookup_small,
    estimate_broadcast_bytes,
    measure_keys,
    materialize_and_measure,
    prune_by_keys,
)
from offermill.session import materialize, shuffle_partitions

# Fixed load per set, in addition to its segment count. It bounds the number of short sets in a block.
_SET_LOAD = 32

# Sentinel group ID for ungrouped sets.
_LOOSE = -1

# With at least this many ungrouped blocks, a family's tiles cost more than a first pass over its adjacent blocks.
_BLOCKS_TO_CONNECT = 6

# Approximate number of blocks per salt bucket, so that no single task generates all pairs for a hot shingle.
_BLOCKS_PER_SHARE = 16


def link_sets(
    sets: DataFrame, threshold: Fraction, block_load: int, *, count_links: bool
) -> DataFrame:
    """Link materialized sets (``set_id``, ``size``, ``copies``, ``shingles``), returning the ``link_tile`` schema.

    If ``count_links`` is false, sets that are already connected are not compared. The components are the same,
    but ``n_links`` then only indicates that a set has at least one link.
    """
    segmented, family_distribution = materialize_and_measure(
        _segment(sets, threshold), ["family"]
    )
    marked = _mark_cliques(segmented, threshold, block_load)
    clique_group = F.when(F.col("in_clique"), F.col("family")).otherwise(_LOOSE)
    blocks = _assign_blocks(
        marked.withColumn("group", clique_group), family_distribution, block_load
    )
    if not count_links:
        blocks = _group_connected(blocks, family_distribution, threshold, block_load)
    return _link_tiles(
        _candidate_tiles(blocks, threshold), blocks, threshold
    ).unionByName(_link_groups(blocks))


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return the connected component ``root`` for each linked ``set_id`` that is not itself a root."""
    edges = links.filter("set_id != root").select(F.col("set_id").alias("node"), "root")
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _segment(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets with enough shared shingles to link, with their ``segments``, ``family`` and ``load``."""
    entries = sets.select(
        "set_id", "size", "copies", F.explode("shingles").alias("shingle")
    )
    shingle_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("set_id").alias("leader"),
        F.bit_xor(F.xxhash64("set_id")).alias("which"),
    )
    segments = materialize(
        shingle_stats.filter(F.col("holders") > 1)
        .groupBy("holders", "leader", "which")
        .agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
        .drop("which")
    )
    set_segments = lookup(
        materialize(
            prune_by_keys(entries, segments, measure_keys(segments, ["shingle"]))
        ),
        segments,
        ["shingle"],
    )

    suffix_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("shingle")
    )
    weighted = set_segments.withColumn("rest", F.sum("weight").over(suffix_window))
    weighted = weighted.withColumn(
        "led", F.sum("weight").over(Window.partitionBy("set_id", "leader"))
    )
    segmented = weighted.groupBy("set_id", "size", "copies").agg(
        F.sort_array(
            F.collect_list(F.struct("rest", "shingle", "weight")), asc=False
        ).alias("segments"),
        F.max(F.struct("led", "leader"))["leader"].alias("family"),
        (F.count("*") + _SET_LOAD).alias("load"),
    )
    shared_weight = F.col("segments")[0]["rest"]
    return segmented.filter(
        shared_weight * threshold.denominator >= F.col("size") * threshold.numerator
    )


def _mark_cliques(sets: DataFrame, threshold: Fraction, block_load: int) -> DataFrame:
    """Add ``in_clique``, flagging the sets of a multi-block family that are guaranteed to link with each other.

    A family's core consists of the segments in more than half of its sets. Two sets covering weights a and b of
    a core of weight c share at least a + b - c, so each set can be tested independently. A large group of
    near-duplicates therefore needs no pairwise comparisons.
    """
    families = sets.groupBy("family").agg(
        F.count("*").alias("members"), F.sum("load").alias("total")
    )
    large_families = materialize(
        families.filter(F.col("total") > block_load).drop("total")
    )
    if not (broadcast_bytes := estimate_broadcast_bytes(large_families)):
        return sets.withColumn("in_clique", F.lit(False))
    members = lookup_small(sets, large_families, ["family"], size=broadcast_bytes)
    set_segments = materialize(
        members.select("family", "members", "set_id", "size", F.inline("segments"))
    )
    common = (
        set_segments.groupBy("family", "members", "shingle", "weight")
        .count()
        .filter("2 * count > members")
    )
    core = common.select(
        "family",
        "shingle",
        F.sum("weight").over(Window.partitionBy("family")).alias("core"),
    )
    scaled_overlap_bound = (2 * F.sum("weight") - F.col("core")) * (
        threshold.numerator + threshold.denominator
    )
    in_clique = (scaled_overlap_bound >= 2 * threshold.numerator * F.col("size")).alias(
        "in_clique"
    )
    flags = (
        lookup(set_segments, core, ["family", "shingle"])
        .groupBy("set_id", "size", "core")
        .agg(in_clique)
    )
    return materialize(
        sets.join(flags.select("set_id", "in_clique"), "set_id", "left").fillna(
            {"in_clique": False}
        )
    )


def _assign_blocks(
    sets: DataFrame, family_distribution: KeyDistribution, block_load: int
) -> DataFrame:
    """Assign each set a ``block``, along with that block's ``number`` within the family and group."""
    # Sort sets with the same rarest segment together, so that most links stay within one block.
    keyed = sets.withColumn("rarest", F.col("segments")[0]["shingle"])
    window_cols = {"filled": running_sum(F.col("load"))}
    cumulative = with_window_columns(
        keyed,
        ["family", "group"],
        ["rarest", "size", "set_id"],
        window_cols,
        family_distribution,
    )
    block_number = F.floor((F.col("filled") - F.col("load")) / block_load).alias(
        "number"
    )
    numbered = cumulative.select(
        "family", "group", block_number, "set_id", "size", "copies", "load", "segments"
    )
    return materialize(
        numbered.withColumn("block", F.xxhash64("family", "group", "number"))
    )


def _group_connected(
    blocks: DataFrame,
    family_distribution: KeyDistribution,
    threshold: Fraction,
    block_load: int,
) -> DataFrame:
    """Reassign blocks, creating a group for each large component found by comparing adjacent blocks.

    In a large family, each ungrouped block is compared with itself, the previous block and one clique block.
    This pass is linear. Sets it does not connect stay ungrouped, so they are still compared with all others.
    """
    ungrouped = blocks.filter(F.col("group") == _LOOSE).select(
        "family", "group", "number", "block"
    )
    large_families = materialize(
        ungrouped.filter(F.col("number") + 1 >= _BLOCKS_TO_CONNECT)
        .select("family")
        .distinct()
    )
    if not (broadcast_bytes := estimate_broadcast_bytes(large_families)):
        return blocks
    prev_block = F.xxhash64("family", "group", F.col("number") - 1)
    clique_block = F.xxhash64("family", "family", "number")
    adjacent_tiles = lookup_small(
        ungrouped.distinct(), large_families, ["family"], size=broadcast_bytes
    ).select(
        F.explode(F.array("block", prev_block, clique_block)).alias("left"),
        F.col("block").alias("right"),
    )
    roots = find_component_roots(
        _link_tiles(adjacent_tiles, blocks, threshold).unionByName(_link_groups(blocks))
    )
    sets = blocks.drop("group", "number", "block").join(roots, "set_id", "left")
    with_roots, root_distribution = materialize_and_measure(
        sets.withColumn("root", F.coalesce("root", "set_id")), ["root"]
    )
    large_components = (
        with_roots.groupBy("root")
        .agg(F.sum("load").alias("total"))
        .filter(F.col("total") > block_load)
    )
    group = F.when(F.col("total").isNotNull(), F.col("root")).otherwise(_LOOSE)
    grouped = (
        lookup(with_roots, large_components, ["root"], "left", root_distribution)
        .withColumn("group", group)
        .drop("root", "total")
    )
    return _assign_blocks(materialize(grouped), family_distribution, block_load)


def _link_tiles(tiles: DataFrame, blocks: DataFrame, threshold: Fraction) -> DataFrame:
    def link(tile: pa.Table) -> pa.Table:
        return link_tile(tile, threshold)

    tile_blocks = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    tile_sets = tile_blocks.join(
        blocks.select("block", "set_id", "size", "copies", "segments"), "block"
    )
    # Tiles are small but CPU-intensive, so adaptive query execution must not coalesce these partitions.
    by_tile = tile_sets.repartition(
        shuffle_partitions(tiles.sparkSession), "left", "right"
    ).groupBy("left", "right")
    return by_tile.applyInArrow(link, "set_id bigint, root bigint, n_links bigint")


def _link_groups(blocks: DataFrame) -> DataFrame:
    members = blocks.filter(F.col("group") != _LOOSE).select(
        "group", "set_id", "copies"
    )
    groups = members.groupBy("group").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("total")
    )
    n_links = (F.col("total") - F.col("copies")).alias("n_links")
    return lookup(members, groups, ["group"]).select("set_id", "root", n_links)


def _candidate_tiles(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) that may contain a link, excluding pairs within a group.

    The overlap of two sets is at most the suffix weight (``rest``) of their first shared segment in either set.
    This gives each index entry a ``reach``: the maximum size of a set that it can link with.
    """
    reach = F.col("rest") * (1 + 1 / float(threshold)) - F.col("size") + 1e-6
    entries = blocks.select("block", "group", "size", F.inline("segments")).withColumn(
        "reach", reach
    )
    postings, shingle_distribution = materialize_and_measure(
        entries.filter(F.col("reach") >= float(threshold) * F.col("size"))
        .groupBy("shingle", "block", "group")
        .agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            F.count("*").alias("sets"),
            F.bool_or(F.col("reach") >= F.col("size")).alias("reaches_larger"),
        ),
        ["shingle"],
    )
    other = postings.select(
        "shingle",
        *(F.col(c).alias(f"other_{c}") for c in ("group", "block", "size", "reach")),
    )
    salt_counts = other.groupBy("shingle", "other_group").agg(
        F.ceil(F.count("*") / _BLOCKS_PER_SHARE).alias("shares")
    )
    candidates = lookup(
        other, salt_counts, ["shingle", "other_group"], load=shingle_distribution
    )
    # Filter on the other side's group before joining its blocks, so that same-group pairs are never generated.
    probes = (
        lookup(
            postings.filter("reaches_larger"),
            salt_counts,
            ["shingle"],
            load=shingle_distribution,
        )
        .filter((F.col("group") == _LOOSE) | (F.col("group") != F.col("other_group")))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    )
    return (
        probes.join(
            candidates.withColumn("share", F.pmod("other_block", "shares")),
            ["shingle", "other_group", "share"],
        )
        .filter(
            "reach >= other_size AND other_reach >= size AND (block != other_block OR sets > 1)"
        )
        .select(
            F.least("block", "other_block").alias("left"),
            F.greatest("block", "other_block").alias("right"),
        )
        .distinct()
    )
