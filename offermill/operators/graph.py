"""Connected components and breadth-first search implemented as iterative joins.

Every iteration is checkpointed, so query plans stay short and a lost executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.operators.contraction import contract_batches, contract_partition
from offermill.operators.records import union_all
from offermill.operators.skew import lookup, lookup_small, estimate_broadcast_bytes
from offermill.session import materialize

# Session config key and default for the number of edges that one task contracts in memory.
EDGES_PER_TASK = ("spark.offermill.edgesPerTask", "250000")

# Breadth-first search prunes and rematerializes its remaining edges after this many levels.
_LEVELS_PER_REWRITE = 4


def groups_by_shared_value(memberships: DataFrame) -> DataFrame:
    """Group string ``node``s that are transitively connected by shared ``value``s.

    Returns ``node`` and ``root``, the smallest node in its group, for every non-root node.
    Nodes that share a value are linked to the smallest of them rather than pairwise.
    """
    value_roots = (
        memberships.groupBy("value")
        .agg(F.min("node").alias("root"), F.max("node").alias("largest"))
        .filter(F.col("root") != F.col("largest"))
    )
    edges = lookup(memberships, value_roots, ["value"]).filter(
        F.col("node") != F.col("root")
    )
    return connected_components(edges.select("node", "root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce undirected edges between ``node`` and ``root`` (strings or integers) to one star per component.

    Alternates the small-star and large-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain takes roughly O(log n) iterations. The small-star step
    contracts a whole partition at once, which saves most of those iterations. Only edges where stars
    still overlap enter the next iteration; the rest are remapped to their final roots at the end.
    """
    stars = _contract_partitions(
        edges, edges.sparkSession.sparkContext.defaultParallelism
    )
    history = []
    while size_bytes := estimate_broadcast_bytes(
        junctions := materialize(_find_junctions(stars))
    ):
        history.append(stars)
        junction_edges = lookup_small(
            stars, junctions, ["node"], "left_semi", size_bytes
        )
        stars = _contract_partitions(
            _follow_roots(junction_edges, junctions, size_bytes), min_tasks=1
        )
    for prev_stars in reversed(history):
        stars = materialize(
            _follow_roots(prev_stars, stars, estimate_broadcast_bytes(stars))
            .union(stars)
            .distinct()
        )
    return stars


def breadth_first(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Find all nodes reachable from the distinct ``roots`` (``node``) along ``edges`` (``via``, ``node``).

    Returns ``node``, its minimum ``depth``, and ``via``, its smallest predecessor at the previous
    depth. Both inputs should be materialized. A node may have any number of incoming edges.
    """
    # Edges into visited nodes are pruned periodically, so each level only anti-joins the nodes visited since then.
    remaining = materialize(lookup(edges, roots, ["node"], "left_anti"))
    frontier = roots.select(
        "node", F.lit(0).alias("depth"), F.lit(None).cast("string").alias("via")
    )
    levels, recent, recent_bytes = [frontier], [], 0
    frontier_bytes = estimate_broadcast_bytes(frontier.select("node"))
    while frontier_bytes:
        out_edges = lookup_small(
            remaining,
            frontier.select(F.col("node").alias("via")),
            ["via"],
            "left_semi",
            frontier_bytes,
        )
        if recent:
            out_edges = lookup_small(
                out_edges, union_all(*recent), ["node"], "left_anti", recent_bytes
            )
        depth = F.lit(len(levels)).alias("depth")
        frontier = materialize(
            out_edges.groupBy("node").agg(depth, F.min("via").alias("via"))
        )
        frontier_bytes = estimate_broadcast_bytes(frontier.select("node"))
        levels = [*levels, frontier]
        recent = [*recent, frontier.select("node")]
        recent_bytes = recent_bytes + frontier_bytes
        if frontier_bytes and len(recent) == _LEVELS_PER_REWRITE:
            remaining = materialize(
                lookup_small(
                    remaining, union_all(*recent), ["node"], "left_anti", recent_bytes
                )
            )
            recent, recent_bytes = [], 0
    return union_all(*levels)


def _contract_partitions(input_edges: DataFrame, min_tasks: int) -> DataFrame:
    """Repartition the edges by node into partitions of bounded size, and contract each partition into stars."""
    edges = materialize(input_edges)
    node_type = input_edges.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}"
    num_tasks = max(
        min_tasks,
        edges.count() // int(input_edges.sparkSession.conf.get(*EDGES_PER_TASK)) + 1,
    )
    # Map-side contraction leaves each node with one edge per batch, regardless of its degree. The sort
    # makes batching deterministic, so a retried task emits the same edges as its first attempt.
    combined = edges.sortWithinPartitions("node", "root").mapInArrow(
        contract_batches, schema
    )
    return materialize(
        combined.repartition(num_tasks, "node").mapInArrow(contract_partition, schema)
    )


def _follow_roots(
    edges: DataFrame, root_mapping: DataFrame, size_bytes: int
) -> DataFrame:
    """Remap each edge's root through ``root_mapping`` (one row per node), leaving unmatched roots unchanged."""
    joined = lookup_small(
        edges, root_mapping.toDF("root", "next_root"), ["root"], "left", size_bytes
    )
    return joined.select("node", F.coalesce("next_root", "root").alias("root"))


def _find_junctions(edges: DataFrame) -> DataFrame:
    """Return the nodes where stars still overlap, each with its smallest ``root``.

    These nodes either have several roots, or have a root and are also a root themselves.
    """
    as_node = edges.withColumn("is_root", F.lit(0))
    as_root = edges.select(F.col("root").alias("node"), F.lit(1).alias("is_root"))
    star_counts = (
        as_node.unionByName(as_root, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("root").alias("root"),
            (F.count("root") + F.max("is_root")).alias("stars"),
        )
    )
    return star_counts.filter(F.col("stars") > 1).drop("stars")
