"""Test generic operators against plain Spark or Python references, and check partition balance under skew."""

import random
from itertools import chain

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from offermill.operators import ordered, skew
from offermill.operators.bloom import build_filter, probe_filter, shard_count
from offermill.operators.fanout import explode_range
from offermill.operators.graph import breadth_first, connected_components
from offermill.operators.quantiles import exact_quantiles
from offermill.operators.skew import (
    skew_join,
    lookup,
    lookup_small,
    measure_keys,
    prune_by_keys,
)
from tests.support.brute_force import find_connected_components, group_rows
from tests.support.tables import assert_same_rows, collect_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    keys = ["hot"] * 300 + [None] * 80 + [str(rng.randrange(150)) for _ in range(300)]
    rows = [
        (key, n, rng.choice([None, 1.0, 1.0, rng.random()]))
        for n, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key string, id bigint, value double")


@pytest.fixture
def many_partitions(spark):
    """Return a session with 16 shuffle partitions and AQE off to prevent coalescing and runtime broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.offermill.hotKeyRows", "1000")
    return session


def create_skewed_df(spark):
    return spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def max_partition_share(df, column):
    sizes = [
        count
        for _, count in df.groupBy(F.spark_partition_id())
        .agg(F.count(column))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_window_columns_match_native_window_functions(skewed, any_size):
    columns = {
        "position": ordered.position(),
        "so_far": ordered.running_sum(F.col("id")),
        "low": ordered.preceding_min(F.col("value")),
        "before": ordered.previous_row("value"),
        "after": ordered.next_row("value"),
    }
    window = Window.partitionBy("key").orderBy("id")
    native_columns = {
        "position": F.row_number().over(window),
        "so_far": F.sum("id").over(window),
        "low": F.min("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "before": F.lag(F.struct("value")).over(window),
        "after": F.lead(F.struct("value")).over(window),
    }
    result = ordered.with_window_columns(skewed, ["key"], ["id"], columns)
    assert collect_rows(result.sort("id")) == collect_rows(
        skewed.withColumns(native_columns).sort("id")
    )


def test_running_distinct_count_deduplicates_across_ranges(skewed, any_size):
    step = F.when(F.col("value").isNotNull(), F.rint(F.col("id") / 70))
    result = ordered.with_window_columns(
        skewed, ["key"], ["id"], {"steps": ordered.running_distinct_count(step)}
    )
    native_count = F.size(
        F.collect_set(step).over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_rows(result.sort("id")) == collect_rows(
        skewed.withColumn("steps", native_count).sort("id")
    )


def test_window_spreads_hot_key_across_partitions(many_partitions):
    numbered_df = ordered.with_window_columns(
        create_skewed_df(many_partitions), ["key"], ["id"], {"n": ordered.position()}
    )
    assert max_partition_share(numbered_df, "n") < 0.12


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup, lookup_small])
def test_lookup_matches_native_join(spark, skewed, any_size, join, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("x", 5)], "key string, entry int"
    )
    assert collect_sorted_tuples(
        join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how))


def test_lookup_spreads_hot_key_across_partitions(many_partitions):
    df = create_skewed_df(many_partitions)
    lookup_df = df.groupBy(F.col("key").cast("int").alias("key")).count()
    assert max_partition_share(df.join(lookup_df, "key"), "count") > 0.33
    joined_df = lookup(df, lookup_df, ["key"])
    assert (
        max_partition_share(joined_df, "count") < 0.12 and joined_df.count() == 60_000
    )


def test_salting_limits_lookup_table_replication_with_many_hot_keys(many_partitions):
    df = many_partitions.range(60_000).withColumn("key", F.col("id") % 25)
    lookup_df = many_partitions.range(60_000).toDF("key")
    key_stats = measure_keys(df, ["key"])
    _, replicated_df, _ = skew._salt(df, lookup_df, key_stats, "salt")
    assert (
        len(key_stats.hot_buckets) > 20
        and replicated_df.count() < 2 * lookup_df.count()
    )
    assert (
        max_partition_share(lookup(df, lookup_df, ["key"], load=key_stats), "id") < 0.12
    )


def test_small_table_is_broadcast_only_within_size_threshold(many_partitions, capsys):
    df = create_skewed_df(many_partitions)
    lookup_df = many_partitions.range(100).toDF("key")
    for threshold, is_broadcast in ((10_000, True), (1_000, False)):
        many_partitions.conf.set("spark.offermill.broadcastBytes", threshold)
        lookup_small(df, lookup_df, ["key"]).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_skew_join_with_hot_keys_on_both_sides(skewed, as_if_huge):
    right_df = skewed.filter("id % 20 = 0").select("key", F.col("id").alias("other"))
    assert collect_sorted_tuples(
        skew_join(skewed, right_df, ["key"])
    ) == collect_sorted_tuples(skewed.join(right_df, "key"))


def test_prune_broadcasts_only_within_key_threshold(spark, skewed, request):
    keys_df = spark.createDataFrame([("hot",)], "key string")
    key_stats = measure_keys(keys_df, ["key"])
    assert prune_by_keys(skewed, keys_df, key_stats).count() == 300
    request.getfixturevalue("as_if_huge")
    assert prune_by_keys(skewed, keys_df, key_stats) is skewed


@pytest.mark.parametrize(("keys", "let_through"), [(1_600, 0.01), (6_400, 0.2)])
def test_prune_uses_bounded_bloom_filter_above_broadcast_threshold(
    many_partitions, keys, let_through
):
    many_partitions.conf.set("spark.offermill.broadcastKeys", "100")
    keys_df = many_partitions.range(keys)
    pruned_df = prune_by_keys(
        many_partitions.range(keys + 10_000), keys_df, measure_keys(keys_df, ["id"])
    )
    assert (
        pruned_df.columns == ["id"]
        and pruned_df.filter(F.col("id") < keys).count() == keys
    )
    assert pruned_df.count() - keys < 10_000 * let_through


def test_quantiles_match_numpy(skewed, any_size):
    quantile_specs = {
        f"q{percent}": ("value", percent / 100) for percent in (0, 10, 25, 50, 100)
    }
    expected = [
        {"key": key}
        | {
            name: np.quantile([row["value"] for row in rows], q).item()
            for name, (_, q) in quantile_specs.items()
        }
        for key, rows in group_rows(
            collect_rows(skewed.dropna(subset="value")), "key"
        ).items()
    ]
    assert_same_rows(exact_quantiles(skewed, ["key"], quantile_specs), expected)


def test_quantiles_of_negative_extreme_and_clustered_values(spark, any_size):
    rng = random.Random(3)
    series = {
        "signed": [0.0, -0.0, -1e-9, *(rng.gauss(0, 0.05) for _ in range(200))],
        "far apart": [1e-300, 1.0, 1e150, 1e300],
        "crowded": [50 + rng.random() * 1e-9 for _ in range(300)],
    }
    rows = [(key, value) for key, values in series.items() for value in values]
    quantile_specs = {
        f"q{percent}": ("value", percent / 100) for percent in (0, 25, 50, 99)
    }
    expected = [
        {"key": key}
        | {
            name: np.quantile(values, q).item()
            for name, (_, q) in quantile_specs.items()
        }
        for key, values in series.items()
    ]
    assert_same_rows(
        exact_quantiles(
            spark.createDataFrame(rows, ["key", "value"]), ["key"], quantile_specs
        ),
        expected,
    )


def test_explode_range_is_complete_across_chunks_and_empty_when_reversed(spark):
    bounds_df = spark.createDataFrame(
        [(None,), (-1,), (0,), (9_999,), (10_000,), (35_000,)], "last int"
    )
    ranges_df = (
        explode_range(bounds_df, "n", 0, F.col("last"))
        .groupBy("last")
        .agg(F.count("n"), F.sum_distinct("n"))
    )
    assert collect_sorted_tuples(ranges_df) == [
        (last, last + 1, sum(range(last + 1))) for last in (0, 9_999, 10_000, 35_000)
    ]


def test_connected_components_of_long_chains_hubs_and_cycles(spark, any_size):
    rng = random.Random(2)
    shuffled = rng.sample(range(300), 300)
    edges = [(f"a{n:03d}", f"a{n + 1:03d}") for n in range(300)]
    edges += [
        (f"b{src}", f"b{dst}")
        for src, dst in zip(shuffled, shuffled[1:] + shuffled[:1])
    ]
    edges += [("c🏠", f"c{n}") for n in range(200)] + [
        ("￿", "🏠"),
        ("self", "self"),
        ("", "e"),
        ("e", ""),
    ]
    nodes = {node for edge in edges for node in edge}
    components = find_connected_components(
        {node: [edge for edge in edges if node in edge] for node in nodes}
    )
    result = connected_components(
        spark.createDataFrame(edges, "node string, root string")
    )
    assert collect_sorted_tuples(result) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.mark.parametrize("edges", [300, 600, 1500])
def test_connected_components_of_random_graphs(spark, any_size, edges):
    rng = random.Random(edges)
    edge_list = [
        (str(rng.randrange(1000)), str(rng.randrange(1000))) for _ in range(edges)
    ]
    components = find_connected_components(
        {
            node: [edge for edge in edge_list if node in edge]
            for node in {*chain(*edge_list)}
        }
    )
    result = connected_components(
        spark.createDataFrame(edge_list, "node string, root string")
    )
    assert collect_sorted_tuples(result) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_bfs_traverses_long_chain_and_finds_shortest_paths(spark):
    chain_edges = [(f"n{n:02d}", f"n{n + 1:02d}") for n in range(20)]
    edges = [
        *chain_edges,
        ("n20", "n00"),
        ("n19", "n02"),
        ("n05", "n05"),
        ("a", "n01"),
        ("far", "n09"),
    ]
    roots_df = spark.createDataFrame([("n00",), ("a",)], "node string")
    result = breadth_first(
        roots_df, spark.createDataFrame(edges, "via string, node string")
    )
    deeper_nodes = [
        (node, depth, parent)
        for depth, (parent, node) in enumerate(chain_edges, start=1)
    ][1:]
    assert collect_sorted_tuples(result) == [
        ("a", 0, None),
        ("n00", 0, None),
        ("n01", 1, "a"),
        *deeper_nodes,
    ]


def test_sharded_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_hash = F.xxhash64("id")
    bloom = build_filter(spark.range(20_000), key_hash, 20_000)
    hits_df = probe_filter(
        spark.range(120_000), key_hash, bloom, shard_count(20_000), "hit"
    ).filter("hit")
    assert bloom.count() > 10 and hits_df.filter("id < 20000").count() == 20_000
    assert hits_df.count() - 20_000 < 100
