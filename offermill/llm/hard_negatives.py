"""Mines (anchor, positive, hard negative) triples for training an embedding model.

A negative that scores about as high as the positive is probably mislabelled, while one that scores far lower gives
no training signal. Negatives are therefore selected from a band below the positive's score.

The search is exact. Rows are hash-partitioned by id into shards of bounded size, so frequent labels and duplicate
vectors cause no skew. Anchors are processed in blocks, first against the shards for their own label and then against
all shards. See ``coordinate_lists`` for the task-level search of one block against one shard.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from offermill.functions.columns import constant_array, alias_columns
from offermill.llm.coordinate_lists import find_top_k
from offermill.operators.records import keep_first, union_all
from offermill.session import materialize

# Labels are hashed into this many groups, each sharded separately when searching for positives.
_LABEL_GROUPS = 256

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**63 * (1 - 1e-9)
_FULL_SCORE_RANGE = (1 - 2**63, 2**63 - 1)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    scale: each component x is quantized to floor(scale * x), so that scores are exact integers.
    positives: the number of top-scoring rows with the anchor's label to use as positives, excluding the anchor.
    negatives: the number of top-scoring rows with a different label to select from each positive's band.
    band: the minimum and maximum score of a negative, as a percentage of the positive's score.

    The remaining settings only affect performance. ``focus_coordinates`` is the number of anchor coordinates used to
    prune candidates, and ``shard_values`` is the approximate number of vector components per task.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    band: tuple[int, int] = (50, 95)
    focus_coordinates: int = 4
    shard_values: int = 2**22

    def __post_init__(self):
        if (
            not 0 <= self.band[0] <= self.band[1] <= 100
            or min(self.positives, self.negatives) < 1
        ):
            raise ValueError(
                "the band must lie between 0 and 100 percent, and both counts must be positive"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triples from all ``embeddings`` (``vec_id``, ``embedding``, ``label``) for rows matching ``is_anchor``.

    Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Scores are inner products with the anchor; ties are broken by the smaller id.
    Anchors without positives, positives with an empty band and empty input produce no rows.

    A row is skipped if its id, label, vector or any component is null, if a component is not finite, or if its
    squared norm after scaling would overflow 64 bits. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the one with the smallest label and vector. Other columns are ignored.
    """
    vectors = materialize(_prepare_vectors(embeddings, is_anchor, config.scale))
    label_group = F.pmod(F.xxhash64("label"), F.lit(_LABEL_GROUPS)).cast("int")
    aggregates = {
        "rows": F.count("*"),
        "anchors": F.count_if("is_anchor"),
        "width": F.max(F.size("vector")),
    }
    group_stats = (
        vectors.groupBy(label_group.alias("number"))
        .agg(*alias_columns(aggregates))
        .collect()
    )
    rows_per_shard = max(
        config.shard_values // max([1, *(group.width for group in group_stats)]), 1
    )

    group_sizes = {group.number: group.rows for group in group_stats}
    shards_per_group = constant_array(
        [
            math.ceil(group_sizes.get(i, 1) / rows_per_shard)
            for i in range(_LABEL_GROUPS)
        ],
        "int",
    )
    n_shards = max(
        math.ceil(sum(group_sizes.values()) / rows_per_shard),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    positive_shards = _Shards(
        vectors,
        label_group,
        shards_per_group[label_group],
        n_shards,
        config,
        same_label=True,
    )
    negative_shards = _Shards(
        vectors, F.lit(0), F.lit(n_shards), n_shards, config, same_label=False
    )

    # An anchor block is about the size of a shard, so replicating it to every shard takes no more space than the table.
    n_blocks = max(
        math.ceil(sum(group.anchors for group in group_stats) / rows_per_shard), 1
    )
    anchors = vectors.filter("is_anchor")
    block_id = F.pmod(F.hash("vec_id"), F.lit(n_blocks))
    triples = (
        _build_triples(
            anchors.filter(block_id == i), positive_shards, negative_shards, config
        )
        for i in range(n_blocks)
    )
    return union_all(*map(materialize, triples)) if n_blocks > 1 else next(triples)


@dataclass(frozen=True)
class _Shards:
    """Partitioning scheme for one search: ``shards`` gives the shard count of each ``group`` of rows."""

    rows: DataFrame
    group: Column
    shards: Column
    tasks: int
    rules: MiningConfig
    same_label: bool

    def search(self, anchors: DataFrame, count: int) -> DataFrame:
        """Merge ``find_top_k`` results across all shards of each anchor's group, adding a ``rank`` within the band."""
        options = {
            "count": count,
            "same_label": self.same_label,
            "focus_count": self.rules.focus_coordinates,
        }

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            return find_top_k(block, shard, **options)

        def group_by_shard(df: DataFrame, shard: Column, *columns: str) -> GroupedData:
            # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
            aliased = [
                F.col(name).alias(name)
                for name in ("vec_id", "label", "vector", *columns)
            ]
            sharded = df.select(
                self.group.alias("group"), shard.alias("shard"), *aliased
            )
            return sharded.repartition(2 * self.tasks, "group", "shard").groupBy(
                "group", "shard"
            )

        replicated_anchors = group_by_shard(
            anchors,
            F.explode(F.sequence(F.lit(0), self.shards - 1)),
            "floors",
            "ceilings",
        )
        sharded_rows = group_by_shard(
            self.rows, F.pmod(F.xxhash64("vec_id"), self.shards).cast("int")
        )
        matches = replicated_anchors.cogroup(sharded_rows).applyInArrow(
            search_shard, "anchor_id long, band long, vec_id long, score long"
        )
        rank_window = Window.partitionBy("anchor_id", "band").orderBy(
            F.desc("score"), "vec_id"
        )
        return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= count
        )


def _prepare_vectors(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Drop invalid rows, quantize each embedding to an integer ``vector`` and deduplicate by id."""
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    ).alias("vector")
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), "label", scaled, is_anchor.alias("is_anchor")
    )
    # This check also rejects vectors with a null, infinite or NaN component.
    norm_in_range = (
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
        < _MAX_SQUARED_LENGTH
    )
    valid = vectors.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & norm_in_range
    )
    quantized = valid.withColumn(
        "vector", F.transform("vector", lambda component: F.floor(component))
    )
    return keep_first(quantized, ["vec_id"], ["label", "vector"])


def _build_triples(
    anchors: DataFrame,
    positive_shards: _Shards,
    negative_shards: _Shards,
    config: MiningConfig,
) -> DataFrame:
    unbounded = {
        name: F.array(F.lit(score))
        for name, score in zip(("floors", "ceilings"), _FULL_SCORE_RANGE)
    }
    positives = positive_shards.search(anchors.withColumns(unbounded), config.positives)
    ranked_positives = F.sort_array(
        F.collect_list(F.struct("rank", "vec_id", "score"))
    ).alias("positives")
    with_positives = materialize(
        anchors.join(
            positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(ranked_positives),
            "vec_id",
        )
    )

    def scale_score(score: Column, percent: int) -> Column:
        return score.cast("decimal(19, 0)") * percent / 100

    bands = {
        "floors": F.transform(
            "positives.score",
            lambda score: F.ceil(scale_score(score, config.band[0])).cast("long"),
        ),
        "ceilings": F.transform(
            "positives.score",
            lambda score: F.floor(scale_score(score, config.band[1])).cast("long"),
        ),
    }
    negatives = negative_shards.search(
        with_positives.withColumns(bands), config.negatives
    )
    positive = F.col("positives")[F.col("band").cast("int")]
    return negatives.join(
        with_positives.select(F.col("vec_id").alias("anchor_id"), "positives"),
        "anchor_id",
    ).select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
