"""Collocation mining: finds phrases that occur often relative to the frequency of their parts.

All counts are exact. The corpus is scanned once and stored as blocks of frequency-ranked word ids. Pairs of ids are
counted in tiles (see ``pair_tiles``). Frequent pairs are then ranked and replace the words, so repeating the same
step counts trigrams, and so on. A phrase is never more frequent than its parts (the Apriori property), so each
iteration prunes occurrences of infrequent phrases and the blocks shrink quickly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.llm import pair_tiles
from offermill.llm.batches import sanitize_utf8
from offermill.operators.ordered import with_window_columns, position
from offermill.operators.records import union_all
from offermill.operators.skew import (
    BROADCAST_BYTES,
    lookup_small,
    estimate_broadcast_bytes,
    measure_keys,
    prune_by_keys,
)
from offermill.session import materialize

UNDETERMINED = "und"

_BLOCK_SCHEMA = "ids binary, loads array<long>"

# Limits for broadcast dictionaries: the maximum entry size by key type, and the maximum key length.
_ENTRY_BYTES = {"bigint": 16, "string": 48}
_KEY_BYTES = 32


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds and tuning parameters for collocation mining.

    max_words, min_count: a candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times.
    absorbed_percent: drop a candidate if a longer one containing it has at least this percentage of its count.
    top: number of phrases to return per language; None for all.

    The remaining fields only affect performance: ``block_bytes`` is the amount of text per block, and
    ``stripe_pairs`` is the approximate maximum number of pairs that a task aggregates at a time.
    """

    max_words: int = 4
    min_count: int = 30
    absorbed_percent: int = 80
    top: int | None = 2000
    block_bytes: int = 2**22
    stripe_pairs: int = 2**20

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("phrases need at least two words and one occurrence")


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top phrases per ``lang``: 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` is the phrase count, including overlapping occurrences, and ``n`` is the language's total word count. Each
    two-way split of a phrase has part counts ``l`` and ``r`` and a Dice coefficient of 2a / (l + r). The score is the
    minimum over all splits, in integer millionths; the first split is used on ties. Phrases with equal scores are
    ordered by descending ``a``, then lexicographically.

    Texts are never truncated, and only A-Z is lowercased. Words are delimited by spaces and tabs, and phrases do not
    cross line breaks or ``.,;:!?``. Null text is treated as empty and a null language as 'und'. Rows are not
    deduplicated. Only ``text`` and ``lang`` are read. Languages without candidates are omitted, and empty input
    produces an empty result.
    """
    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    ).alias("lang")
    tokenize = partial(pair_tiles.split_words, block_bytes=config.block_bytes)
    texts = docs.select(lang, sanitize_utf8(F.col("text")).alias("text"))
    texts = materialize(
        texts.mapInArrow(
            tokenize, "lang string, n_words long, vocabulary binary, slots binary"
        )
    )

    scored = materialize(
        _find_weakest_splits(
            _drop_subsumed_phrases(
                list(_frequent_phrases(texts, config)), config.absorbed_percent
            )
        )
    )
    with_sort_key = scored.withColumn(
        "order", F.struct(-F.col("score"), -F.col("a"), "phrase")
    )
    ranked = with_window_columns(
        with_sort_key, ["lang"], ["order"], {"rank": position()}
    )
    top_phrases = (
        ranked if config.top is None else ranked.filter(F.col("rank") <= config.top)
    )
    totals = texts.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return lookup_small(top_phrases, totals, ["lang"]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _frequent_phrases(
    texts: DataFrame, config: CollocationConfig
) -> Iterator[DataFrame]:
    """Yield a DataFrame of frequent phrases for each length from 2 to ``max_words``, in ``_decode_phrases`` format."""
    partial_counts = texts.select("vocabulary").mapInArrow(
        pair_tiles.list_words, "key string, count long"
    )
    word_counts = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    words, vocab_size = _rank_by_frequency(
        word_counts.filter(F.col("count") >= config.min_count)
    )
    blocks = _encode_keys(texts, words, pair_tiles.WordEncoder())
    radix = vocab_size + 1
    phrases = _words_to_phrases(words)
    for length in range(2, config.max_words + 1):
        pairs = _count_pairs(blocks, radix, config)
        if length == config.max_words:
            pairs = materialize(pairs).withColumn("id", F.col("key"))
        else:
            pairs, _ = _rank_by_frequency(pairs)
            blocks = _encode_keys(
                blocks.select("ids"), pairs, pair_tiles.PairEncoder(radix)
            )
        phrases = materialize(_decode_phrases(pairs, phrases, radix))
        yield phrases


def _rank_by_frequency(counts: DataFrame) -> tuple[DataFrame, int]:
    """Assign a 1-based ``id`` by descending frequency, returning the ranked DataFrame and its row count."""
    df = materialize(counts).withColumns({"all": F.lit(0), "rarity": -F.col("count")})
    key_stats = measure_keys(df, ["all"])
    ranked = with_window_columns(
        df, ["all"], ["rarity", "key"], {"id": position()}, key_stats
    )
    return materialize(ranked.drop("all", "rarity")), key_stats.rows


def _encode_keys(
    df: DataFrame, dictionary: DataFrame, encoder: pair_tiles.BlockEncoder
) -> DataFrame:
    """Replace the keys in each row with their ids from ``dictionary``, dropping blocks with no remaining pairs.

    The most frequent keys, which appear in every block, are broadcast up to a size limit. Any remaining keys are
    looked up with a join, which avoids skew because the hot keys have already been removed.
    """
    spark = df.sparkSession
    key_type = dict(dictionary.dtypes)["key"]
    max_entries = int(spark.conf.get(*BROADCAST_BYTES)) // _ENTRY_BYTES[key_type]
    is_hot = (F.col("id") <= max_entries) & (
        F.octet_length(F.col("key").cast("string")) <= _KEY_BYTES
    )
    hot_keys, tail_keys = (
        dictionary.filter(condition).select("key", "id")
        for condition in (is_hot, ~is_hot)
    )
    broadcast_dict = spark.sparkContext.broadcast(hot_keys.toArrow())
    tail_stats = measure_keys(tail_keys, ["key"])

    def encode_with_broadcast(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pair_tiles.encode_block(row, encoder, broadcast_dict.value)
            for row in pair_tiles.iter_rows(batches)
        )

    def emit_missing_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in pair_tiles.iter_rows(batches):
            keys = pc.unique(encoder.keys(row))
            keys = keys.filter(
                pc.invert(pc.is_in(keys, broadcast_dict.value["key"].cast(keys.type)))
            )
            yield pa.record_batch(
                {"block": pa.repeat(row["block"][0], len(keys)), "key": keys}
            )

    def encode_with_joined_ids(row: pa.Table, joined_ids: pa.Table) -> pa.Table:
        return pa.table(
            pair_tiles.encode_block(
                row.to_batches()[0], encoder, broadcast_dict.value, joined_ids
            )
        )

    if tail_stats.rows:
        # The input is materialized, so both sides of the cogroup get the same block ids.
        with_block_id = df.withColumn("block", F.monotonically_increasing_id())
        joined_ids = prune_by_keys(
            with_block_id.mapInArrow(emit_missing_keys, f"block long, key {key_type}"),
            tail_keys,
            tail_stats,
        ).join(tail_keys, "key")
        blocks = (
            with_block_id.groupBy("block")
            .cogroup(joined_ids.groupBy("block"))
            .applyInArrow(encode_with_joined_ids, _BLOCK_SCHEMA)
        )
    else:
        blocks = df.mapInArrow(encode_with_broadcast, _BLOCK_SCHEMA)
    blocks = materialize(blocks.filter(F.size("loads") > 0))
    broadcast_dict.unpersist()
    return blocks


def _count_pairs(blocks: DataFrame, radix: int, config: CollocationConfig) -> DataFrame:
    """Return the ``key`` and ``count`` of each frequent pair. Tiles are split into stripes in proportion to load."""
    # Safe to collect: tiles double in size along both axes, so there are at most a few thousand.
    tile_loads = (
        blocks.select(F.posexplode("loads"))
        .filter("col > 0")
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    # Tile widths are powers of two, so an odd stripe count spreads every row and every column across stripes.
    stripes_per_tile = {
        tile: (load // config.stripe_pairs + 1) | 1 for tile, load in tile_loads
    }
    min_count = config.min_count

    def sum_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pair_tiles.sum_stripe(batches, stripes_per_tile, radix, min_count)

    count_tiles = partial(pair_tiles.count_tiles, stripes=stripes_per_tile)
    partial_counts = blocks.select("ids").mapInArrow(
        count_tiles, "tile long, stripe long, cells binary"
    )
    return partial_counts.groupBy("tile", "stripe").applyInArrow(
        sum_stripe, "key long, count long"
    )


def _words_to_phrases(words: DataFrame) -> DataFrame:
    """Convert ranked words to unigrams for ``_decode_phrases``, each a pair of the empty phrase (id 0) and the word."""
    return words.select(
        "id",
        F.col("id").alias("key"),
        F.lit(0).cast("long").alias("suffix"),
        F.regexp_replace("key", r":[^:]*\z", "").alias("lang"),
        F.array(F.substring_index("key", ":", -1)).alias("words"),
        F.array("count").alias("starts"),
        F.array("count").alias("ends"),
    )


def _decode_phrases(pairs: DataFrame, subphrases: DataFrame, radix: int) -> DataFrame:
    """Decode pairs into n-grams by looking up their ``prefix`` and ``suffix`` (n-1)-grams in ``subphrases``.

    Adds the prefix and suffix ids, ``lang`` and ``words``. ``starts`` holds the count of each prefix, from the first
    word to the full phrase, and ``ends`` the count of each suffix, from the full phrase to the last word.
    """
    broadcast_bytes = estimate_broadcast_bytes(subphrases)
    phrase_struct = F.struct("id", "suffix", "lang", "words", "starts", "ends")
    prefixes = subphrases.select(
        F.col("id").alias("prefix"), phrase_struct.alias("first")
    )
    suffixes = subphrases.select(
        F.col("key").alias("suffix_key"), phrase_struct.alias("second")
    )
    with_prefix = lookup_small(
        pairs.withColumn("prefix", F.expr(f"key div {radix:d}")),
        prefixes,
        ["prefix"],
        size=broadcast_bytes,
    )
    suffix_key = F.col("first.suffix") * radix + F.col("key") % radix
    return lookup_small(
        with_prefix.withColumn("suffix_key", suffix_key),
        suffixes,
        ["suffix_key"],
        size=broadcast_bytes,
    ).select(
        *pairs.columns,
        "prefix",
        F.col("second.id").alias("suffix"),
        "first.lang",
        F.array_prepend("second.words", F.col("first.words")[0]).alias("words"),
        F.array_append("first.starts", F.col("count")).alias("starts"),
        F.array_prepend("second.ends", F.col("count")).alias("ends"),
    )


def _drop_subsumed_phrases(
    phrases_by_length: list[DataFrame], threshold_percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least ``threshold_percent`` percent of their count.

    Comparing adjacent lengths is enough: any subsumed phrase is also subsumed by a phrase just one word longer.
    """
    retained_dfs = phrases_by_length[-1:]
    for shorter, longer in pairwise(phrases_by_length):
        subphrase_counts = {
            "prefix": F.element_at("starts", -2),
            "suffix": F.element_at("ends", 2),
        }
        subsumed = (
            F.when(
                _widen_count(F.col("count")) * 100
                >= _widen_count(count) * threshold_percent,
                F.col(id_col),
            )
            for id_col, count in subphrase_counts.items()
        )
        subsumed_ids = longer.select(
            F.explode(F.array_compact(F.array(*subsumed))).alias("id")
        )
        retained_dfs.append(shorter.join(subsumed_ids.distinct(), "id", "left_anti"))
    return union_all(*retained_dfs)


def _find_weakest_splits(phrases: DataFrame) -> DataFrame:
    def score_split(split_index: Column) -> Column:
        left_count = F.element_at("starts", split_index)
        right_count = F.element_at("ends", split_index + 1)
        score = F.call_function(
            "div",
            _widen_count(F.col("count")) * 2_000_000,
            _widen_count(left_count) + right_count,
        )
        return F.struct(
            score.alias("score"),
            split_index.alias("after"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    weakest_split = F.array_min(
        F.transform(F.sequence(F.lit(1), F.size("words") - 1), score_split)
    )
    phrase_text = F.array_join("words", " ").alias("phrase")
    return phrases.select(
        "lang", phrase_text, F.col("count").alias("a"), F.inline(F.array(weakest_split))
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal to avoid 64-bit overflow in multiplication."""
    return count.cast("decimal(19, 0)")
