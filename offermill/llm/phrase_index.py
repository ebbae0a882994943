"""Positional inverted index over a corpus, with join-based phrase search.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.llm.corpus import ROW_KEY, row_key
from offermill.operators.skew import (
    lookup_small,
    materialize_and_measure,
    prune_by_keys,
)
from offermill.session import materialize

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Posting lists are joined as one bitmap per block of positions, so a text that repeats one word many
# times costs no more than any other. Each bitmap also covers the slop on both sides of its block.
_BITMAP_BITS = 64
MAX_SLOP = (_BITMAP_BITS - 1) // 2

# A file's vocabulary overflows Parquet's default dictionary size, causing a fallback to plain encoding.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 2**24}

# Filters on up to this many terms are pushed down to Parquet, which enables page skipping on a clustered index.
_MAX_PUSHDOWN_TERMS = 256

_CANDIDATE_COLUMNS = [*ROW_KEY, "doc_id", "phrase_id", "length", "origin"]


def terms(text: Column) -> Column:
    """Tokenize a text into normalized index terms. Returns null for null input."""
    return F.transform(_split_words(text), _lower_ascii)


def count_words(text: Column) -> Column:
    """Return the number of postings for a text, or 0 for null input."""
    return F.size(_split_words(F.coalesce(text, F.lit("")))).cast("bigint")


def write_index(docs: DataFrame, path: str, *, clustered: bool = False) -> DataFrame:
    """Write one posting per word to Parquet and return them: ``term``, ``doc_id``, ``text_hash`` and ``position``.

    The index is partitioned by document, so the write needs no shuffle and has no skew from hot terms.

    clustered: sort each file by term. Worthwhile for a long-lived index that is queried by term.
    """
    postings = _build_postings(docs)
    (postings.sortWithinPartitions("term") if clustered else postings).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)
    return docs.sparkSession.read.schema(postings.schema).parquet(path)


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    *,
    slop: int = 0,
    docs: DataFrame | None = None,
) -> DataFrame:
    """Find all occurrences of ``phrases``, each given as a unique ``phrase_id`` and an array of ``terms``.

    slop: maximum distance of each term from its expected position relative to the phrase's rarest term; at most
        ``MAX_SLOP``. One word may then match two identical terms within that distance. Ties for the rarest
        term go to the first.
    docs: the indexed documents, if available. Common words make up most of an index, so their postings are
        then rebuilt from the few candidate documents instead of being read from it. Does not affect the result.

    Returns ``doc_id``, ``text_hash``, ``phrase_id``, the word positions ``start`` and ``end`` (exclusive), and
    whether the match is ``exact``. A phrase with no terms never matches.

    Posting lists are intersected rarest first. The rarest term generates candidate start positions, the second
    filters out nearly all of them, and postings of common words are joined only near the remaining candidates.
    """
    if not 0 <= slop <= MAX_SLOP:
        raise ValueError(f"the slop must lie between 0 and {MAX_SLOP}")
    query_terms = materialize(_rank_terms(index, phrases))
    rare_postings = _with_join_keys(
        materialize(_lists(index, query_terms.filter("rank <= 2"))), slop
    )
    rarest = query_terms.filter("rank = 1").drop("rank")
    second_rarest = query_terms.filter("rank = least(2, length)").select(
        "phrase_id", "term", "offset"
    )

    anchors = rarest.join(
        second_rarest.toDF("phrase_id", "next", "next_offset"), "phrase_id"
    )
    hits = lookup_small(rare_postings, anchors, ["term"]).withColumn(
        "origin", F.col("position") - F.col("offset")
    )
    hits = hits.select(
        *_CANDIDATE_COLUMNS,
        F.col("next").alias("term"),
        F.col("next_offset").alias("offset"),
    )
    candidates = materialize(
        _intersect(hits, rare_postings, slop).select(*_CANDIDATE_COLUMNS).distinct()
    )

    block_ids = _blocks_near(
        F.col("origin"), F.col("origin") + F.col("length") - 1, slop
    )
    block_keys = candidates.select(
        *ROW_KEY, F.explode(block_ids).alias("stretch")
    ).distinct()
    if docs is not None:
        doc_keys_and_stats = materialize_and_measure(
            candidates.select(*ROW_KEY).distinct(), ROW_KEY
        )
        index = _build_postings(
            prune_by_keys(
                docs.select("doc_id", *row_key(), "text"), *doc_keys_and_stats
            )
        )
    pruned_postings = prune_by_keys(
        _with_join_keys(index, slop),
        *materialize_and_measure(block_keys, block_keys.columns),
    )
    expected_terms = lookup_small(
        candidates, query_terms.select("phrase_id", "term", "offset"), ["phrase_id"]
    )
    match_stats = (
        _intersect(expected_terms, pruned_postings, slop)
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(
            F.count("*").alias("near"),
            F.bool_and("in_place").alias("exact"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    return match_stats.filter("near = length").select(
        "doc_id",
        "text_hash",
        "phrase_id",
        F.when(F.col("exact"), F.col("origin"))
        .otherwise(F.col("first"))
        .alias("start"),
        F.when(F.col("exact"), F.col("origin") + F.col("length"))
        .otherwise(F.col("last") + 1)
        .alias("end"),
        "exact",
    )


def _build_postings(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", *row_key(), "text")
    words = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(_split_words(F.col("text"))).alias("position", "word"),
    )
    return words.select(
        _lower_ascii(F.col("word")).alias("term"), "doc_id", "text_hash", "position"
    )


def _with_join_keys(postings: DataFrame, slop: int) -> DataFrame:
    return postings.withColumns(
        {
            "id_hash": F.xxhash64("doc_id"),
            "stretch": _position_block(F.col("position"), slop),
        }
    )


def _lists(index: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Filter the index to the query terms in one pass. For very large term sets, false positives may remain."""
    distinct_terms, key_stats = materialize_and_measure(
        query_terms.select("term").distinct(), ["term"]
    )
    if key_stats.rows <= _MAX_PUSHDOWN_TERMS:
        return index.filter(
            F.col("term").isin([row.term for row in distinct_terms.collect()])
        )
    return prune_by_keys(index, distinct_terms, key_stats)


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATORS), "")


def _lower_ascii(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but only correct for all-ASCII words."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )


def _rank_terms(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per phrase term with its ``offset``, the phrase ``length``, and its ``rank`` (1 is rarest)."""
    exploded_terms = F.posexplode("terms").alias("offset", "term")
    query_terms = materialize(
        phrases.select("phrase_id", F.size("terms").alias("length"), exploded_terms)
    )
    frequencies = _lists(index, query_terms).groupBy("term").count()
    rank = F.row_number().over(
        Window.partitionBy("phrase_id").orderBy(F.asc_nulls_first("count"), "offset")
    )
    return (
        lookup_small(query_terms, frequencies, ["term"], "left")
        .withColumn("rank", rank)
        .drop("count")
    )


def _intersect(expected_terms: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Keep the rows whose ``term`` occurs in their document within ``slop`` of ``origin`` + ``offset``, once each.

    Adds the ``first`` and ``last`` matching positions, and ``in_place``: whether the term is at the exact position.
    """
    expected_position = F.col("origin") + F.col("offset")
    keyed_terms = expected_terms.withColumn(
        "stretch", _position_block(expected_position, slop)
    )
    joined = keyed_terms.join(
        _build_bitmaps(postings, slop), [*ROW_KEY, "term", "stretch"]
    )
    shifted = F.call_function(
        "shiftrightunsigned",
        F.col("bitmap"),
        _bit_index(expected_position - slop, slop),
    )
    window_bits = shifted.bitwiseAND(2 ** (2 * slop + 1) - 1)
    return joined.filter(window_bits != 0).withColumns(
        {
            "first": expected_position
            - slop
            + F.bit_count(window_bits.bitwiseAND(-window_bits) - 1),
            "last": expected_position - slop + F.length(F.bin(window_bits)) - 1,
            "in_place": F.bit_get(window_bits, F.lit(slop)) == 1,
        }
    )


def _build_bitmaps(postings: DataFrame, slop: int) -> DataFrame:
    """Build a position ``bitmap`` per document, term and block (``stretch``), including the slop on both sides."""
    position = F.col("position")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), _bit_index(position, slop)
    )
    exploded = postings.withColumn(
        "stretch", F.explode(_blocks_near(position, position, slop))
    )
    return exploded.groupBy(*ROW_KEY, "term", "stretch").agg(
        F.bit_or(bit).alias("bitmap")
    )


def _position_block(position: Column, slop: int) -> Column:
    return F.floor(position / (_BITMAP_BITS - 2 * slop)).cast("int")


def _blocks_near(first: Column, last: Column, slop: int) -> Column:
    return F.sequence(
        _position_block(first - slop, slop), _position_block(last + slop, slop)
    )


def _bit_index(position: Column, slop: int) -> Column:
    """Return the bit index of a position in the bitmap for the row's block (``stretch``)."""
    return position + slop - F.col("stretch") * (_BITMAP_BITS - 2 * slop)
