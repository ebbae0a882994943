"""Exact Jaccard similarity self-join on word shingles, without materializing a row per document pair.

Two cheap steps prune most of the corpus before the join, which is implemented in ``jaccard_blocks`` and
``jaccard_tiles``. First, identical shingle sets are deduplicated. Second, sets with too many shingles found in no
other set are filtered out, since they cannot reach the threshold; checking part of the hash range is enough to rule
out most of them. Neither step introduces false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.llm.corpus import ROW_KEY, to_keyed_rows, row_key
from offermill.llm.jaccard_blocks import find_component_roots, link_sets
from offermill.llm.shingles import shingle_set
from offermill.operators.skew import (
    lookup,
    measure_keys,
    materialize_and_measure,
    prune_by_keys,
)
from offermill.session import materialize

_SET_KEY = ["digest", "check", "size"]

# Fraction of the hash range scanned for unshared shingles, as a multiple of the fraction needed to prune a set.
_PROOF_MARGIN = 1.5


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for linking documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    block_load: the approximate number of index entries per block. Each task holds two blocks. Does not affect results.
    """

    width: int = 5
    threshold: float = 0.75
    block_load: int = 60_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must lie above 0 and at most at 1, and the width must be positive"
            )


def jaccard_join(docs: DataFrame, config: JaccardConfig = JaccardConfig()) -> DataFrame:
    """Link all near-duplicates and return the connected component and link count for each row of ``docs``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component, including the
    row's own) and ``n_links`` (the number of other rows directly linked to it).

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with fewer than
    ``width`` words is a single shingle; null and blank texts are never linked. The threshold is inclusive.
    Duplicate rows are linked to each other. ``component_id`` is null only if every id in the component is null.
    Empty input returns no rows. Other columns are ignored. Shingles are compared by their 64-bit hashes.
    """
    return _format_result(
        _find_components(docs, config, count_links=True), F.col("n_links")
    )


def jaccard_components(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Like ``jaccard_join``, including edge cases, but return ``linked`` (to any other row) instead of ``n_links``.

    Counting links requires every pairwise comparison in a near-duplicate cluster. This skips pairs that are
    already connected, so the time per cluster is linear in its size.
    """
    return _format_result(
        _find_components(docs, config, count_links=False),
        (F.col("n_links") > 0).alias("linked"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Ties are broken by text hash; among rows with the same id and text, an arbitrary one is kept. Unlinked texts
    are not shuffled, provided ``prune_by_keys`` can separate them from the rest.
    """
    # Texts without words have no links, but their rows may still be duplicated.
    members = _find_components(docs, config, count_links=False).filter(
        "n_links > 0 OR coalesce(size, 0) = 0"
    )
    is_first = F.expr("id_hash = first.id_hash AND text_hash = first.text_hash").alias(
        "is_first"
    )
    candidates, key_stats = materialize_and_measure(
        members.select(*ROW_KEY, is_first).distinct(), ROW_KEY
    )
    keyed_rows = to_keyed_rows(docs)
    deduplicated = prune_by_keys(keyed_rows, candidates, key_stats).dropDuplicates(
        ROW_KEY
    )
    representatives = deduplicated.join(
        candidates.filter("NOT is_first"), ROW_KEY, "left_anti"
    )
    return (
        prune_by_keys(keyed_rows, candidates, key_stats, invert=True)
        .unionByName(representatives)
        .select("row.*")
    )


def _format_result(members: DataFrame, link_column: Column) -> DataFrame:
    component_id = F.col("first.doc_id").alias("component_id")
    return members.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id, link_column
    )


def _find_components(
    docs: DataFrame, config: JaccardConfig, *, count_links: bool
) -> DataFrame:
    """Return each row's id, ``ROW_KEY``, ``size``, ``n_links`` and component representative (``first``)."""
    threshold = Fraction(config.threshold).limit_denominator(10**6)
    sketch = shingle_set(
        F.col("text"), config.width, share=_PROOF_MARGIN * (1 - config.threshold)
    )
    sketches = materialize(
        docs.select("doc_id", *row_key(), sketch.alias("set")).select(
            "doc_id", *ROW_KEY, "set.*"
        )
    )
    sketches = sketches.withColumn(
        "own", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    )
    sets = materialize(_deduplicate_sets(sketches))

    is_candidate = (F.col("size") - F.col("unshared")) * threshold.denominator >= F.col(
        "size"
    ) * threshold.numerator
    full_sets = _load_full_shingles(docs, sets.filter(is_candidate), config.width)
    links = materialize(
        link_sets(full_sets, threshold, config.block_load, count_links=count_links)
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("to_other_sets"))
    set_components = materialize(
        sets.join(find_component_roots(links), "set_id", "left")
        .join(link_counts, "set_id", "left")
        .select(
            *_SET_KEY,
            "first",
            F.coalesce("root", "set_id").alias("root"),
            (F.col("copies") - 1 + F.coalesce("to_other_sets", F.lit(0))).alias(
                "n_links"
            ),
        )
    )
    labelled_sets = lookup(
        set_components.drop("first"),
        set_components.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    members = lookup(sketches.drop("shingles"), labelled_sets, _SET_KEY, "left")
    return members.withColumn("first", F.coalesce("first", "own")).fillna(
        {"n_links": 0}
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return distinct sets with their ``copies``, ``first`` row, ``set_id`` and a lower bound on ``unshared`` shingles."""
    by_shingle = sketches.select(
        "digest", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared_counts = (
        by_shingle.agg(F.min("digest").alias("digest"), F.max("digest").alias("last"))
        .filter("digest = last")
        .groupBy("digest")
        .agg(F.count("*").alias("unshared"))
    )
    sets = (
        sketches.filter("size > 0")
        .groupBy(*_SET_KEY)
        .agg(F.count("*").alias("copies"), F.min("own").alias("first"))
    )
    with_counts = sets.join(unshared_counts, "digest", "left").fillna({"unshared": 0})
    # Nondeterministic ids are safe here: they are only surrogate keys and are checkpointed before use.
    return with_counts.withColumn("set_id", F.monotonically_increasing_id())


def _load_full_shingles(docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Compute all shingles for the given sets, using one representative text per set."""
    representatives = sets.select(
        *(f"first.{name}" for name in ROW_KEY), "set_id", "size", "copies"
    )
    texts = prune_by_keys(
        docs.select(*row_key(), "text"),
        representatives,
        measure_keys(representatives, ROW_KEY),
    )
    representative_texts = texts.join(representatives, ROW_KEY).dropDuplicates(ROW_KEY)
    shingles = shingle_set(F.col("text"), width)["shingles"]
    return materialize(
        representative_texts.select(
            "set_id", "size", "copies", shingles.alias("shingles")
        )
    )
