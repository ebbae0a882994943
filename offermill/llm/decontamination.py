"""Detects benchmark contamination in training documents by searching a corpus index for benchmark n-grams."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.columns import let
from offermill.llm.corpus import ROW_KEY, to_keyed_rows, row_key
from offermill.llm.phrase_index import count_words, find_phrases, terms, write_index
from offermill.operators.skew import lookup_small
from offermill.session import materialize
from offermill.sources.folders import AtomicFolder


@dataclass(frozen=True)
class ContaminationConfig:
    """N-gram matching settings and the contamination threshold.

    window: the n-gram size in words. A shorter benchmark item must match in full.
    slop: the maximum position offset of each word in a near match. Near matches are reported, but do not count
        as contamination.
    percent: the minimum percentage of a document's words covered by exact matches that marks it as contaminated.
    """

    window: int = 13
    slop: int = 2
    percent: int = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Report the overlap with ``benchmark`` (``item_id``, ``text``) for each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by exact n-gram matches), ``spans`` (those
    matches, as ``start`` and ``end`` word positions), ``item_ids`` (items with an exact match), ``near_item_ids``
    (items with only near matches) and ``contaminated``. The arrays are sorted.

    Texts are never truncated. Null and empty texts in either table have no words. The threshold is inclusive.
    Duplicate documents each get a row, and null document ids are treated like any other id. Item ids are
    deduplicated; an item with a null id counts towards ``n_hit`` but is not listed. An empty benchmark produces no
    matches, and an empty corpus produces no rows. Other columns are ignored.
    """
    word_counts = docs.select(
        "doc_id", *row_key(), count_words(F.col("text")).alias("n_words")
    )
    joined = word_counts.join(
        _find_overlaps(docs, benchmark, config), ROW_KEY, "left"
    ).fillna({"n_hit": 0})
    array_columns = [
        F.coalesce(name, F.array()).alias(name)
        for name in ("spans", "item_ids", "near_item_ids")
    ]
    contaminated = _is_contaminated(F.col("n_words"), config).alias("contaminated")
    return joined.select("doc_id", "n_words", "n_hit", *array_columns, contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    joined = lookup_small(
        to_keyed_rows(docs),
        _find_overlaps(docs, benchmark, config).select(*ROW_KEY, "n_hit"),
        ROW_KEY,
        "left",
    )
    return joined.filter(
        ~_is_contaminated(count_words(F.col("row.text")), config)
    ).select("row.*")


def _is_contaminated(n_words: Column, config: ContaminationConfig) -> Column:
    """Check the nullable ``n_hit`` against the threshold. ``n_words`` is evaluated only if ``n_hit`` is positive."""
    return F.when(
        F.col("n_hit") > 0, 100 * F.col("n_hit") >= config.percent * n_words
    ).otherwise(False)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Aggregate matches by ``ROW_KEY``, omitting unmatched documents. The index is deleted once matches are saved."""
    ngrams = materialize(_extract_ngrams(benchmark, config.window))
    phrases = ngrams.select("phrase_id", "terms").distinct()
    with AtomicFolder.scratch(docs.sparkSession) as temp_dir:
        index = write_index(docs, f"{temp_dir}/postings")
        matches = materialize(find_phrases(index, phrases, slop=config.slop, docs=docs))
    item_matches = lookup_small(
        matches, ngrams.select("phrase_id", "item_id"), ["phrase_id"]
    )
    exact_items = F.collect_set(F.when(F.col("exact"), F.col("item_id")))
    overlaps = item_matches.groupBy(
        F.xxhash64("doc_id").alias("id_hash"), "text_hash"
    ).agg(
        F.sort_array(
            F.collect_set(F.when(F.col("exact"), F.struct("start", "end")))
        ).alias("spans"),
        F.sort_array(exact_items).alias("item_ids"),
        F.sort_array(F.array_except(F.collect_set("item_id"), exact_items)).alias(
            "near_item_ids"
        ),
    )
    return materialize(
        overlaps.withColumn("n_hit", _count_covered_positions(F.col("spans")))
    )


def _extract_ngrams(benchmark: DataFrame, size: int) -> DataFrame:
    """Return each item's distinct n-grams: ``item_id``, ``terms`` and a ``phrase_id`` shared by identical n-grams."""

    def to_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
        return F.when(
            F.size(words) > 0,
            F.transform(starts, lambda start: F.slice(words, start, size)),
        )

    ngrams = benchmark.select(
        "item_id", F.explode(let(terms(F.col("text")), to_ngrams)).alias("terms")
    )
    return ngrams.distinct().withColumn("phrase_id", F.xxhash64("terms"))


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. The spans must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["covered"] + newly_covered).alias("covered"), max_end.alias("reach")
        )

    initial = F.struct(
        F.lit(0).cast("bigint").alias("covered"), F.lit(0).alias("reach")
    )
    return F.aggregate(spans, initial, merge_span)["covered"]
