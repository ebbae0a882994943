"""Detects near-duplicates masked by earlier line removal.

Near-duplicates share most of their lines. Line deduplication keeps those lines in the first document and trims the
others until they no longer resemble it, so duplicates are clustered on the original, untrimmed texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.llm.corpus import ROW_KEY, to_keyed_rows, row_key
from offermill.llm.jaccard import JaccardConfig, jaccard_components
from offermill.operators.skew import (
    lookup,
    lookup_small,
    materialize_and_measure,
    prune_by_keys,
)


def drop_trimmed_duplicates(
    docs: DataFrame, originals: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Among rows derived from the same connected component of ``originals``, keep those with the smallest id.

    A row is derived from the original with the same id if all its lines appear in that original. All other rows are
    kept, including those with a null text or id and those whose id matches several different originals. All
    columns are preserved.
    """
    linked = jaccard_components(originals, config).filter(
        "linked AND doc_id IS NOT NULL"
    )
    components, id_stats = materialize_and_measure(
        linked.groupBy("doc_id").agg(F.min("component_id").alias("component_id")),
        ["doc_id"],
    )
    line_hashes = F.transform(
        F.split("text", "\n"), lambda line: F.xxhash64(line)
    ).alias("lines")

    def select_candidates(df: DataFrame) -> DataFrame:
        return prune_by_keys(df.select("doc_id", "text"), components, id_stats).select(
            "doc_id", *row_key(), line_hashes
        )

    is_unique = (F.min("text_hash") == F.max("text_hash")).alias("is_unique")
    original_lines = (
        select_candidates(originals)
        .groupBy("doc_id")
        .agg(F.first("lines").alias("all_lines"), is_unique)
    )
    matched = lookup(
        select_candidates(docs),
        original_lines.filter("is_unique").join(components, "doc_id"),
        ["doc_id"],
    )
    derived = matched.filter(F.size(F.array_except("lines", "all_lines")) == 0)
    derived, component_stats = materialize_and_measure(
        derived.select("doc_id", *ROW_KEY, "component_id"), ["component_id"]
    )
    min_ids = derived.groupBy("component_id").agg(F.min("doc_id").alias("first_id"))
    duplicates = lookup(
        derived, min_ids, ["component_id"], load=component_stats
    ).filter("doc_id > first_id")
    return lookup_small(
        to_keyed_rows(docs),
        duplicates.select(*ROW_KEY).distinct(),
        ROW_KEY,
        "left_anti",
    ).select("row.*")
