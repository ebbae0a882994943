import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from offermill.llm import jobs
from offermill.llm.sharding import shard_documents, write_shards
from offermill.session import setting
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    uses_python_udf,
    table,
    with_conflicting_columns,
)


def bytes_per_shard(rows):
    """Return the total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_job_produces_balanced_shards(spark, sample, sample_texts):
    result_df = jobs.balanced_shards(spark, sample)
    rows = result_df.collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    shard_sizes = bytes_per_shard(rows)
    mean_shard_size = shard_sizes.total() / 8
    max_doc_size = max(row.size for row in rows)
    assert sorted(shard_sizes) == list(range(8))
    assert all(
        abs(size - mean_shard_size) <= max(max_doc_size, 0.02 * mean_shard_size)
        for size in shard_sizes.values()
    )
    assert not uses_python_udf(result_df)


def test_splits_only_oversized_groups_across_shards(spark):
    texts = ["the same"] * 3000 + [f"text {i // 3}" for i in range(6000)]
    with setting(spark, "spark.sql.shuffle.partitions", 24):
        rows = shard_documents(table(spark, texts), 8).collect()
    shard_sizes = bytes_per_shard(rows)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert max(shard_sizes.values()) <= 1.02 * min(shard_sizes.values())
    assert shards_per_text.pop("the same") >= 3 and set(shards_per_text.values()) == {1}
    assert all(row.group_cut == (row.text == "the same") for row in rows)


def test_sorts_skewed_key_with_single_shuffle(spark, out):
    doc_ids = [*range(1000), *(2**power for power in range(20, 60))]
    sharded_df = shard_documents(
        table(spark, [(doc_id, "x" * 9) for doc_id in doc_ids]), 2, key=F.col("doc_id")
    )
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    write_shards(sharded_df, out)
    files_by_shard = [
        sorted(Path(out, f"shard={shard}").glob("*.parquet")) for shard in (0, 1)
    ]
    written_ids = [
        [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        for files in files_by_shard
    ]
    assert written_ids == [doc_ids[:520], doc_ids[520:]]


def test_shard_boundaries_match_global_sort_with_zero_tolerance(spark):
    rows = [(i**3, "x" * (i * i % 97)) for i in range(500)]
    prefix_sums = list(accumulate((len(text) + 1 for _, text in rows), initial=0))
    boundaries = [
        min(
            range(len(prefix_sums)),
            key=lambda i: abs(prefix_sums[i] - prefix_sums[-1] * shard / 7),
        )
        for shard in range(8)
    ]
    expected = [
        (rows[i][0], shard, i - span[0])
        for shard, span in enumerate(pairwise(boundaries))
        for i in range(*span)
    ]
    sharded_df = shard_documents(
        table(spark, rows), 7, key=F.col("doc_id"), tolerance=0, group_slack=0
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "shard", "slot") == sort_rows(
        expected
    )


def test_result_is_independent_of_input_partitioning(spark):
    docs_df = table(spark, [generate_text(i, i % 50) for i in range(300)])
    assert collect_sorted_rows(shard_documents(docs_df, 3)) == collect_sorted_rows(
        shard_documents(docs_df.repartition(7), 3)
    )


def test_handles_edge_case_rows(spark):
    rows = shard_documents(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), 8
    ).collect()
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "mine", "mine")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        (row.doc_id, row.text, row.size, row.order, row.piece) for row in rows
    ) == sort_rows(expected)
    assert set(bytes_per_shard(rows)) <= set(range(8))


def test_handles_empty_input_and_single_shard(spark):
    assert shard_documents(table(spark, []), 8).count() == 0
    with setting(spark, "spark.sql.shuffle.partitions", 1):
        assert collect_sorted_rows(
            shard_documents(table(spark, ["a", "b"]), 1), "shard", "slot"
        ) == [(0, 0), (0, 1)]
