import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offermill.llm import decontamination, jobs
from offermill.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from offermill.llm.phrase_index import MAX_SLOP, find_phrases, terms, write_index
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    uses_python_udf,
    table,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(docs, items, ngram_size=13):
    items_by_ngram, results = defaultdict(set), []
    for item_id, tokens in ((item_id, split(text)) for item_id, text in items):
        for pos in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            items_by_ngram[tokens[pos : pos + ngram_size]].add(item_id)
    for doc_id, tokens in ((doc_id, split(text)) for doc_id, text in docs):
        candidate_spans = [
            (pos, pos + n)
            for n in set(map(len, items_by_ngram))
            for pos in range(len(tokens) - n + 1)
        ]
        matched_spans = [
            (start, end)
            for start, end in candidate_spans
            if tokens[start:end] in items_by_ngram
        ]
        num_matched_tokens = len(
            {pos for span in matched_spans for pos in range(*span)}
        )
        matched_ids = sorted(
            {
                item_id
                for start, end in matched_spans
                for item_id in items_by_ngram[tokens[start:end]]
            }
            - {None}
        )
        results.append(
            (
                doc_id,
                len(tokens),
                num_matched_tokens,
                matched_ids,
                num_matched_tokens > 0 and 20 * num_matched_tokens >= len(tokens),
            )
        )
    return sort_rows(results)


def create_benchmark_df(spark, items):
    return table(spark, items).withColumnRenamed("doc_id", "item_id")


def create_phrase_df(spark, texts):
    return table(spark, texts).select(
        F.col("doc_id").alias("phrase_id"), terms(F.col("text")).alias("terms")
    )


def occurrences(tokens, phrase, frequencies, slop):
    """Yield (start, end, exact) for each phrase match, searching around every position of the rarest term."""
    anchor = min(range(len(phrase)), key=lambda offset: frequencies[phrase[offset]])
    for start in (
        pos - anchor for pos, token in enumerate(tokens) if token == phrase[anchor]
    ):
        term_positions = [
            [
                pos
                for pos, token in enumerate(tokens)
                if token == term and abs(pos - start - offset) <= slop
            ]
            for offset, term in enumerate(phrase)
        ]
        if all(
            start + offset in positions
            for offset, positions in enumerate(term_positions)
        ):
            yield start, start + len(phrase), True
        elif all(term_positions):
            yield min(map(min, term_positions)), max(
                map(max, term_positions)
            ) + 1, False


def test_job_matches_brute_force(spark, sample, sample_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            *row[:3],
            len(row[3]),
            hashlib.sha256(",".join(sorted(map(str, row[3]))).encode()).hexdigest(),
            row[4],
        )
        for row in brute_force_contamination(sample_texts, items)
    ]
    result_df = jobs.benchmark_overlap(spark, sample).drop("n_near_items")
    assert (
        collect_sorted_rows(result_df) == sort_rows(expected)
        and any(row[-1] for row in expected)
        and not uses_python_udf(result_df)
    )


def test_small_vocabulary_matches_brute_force_without_broadcast(spark, as_if_huge):
    rng = random.Random(0)
    docs = [
        (doc_id, " ".join(rng.choices("abcÉé", k=rng.randrange(200))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, "_".join(rng.choices("ABcÉé", k=rng.randint(3, 9))))
        for item_id in range(15)
    ]
    result_df = find_contamination(
        table(spark, docs),
        create_benchmark_df(spark, items),
        ContaminationConfig(window=5),
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == brute_force_contamination(
        docs, items, 5
    )


def test_persisted_index_supports_exact_and_proximity_search(spark, out):
    texts = [
        "x quick brown fox jumps",
        "quick brown old fox jumps",
        "quick brown a b c fox jumps",
        "fox brown jumps",
    ]
    write_index(table(spark, texts), out, clustered=True)
    phrases_df = create_phrase_df(spark, ["Quick, brown fox: jumps!", ""])
    result_df = find_phrases(spark.read.parquet(out), phrases_df, slop=2)
    assert collect_sorted_rows(result_df, "doc_id", "start", "end", "exact") == [
        (0, 1, 5, True),
        (1, 0, 5, False),
    ]
    with pytest.raises(ValueError):
        find_phrases(spark.read.parquet(out), phrases_df, slop=MAX_SLOP + 1)


@pytest.mark.parametrize("slop", [0, 2, MAX_SLOP])
def test_proximity_search_matches_brute_force(spark, out, slop):
    rng = random.Random(slop)
    tokenized_docs = [
        rng.choices("abcde", [20, 9, 5, 2, 1], k=rng.randrange(260)) for _ in range(12)
    ] + [["a"] * 200]
    phrases = [rng.choices("abcde", k=rng.randint(1, 4)) for _ in range(10)] + [
        ["a"] * 5,
        max(tokenized_docs, key=len)[50:130],
    ]
    frequencies = Counter(token for tokens in tokenized_docs for token in tokens)
    expected = sort_rows(
        (doc_id, phrase_id, *occurrence)
        for doc_id, tokens in enumerate(tokenized_docs)
        for phrase_id, phrase in enumerate(phrases)
        for occurrence in occurrences(tokens, phrase, frequencies, slop)
    )
    docs_df = table(spark, map(" ".join, tokenized_docs))
    index_df = write_index(docs_df, out)
    for optional_docs_df in (None, docs_df):
        result_df = find_phrases(
            index_df,
            create_phrase_df(spark, map(" ".join, phrases)),
            slop=slop,
            docs=optional_docs_df,
        )
        assert (
            collect_sorted_rows(
                result_df, "doc_id", "phrase_id", "start", "end", "exact"
            )
            == expected
        )


def test_scans_postings_at_most_twice(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def write_instrumented_index(docs, path):
        index_df = write_index(docs, path)
        return index_df.mapInArrow(count_rows, index_df.schema)

    monkeypatch.setattr(decontamination, "write_index", write_instrumented_index)
    docs = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(50)]
    items = [(item_id, generate_text(item_id, 60)) for item_id in range(30, 70)]
    result_df = find_contamination(
        table(spark, docs), create_benchmark_df(spark, items)
    )
    assert (
        collect_sorted_rows(result_df, *COLUMNS)
        == brute_force_contamination(docs, items)
        and 0 < rows_read.value <= 2 * 50 * 100
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rows = [*EDGE_CASE_ROWS, (1, "needle " + "hay " * 19), (2, "needle " + "hay " * 20)]
    items = [
        (1, None),
        (2, " ... "),
        (3, "Needle"),
        (3, "needle"),
        (10, "needle"),
        (None, generate_text("twice", 30)),
    ]
    items += [(4, "echo " * 14), (5, LONG_TEXT[-200:])]
    docs_df = with_conflicting_columns(table(spark, rows))
    benchmark_df = with_conflicting_columns(create_benchmark_df(spark, items))
    expected = brute_force_contamination(rows, items)
    assert (
        collect_sorted_rows(find_contamination(docs_df, benchmark_df), *COLUMNS)
        == expected
    )
    assert (1, 20, 1, [3, 10], True) in expected and (
        2,
        21,
        1,
        [3, 10],
        False,
    ) in expected
    expected_clean = sort_rows((row[0], "mine") for row in expected if not row[-1])
    assert (
        collect_sorted_rows(drop_contaminated(docs_df, benchmark_df), "doc_id", "term")
        == expected_clean
    )


def test_handles_empty_benchmark(spark):
    assert collect_sorted_rows(
        find_contamination(table(spark, ["a b"]), create_benchmark_df(spark, [])),
        *COLUMNS,
    ) == [(0, 2, 0, [], False)]
