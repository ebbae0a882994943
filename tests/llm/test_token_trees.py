import os
import random
from pathlib import Path

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offermill.llm import jobs
from offermill.llm.token_trees import apply_edits, index_tokens
from offermill.llm.tokens import encode
from offermill.session import create_local_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

EDITS = "array<struct<start: int, end: int, replacement: string>>"
TEXT_FRAGMENTS = [
    "the",
    "ing",
    "  ",
    "\n\n",
    "'s",
    "ll",
    "12",
    *"  \n\t'.,é😀中。\x1c\xa0",
]


def reference_token_counts(texts):
    """Return reference token counts from the ``tokenizers`` library, using the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_job_matches_reference_counts_on_sample(spark, sample, sample_texts):
    ids, texts = zip(*sample_texts)
    assert collect_sorted_rows(
        jobs.token_counts(spark, sample), "doc_id", "n_tokens"
    ) == sort_rows(zip(ids, reference_token_counts(texts)))


def test_counts_match_reference_after_repeated_random_edits(spark, vocabulary):
    rng = random.Random(0)
    rows = []
    expected_texts = []
    for doc_id in range(600):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60)))
        row = [doc_id, text]
        for _ in range(3):
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randrange(4)))
            replacements = (
                "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 40])))
                for _ in offsets
            )
            row.append(list(zip(offsets[::2], offsets[1::2], replacements)))
            for start, end, replacement in reversed(row[-1]):
                text = text[:start] + replacement + text[end:]
        rows.append(tuple(row))
        expected_texts.append(text)
    docs_df = create_local_table(
        spark, rows, f"doc_id bigint, text string, a {EDITS}, b {EDITS}, c {EDITS}"
    )
    docs_df = index_tokens(docs_df.coalesce(1), vocabulary, segment_chars=3)
    for edit_col in "abc":
        docs_df = apply_edits(docs_df, F.col(edit_col), vocabulary, segment_chars=3)
    actual = docs_df.sort("doc_id").collect()
    assert [(row.text, row.n_tokens) for row in actual] == list(
        zip(expected_texts, reference_token_counts(expected_texts))
    )
    for sums in (tree for row in actual for tree in row.token_tree):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_editing_stored_text_reencodes_incrementally(spark, vocabulary, out):
    index_tokens(table(spark, [LONG_TEXT]), vocabulary).write.parquet(out)
    edit = F.expr(
        "array(named_struct('start', 5000, 'end', 5003, 'replacement', ' new '))"
    )
    row = apply_edits(spark.read.parquet(out), edit, vocabulary).first()
    assert [row.n_tokens] == reference_token_counts(
        [f"{LONG_TEXT[:5000]} new {LONG_TEXT[5003:]}"]
    )
    assert row.n_encoded_chars < 400


def test_handles_edge_case_edits(spark, vocabulary):
    cases = [
        (None, None, None),
        (None, [(0, None, "new")], "new"),
        ("abc def", [None, (None, 3, "x")], "abc def"),
        ("abc def", [(-5, 1, None), (99, 120, "!")], "bc def!"),
        ("abc def", [(2, 6, "Y"), (0, 4, "X")], "XYf"),
        ("abc", [(1, 1, "2"), (1, 0, "1")], "a21bc"),
        ("abc", [(0, 3, "")], ""),
    ]
    docs_df = create_local_table(
        spark, cases, f"text string, edits {EDITS}, expected string"
    )
    indexed_df = index_tokens(docs_df, vocabulary)
    null_tree_df = indexed_df.withColumn(
        "token_tree", F.lit(None).cast(indexed_df.schema["token_tree"].dataType)
    )
    for row in apply_edits(
        indexed_df.union(null_tree_df), F.col("edits"), vocabulary
    ).collect():
        assert (row.text, [row.n_tokens]) == (
            row.expected,
            reference_token_counts([row.expected]),
        )


def test_handles_edge_case_rows(spark, vocabulary):
    null_edits = F.lit(None).cast(EDITS)
    result_df = apply_edits(
        index_tokens(
            with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), vocabulary
        ),
        null_edits,
        vocabulary,
    )
    expected = [
        (*row, count, 0, "mine")
        for row, count in zip(
            EDGE_CASE_ROWS, reference_token_counts(text for _, text in EDGE_CASE_ROWS)
        )
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_tokens", "n_encoded_chars", "edited"
    ) == sort_rows(expected)
    assert (
        apply_edits(
            index_tokens(table(spark, []), vocabulary), null_edits, vocabulary
        ).collect()
        == []
    )


def test_long_whitespace_run_does_not_overflow_tokenizer(vocabulary):
    text = "a" + " " * 1_100_000 + "b" + "\n" * 2000
    assert [len(encode(vocabulary, text))] == reference_token_counts([text])
