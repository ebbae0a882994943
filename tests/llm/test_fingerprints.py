from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from offermill.llm.fingerprints import (
    CHARACTERS,
    fingerprint_documents,
    likeness,
    order_minhash,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    mutate_text,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    uses_python_udf,
    table,
    with_conflicting_columns,
)

UINT32_MASK = 2**32 - 1


def murmur3_hash(*values):
    """Compute Spark's Murmur3 ``hash`` of strings, 32-bit integers and 64-bit integers (passed as 1-tuples)."""

    def mix(state, word):
        word = word * 0xCC9E2D51 & UINT32_MASK
        state ^= (word << 15 | word >> 17) * 0x1B873593 & UINT32_MASK
        return ((state << 13 | state >> 19) * 5 + 0xE6546B64) & UINT32_MASK

    state = 42
    for value in values:
        if isinstance(value, str):
            data = value.encode()
        else:
            number, num_bytes = (
                (value[0], 8) if isinstance(value, tuple) else (value, 4)
            )
            data = number.to_bytes(num_bytes, "little", signed=True)
        aligned_length = len(data) - len(data) % 4
        blocks = [
            data[offset : offset + 4] for offset in range(0, aligned_length, 4)
        ] + [bytes([byte]) for byte in data[aligned_length:]]
        for block in blocks:
            state = mix(state, int.from_bytes(block, "little", signed=True))
        state ^= len(data)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * factor & UINT32_MASK
    return state - (state >> 31 << 32)


def brute_force_fingerprint(text, k=2, tuple_size=2, signature_size=64):
    """Compute the Order MinHash signature by re-sorting all occurrence-indexed k-mers for each permutation."""
    tokens = text.split()
    kmer_counts = Counter()
    indexed_kmers = []
    for pos in range(max(len(tokens) - k, 0) + 1):
        kmer = murmur3_hash(*tokens[pos : pos + k])
        indexed_kmers.append((pos, murmur3_hash((kmer,), kmer_counts[kmer])))
        kmer_counts[kmer] += 1
    signature = []
    for i in range(signature_size):
        hash_offset = i * 2**32 // signature_size - 2**31
        min_kmers = (
            sorted(indexed_kmers, key=lambda pair: (pair[1] - hash_offset) % 2**32)
            * tuple_size
        )[:tuple_size]
        signature.append(
            murmur3_hash(i, *((value & UINT32_MASK,) for _, value in sorted(min_kmers)))
        )
    return signature


def near(spark, text, other_texts, **options):
    signatures = [
        order_minhash(column, entries=512, **options)
        for column in (F.lit(text), F.col("text"))
    ]
    return [
        row[0]
        for row in table(spark, other_texts).select(likeness(*signatures)).collect()
    ]


def test_signatures_match_brute_force(spark):
    texts = [
        "",
        "one",
        "two wörds",
        "a b a b a b a",
        "echo " * 99,
        generate_text(1, 7),
        generate_text(2, 400),
    ]
    result_df = fingerprint_documents(table(spark, texts).repartition(2))
    assert collect_sorted_rows(result_df, "text", "signature") == sort_rows(
        (text, brute_force_fingerprint(text)) for text in texts
    )
    assert not uses_python_udf(result_df)


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(1, 600)
    scores = near(
        spark,
        text,
        [mutate_text(text, 0, num_edits) for num_edits in (0, 6, 60, 200)]
        + [generate_text(2, 600)],
    )
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[-1] < 0.02
    )


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    first = generate_text(1, 500)
    second = generate_text(2, 500)
    text = f"{first} {second}"
    swapped = f"{second} {first}"
    assert near(spark, text, [swapped, f"{text} {text}"]) == pytest.approx(
        [0.5, 0.25], abs=0.1
    )
    assert near(spark, text, [swapped], tuple_size=1)[0] > 0.97


def test_supports_character_level_tokenization(spark):
    text = "".join(chr(0x4E00 + i * 7 % 500) for i in range(500))
    assert (
        near(spark, text, [f"{text[:250]}中{text[250:]}"], k=3, split=CHARACTERS)[0]
        > 0.9
    )


@pytest.mark.parametrize("first", ["a", "ก", "中", "\U00020000"])
def test_single_edit_keeps_similarity_high_for_text_without_spaces(spark, first):
    text, unrelated_text = (
        "".join(
            chr(ord(first) + offset)
            for offset in Random(seed).choices(range(26), k=3000)
        )
        for seed in (1, 2)
    )
    edited_score, unrelated_score = near(
        spark, text, [f"{text[:1500]}x{text[1501:]}", unrelated_text]
    )
    assert edited_score > 0.95 and unrelated_score < 0.5


def test_mixed_script_tokenization_keeps_latin_words_intact(spark):
    result_df = fingerprint_documents(
        table(spark, ["Spark是很快的engine for Việt Nam"])
    )
    assert result_df.first().signature == brute_force_fingerprint(
        "Spark 是 很 快 的 engine for Việt Nam"
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_ROWS)).withColumn(
        "signature", F.lit(1)
    )
    rows = fingerprint_documents(docs_df).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        (len(row.fingerprint), row.order) for row in rows
    } == {(512, "mine")}
    distinct_texts = {(row.text or "").strip() for row in rows}
    assert len({((row.text or "").strip(), row.fingerprint) for row in rows}) == len(
        distinct_texts
    )
    assert len({row.fingerprint for row in rows}) == len(distinct_texts)
    assert fingerprint_documents(table(spark, [])).count() == 0
