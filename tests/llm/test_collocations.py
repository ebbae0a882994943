import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from offermill.llm import jobs
from offermill.llm.collocations import CollocationConfig, mine_collocations
from offermill.llm.jobs_sql import PHRASE_COLLOCATIONS
from offermill.llm.pair_tiles import Tile, sum_cell_counts
from offermill.session import setting, create_local_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    query_duckdb_rows,
    with_conflicting_columns,
)


def table(spark, rows):
    return create_local_table(spark, rows, "lang string, text string")


def brute_force_collocations(rows, config):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            tokens = re.findall(rb"[^ \t]+", segment)
            for n in range(1, config.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(tokens[start:] for start in range(n)))
                )
    results = []
    for lang, freq in counts_by_lang.items():
        candidates = [
            ngram
            for ngram, count in freq.items()
            if len(ngram) > 1 and count >= config.min_count
        ]
        subphrases = (
            (ngram[i:j], ngram)
            for ngram in candidates
            for j in range(len(ngram) + 1)
            for i in range(j)
            if j - i < len(ngram)
        )
        subsumed = {
            subphrase
            for subphrase, ngram in subphrases
            if 100 * freq[ngram] >= config.absorbed_percent * freq[subphrase]
        }
        num_tokens = sum(count for ngram, count in freq.items() if len(ngram) == 1)
        scored = []
        for ngram in set(candidates) - subsumed:
            score, k = min(
                (2_000_000 * freq[ngram] // (freq[ngram[:k]] + freq[ngram[k:]]), k)
                for k in range(1, len(ngram))
            )
            scored.append(
                (
                    -score,
                    -freq[ngram],
                    b" ".join(ngram),
                    freq[ngram[:k]],
                    freq[ngram[k:]],
                )
            )
        for rank, (score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            results.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left_count,
                    right_count,
                    num_tokens,
                    -score,
                )
            )
    return sort_rows(results)


def test_job_matches_reference_sql(spark, sample):
    result_df = jobs.phrase_collocations(spark, sample)
    assert {
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert (
        collect_sorted_rows(result_df)
        == query_duckdb_rows(sample, "documents", PHRASE_COLLOCATIONS)
        != []
    )


def test_matches_brute_force_across_many_blocks_tiles_and_stripes(spark, as_if_huge):
    rng = random.Random(0)
    phrases = [generate_text(f"saying {i}", 2 + i % 6) for i in range(400)]

    def generate_document(seed):
        segments = [
            (
                rng.choice(phrases)
                if rng.random() < 0.7
                else generate_text(30 * seed + i, 4)
            )
            for i in range(30)
        ]
        return "".join(
            segment + rng.choice([" ", " ", "\t ", ". ", ",", "\r\n"])
            for segment in segments
        )

    rows = [
        (rng.choice(["en", "en", "de", None, "und"]), generate_document(seed))
        for seed in range(300)
    ]
    rows += [("en", "Very common. very COMMON pair")] * 150
    config = CollocationConfig(
        max_words=5, min_count=3, top=900, block_bytes=20_000, stripe_pairs=3000
    )
    with setting(spark, "spark.offermill.broadcastBytes", 6400):
        assert collect_sorted_rows(
            mine_collocations(table(spark, rows), config)
        ) == brute_force_collocations(rows, config)


def test_drops_phrase_subsumed_by_longer_phrase(spark):
    rows = (
        [("en", "New York City")] * 8
        + [("en", "new york")] * 2
        + [("en", "york city")] * 3
    )
    assert collect_sorted_rows(
        mine_collocations(
            table(spark, rows), CollocationConfig(max_words=3, min_count=2, top=None)
        )
    ) == [
        ("en", 1, "york city", 11, 13, 11, 34, 916666),
        ("en", 2, "new york city", 8, 10, 11, 34, 761904),
    ]


@pytest.mark.parametrize("area", [500, 10**15])
def test_dense_and_sparse_tiles_produce_same_counts(area):
    cells = np.random.default_rng(0).integers(0, 500, 2000)
    expected = sorted(Counter(cells.tolist()).items())
    assert list(zip(*sum_cell_counts(cells, None, area))) == expected
    assert list(zip(*sum_cell_counts(cells, np.full(2000, 3), area))) == [
        (cell, 3 * count) for cell, count in expected
    ]


def test_pairs_fall_within_tile_bounds():
    ids = np.array([1, 255, 256, 511, 512, 70_000, 2**31, 2**36 - 1])
    for phrase_id, word_id, tile_id in zip(
        ids, ids[::-1], Tile.numbers(ids, ids[::-1]).tolist()
    ):
        tile = Tile.numbered(tile_id)
        assert (
            0 <= phrase_id - tile.top < tile.height
            and 0 <= word_id - tile.left < tile.width
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (None if doc_id is None else "x:y", text) for doc_id, text in EDGE_CASE_ROWS
    ]
    rows += [("", f"{'long' * 30} É\x00 😀\xa0x"), ("mute", "?!"), ("mute", None)] * 3
    config = CollocationConfig(min_count=3)
    assert collect_sorted_rows(
        mine_collocations(with_conflicting_columns(table(spark, rows)), config)
    ) == brute_force_collocations(rows, config)


@pytest.mark.parametrize("rows", [[], [("en", "nothing here is frequent")]])
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    assert mine_collocations(table(spark, rows)).collect() == []
