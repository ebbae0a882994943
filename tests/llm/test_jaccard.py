import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from offermill.llm import jaccard_blocks, jobs
from offermill.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from offermill.operators.skew import BROADCAST_KEYS
from offermill.session import setting
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    mutate_text,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
    words,
)


def brute_force_components(rows, shingle_size=5, threshold=Fraction(3, 4)):
    """Return each row's ID, shingle count, component ID and link count by comparing all pairs sharing a shingle."""
    inverted_index = defaultdict(list)
    shingle_counts = []
    for i, (_, text) in enumerate(rows):
        tokens = (text or "").encode().lower().split()
        shingles = {
            tuple(tokens[pos : pos + shingle_size])
            for pos in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        shingle_counts.append(len(shingles))
        for shingle in shingles:
            inverted_index[shingle].append(i)
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if overlap >= threshold * (shingle_counts[a] + shingle_counts[b] - overlap):
            link_counts.update((a, b))
            merged = components[a] | components[b]
            for member in merged if components[a] is not components[b] else ():
                components[member] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return sort_rows(
        (row[0], shingle_counts[i], component_ids[i], link_counts[i])
        for i, row in enumerate(rows)
    )


def generate_overlapping_texts():
    """Generate duplicates of varying similarity, a sliding-window chain, shared passages and small-vocabulary texts."""
    rng = random.Random(0)
    original = generate_text("original", 120)
    chain_tokens = words("chain", 400)
    passages = [generate_text(seed, rng.randint(5, 40)) for seed in range(6)]
    texts = [original] * 20 + [
        mutate_text(original, seed, rng.choice([1, 1, 1, 2, 3, 5]))
        for seed in range(150)
    ]
    texts += [
        " ".join(chain_tokens[start : start + rng.randint(70, 90)])
        for start in range(0, 300, 6)
    ]
    texts += [
        " ".join(rng.sample(passages, rng.randint(1, 3)) + words(-i, rng.randrange(9)))
        for i in range(150)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 30))) for _ in range(100)]
    return list(zip(rng.sample(range(10**6), len(texts)), texts))


def test_job_matches_brute_force(spark, sample, sample_texts):
    assert collect_sorted_rows(
        jobs.near_duplicates(spark, sample)
    ) == brute_force_components(sample_texts)


def test_matches_brute_force_with_small_blocks_and_hot_keys(spark, as_if_huge):
    rows = generate_overlapping_texts()
    assert collect_sorted_rows(
        jaccard_join(table(spark, rows), JaccardConfig(block_load=1500))
    ) == brute_force_components(rows)


@pytest.mark.parametrize(
    ("width", "threshold"), [(2, Fraction(3, 10)), (5, Fraction(1))]
)
def test_supports_custom_shingle_size_and_threshold(spark, width, threshold):
    rows = generate_overlapping_texts()
    config = JaccardConfig(width, float(threshold), block_load=6000)
    assert collect_sorted_rows(
        jaccard_join(table(spark, rows), config)
    ) == brute_force_components(rows, width, threshold)


def test_links_highly_similar_documents_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(jaccard_blocks, "link_tile", fail_if_called)
    docs_df = table(spark, [f"{generate_text(0, 100)} visitor{i}" for i in range(3000)])
    assert set(
        collect_sorted_rows(jaccard_join(docs_df), "component_id", "n_links")
    ) == {(0, 2999)}


def generate_near_duplicates(num_docs):
    """Generate copies with 2 of 100 words replaced. Each matches some others; none is guaranteed to match all."""
    return [
        mutate_text(generate_text("original", 100), seed, 2) for seed in range(num_docs)
    ]


def test_skipping_connected_blocks_preserves_components(spark, any_size):
    outliers = [
        mutate_text(generate_text("original", 100), -i, 3 + i % 3) for i in range(100)
    ]
    rows = [
        *generate_overlapping_texts(),
        *enumerate(generate_near_duplicates(300) + outliers, 10**6),
    ]
    expected = sort_rows((*row[:3], row[3] > 0) for row in brute_force_components(rows))
    assert (
        collect_sorted_rows(
            jaccard_components(table(spark, rows), JaccardConfig(block_load=5000))
        )
        == expected
    )


def test_tile_count_scales_linearly_with_near_duplicates(spark, monkeypatch):
    tile_count = spark.sparkContext.accumulator(0)
    link_tile = jaccard_blocks.link_tile

    def link_tile_spy(tile, threshold):
        tile_count.add(1)
        return link_tile(tile, threshold)

    def count_compared_tiles(num_docs):
        initial_count = tile_count.value
        result_df = jaccard_components(
            table(spark, generate_near_duplicates(num_docs)),
            JaccardConfig(block_load=30_000),
        )
        assert set(collect_sorted_rows(result_df, "component_id", "linked")) == {
            (0, True)
        }
        return tile_count.value - initial_count

    monkeypatch.setattr(jaccard_blocks, "link_tile", link_tile_spy)
    assert 0 < count_compared_tiles(8000) <= 5 * count_compared_tiles(2000)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, mutate_text(LONG_TEXT, 0, 50)),
        (8, generate_text("unnamed", 40)),
        (9, "émile ÉMILE 😀 中文 x\x00y"),
    ]
    rows += [
        (1, "a b c d e f g"),
        (2, "A b\tc d e f g h"),
        (3, "a b c d e f g h i j"),
        (4, "x y"),
        (5, "X\ny "),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    actual = collect_sorted_rows(jaccard_join(docs_df))
    assert actual == brute_force_components(rows) and {
        (2, 4, 1, 1),
        (3, 6, 3, 0),
        (5, 1, 4, 1),
        (1002, 0, 1002, 0),
    } <= set(actual)
    expected_ids = [
        1000,
        1001,
        1002,
        None,
        1003,
        1003,
        -(2**63),
        2**63 - 1,
        7,
        8,
        9,
        1,
        3,
        4,
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(docs_df), "doc_id", "row"
    ) == sort_rows((doc_id, "mine") for doc_id in expected_ids)


@pytest.mark.parametrize(
    "most_keys", [10_000, 8, 0], ids=["hashes", "overfilled_filter", "no_filter"]
)
def test_keeps_first_document_per_component_for_any_broadcast_key_limit(
    spark, most_keys
):
    rows = [
        *generate_overlapping_texts(),
        *((-i, generate_text(f"alone {i}", 20)) for i in range(1, 200)),
    ]
    with setting(spark, BROADCAST_KEYS[0], most_keys):
        actual = collect_sorted_rows(
            drop_near_duplicates(table(spark, rows + rows[::50])), "doc_id"
        )
    assert actual == sort_rows(
        {(component_id,) for _, _, component_id, _ in brute_force_components(rows)}
    )


def test_handles_empty_input(spark):
    assert (
        jaccard_join(table(spark, [])).collect()
        == jaccard_components(table(spark, [])).collect()
        == []
    )
    assert drop_near_duplicates(table(spark, [])).collect() == []
