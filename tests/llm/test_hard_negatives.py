import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from offermill.llm import jobs
from offermill.llm.coordinate_lists import NormalizedVectors, LengthBucket
from offermill.llm.hard_negatives import MiningConfig, mine_hard_negatives
from offermill.llm.jobs_sql import HARD_NEGATIVES
from offermill.session import create_local_table
from tests.llm.support import sort_rows, collect_sorted_rows, query_duckdb_rows

EVERY_FIFTH_FILTER = "vec_id % 5 = 0"


def table(spark, rows):
    return create_local_table(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )


def brute_force_triples(rows, config=MiningConfig()):
    quantized = {
        vec_id: [math.floor(config.scale * x) for x in vector]
        for vec_id, vector, _ in rows
    }
    triples = []
    for anchor_id, _, anchor_label in (row for row in rows if row[0] % 5 == 0):
        ranking = sorted(
            (
                -sum(a * b for a, b in zip(quantized[anchor_id], quantized[vec_id])),
                vec_id,
                label == anchor_label,
            )
            for vec_id, _, label in rows
            if vec_id != anchor_id
        )
        for positive_score, positive_id in [
            (-score, vec_id) for score, vec_id, same_label in ranking if same_label
        ][: config.positives]:
            low, high = (percent * positive_score for percent in config.band)
            negatives = [
                (vec_id, -score)
                for score, vec_id, same_label in ranking
                if not same_label and low <= -100 * score <= high
            ]
            for rank, (negative_id, score) in enumerate(
                negatives[: config.negatives], 1
            ):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return sort_rows(triples)


def test_job_matches_reference_sql(spark, sample):
    assert (
        collect_sorted_rows(jobs.hard_negatives(spark, sample))
        == query_duckdb_rows(sample, "embeddings", HARD_NEGATIVES)
        != []
    )


@pytest.mark.parametrize(
    "rules", [MiningConfig(), MiningConfig(4, 2, 4, (0, 100), 2, shard_values=600)]
)
def test_matches_brute_force_with_varying_norms_ties_and_skew(spark, rules):
    rng = random.Random(0)
    scales = [rng.lognormvariate(0, 1) for _ in range(900)]
    vectors = [[rng.gauss(0, scale) for _ in range(3)] for scale in scales]
    vectors += [[1.5, 2.0, -1.0]] * 450 + [[0.0] * 3] * 20
    rng.shuffle(vectors)
    rows = [
        (i - 100, vector, rng.choice([0, 0, 1, 2, i]))
        for i, vector in enumerate(vectors)
    ]
    assert collect_sorted_rows(
        mine_hard_negatives(table(spark, rows), F.expr(EVERY_FIFTH_FILTER), rules)
    ) == brute_force_triples(rows, rules)


def test_scores_are_exact_beyond_double_precision(spark):
    rng = random.Random(1)
    config = MiningConfig(scale=1, band=(50, 100))
    rows = [
        (vec_id, [2.0**30 + rng.randrange(9), float(rng.randrange(9))], vec_id % 3)
        for vec_id in range(60)
    ]
    assert collect_sorted_rows(
        mine_hard_negatives(table(spark, rows), F.expr(EVERY_FIFTH_FILTER), config)
    ) == brute_force_triples(rows, config)


def test_coordinate_ranges_prune_most_rows_without_losing_matches():
    rng = np.random.default_rng(0)
    vectors, anchors = (
        np.floor(256 * NormalizedVectors(rng.normal(0, 99, (n, 6))).units).astype(int)
        for n in (2000, 100)
    )
    bucket = LengthBucket(vectors)
    normalized_anchors = NormalizedVectors(anchors)
    scores = anchors @ vectors.T
    min_scores = np.sort(scores)[:, -5]
    focus_coords = normalized_anchors.focus(4)
    min_cosines = bucket.least_cosines(min_scores, normalized_anchors.lengths)
    candidate_mask = bucket.candidates(
        focus_coords,
        np.take_along_axis(normalized_anchors.units, focus_coords, 1),
        min_cosines,
    )
    assert (
        candidate_mask[scores >= min_scores[:, None]].all()
        and candidate_mask.mean() < 0.1
    )
    assert (
        LengthBucket(vectors // 2).least_cosines(min_scores, normalized_anchors.lengths)
        > 1
    ).all()


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [1.0], 1),
        (2, [0.75, 0.0, 9.0], 2),
        (3, [0.5, 1.0], 3),
        (5, [], 1),
        (10, [1.0], 7),
    ]
    invalid_vectors = [
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-math.inf],
        [1e30],
        None,
    ]
    rows = [
        *valid_rows,
        *valid_rows[:3],
        (2, [0.9], 9),
        (None, [0.9], 2),
        (15, [0.9], None),
    ]
    rows += [(20 + 5 * i, vector, i % 2) for i, vector in enumerate(invalid_vectors)]
    conflicting_columns = dict.fromkeys(
        ("vector", "is_anchor", "score", "rank", "group", "shard"), F.lit("mine")
    )
    result_df = mine_hard_negatives(
        table(spark, rows).withColumns(conflicting_columns), F.expr(EVERY_FIFTH_FILTER)
    )
    assert collect_sorted_rows(result_df) == brute_force_triples(valid_rows) and (
        0,
        1,
        2,
        3,
        65536,
        32768,
    ) in brute_force_triples(valid_rows)


def test_returns_empty_result_without_rows_or_anchors(spark):
    assert mine_hard_negatives(table(spark, []), F.lit(True)).collect() == []
    assert (
        mine_hard_negatives(
            table(spark, [(1, [1.0], 1)]), F.lit(None).cast("boolean")
        ).collect()
        == []
    )


def test_rejects_band_above_positive_score():
    with pytest.raises(ValueError):
        replace(MiningConfig(), band=(50, 120))
