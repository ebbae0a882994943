"""Tests for crawl parsing, recrawl scheduling, coverage estimation and failure-rate change point detection."""

import json
import math
import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from offermill.crawl import ads
from offermill.operators import change_points
from offermill.operators.allocation import allocate_visits
from offermill.plans.coverage import chapman_estimate
from offermill.session import setting, create_local_table
from tests.support.brute_force import best_cuts, segment_cost
from tests.support.expected import JOBS
from tests.support.markup import card, result_page
from tests.support.page_rules import HOST, LIST_URL
from tests.support.tables import at, collect_rows, collect_sorted_tuples

HOUSES = f"{HOST}/ban-nha-rieng"
PLOTS = f"{HOST}/ban-dat-dat-nen"


def list_page(total, ad_ids):
    return json.dumps(
        {
            "total": total,
            "ads": [{"list_id": ad_id, "list_time": 1} for ad_id in ad_ids],
        }
    )


def test_visit_allocation_is_no_worse_than_grid_search(spark, any_size):
    sources = [(40, 2), (9, 5), (1, 30), (0, 3)]
    sources_df = create_local_table(spark, sources, "rate int, cost int")
    allocation = dict(
        collect_sorted_tuples(
            sources_df,
            "rate",
            allocate_visits(sources_df, F.col("rate"), F.col("cost"), 40),
        )
    )

    def compute_total_delay(visits):
        return sum(rate / num_visits for (rate, _), num_visits in zip(sources, visits))

    budget_splits = (
        (*shares, 40 - sum(shares))
        for shares in product(range(41), repeat=3)
        if sum(shares) <= 40
    )
    min_delay = min(
        compute_total_delay(
            1 + share / cost for share, (_, cost) in zip(split, sources)
        )
        for split in budget_splits
    )
    assert (
        min_delay * 0.999
        < compute_total_delay(allocation[rate] for rate, _ in sources)
        <= min_delay
    )
    assert (
        sum(allocation[rate] * cost for rate, cost in sources) == pytest.approx(80)
        and allocation[1] == allocation[0] == 1
    )


def test_recrawl_schedule_uses_week_ending_on_local_fetch_date_and_given_budget(
    spark, tables, out
):
    tables.add(
        "start_url_lines", *({"line": seed} for seed in (HOUSES, HOUSES, PLOTS, "dead"))
    )
    dates = [
        "25/06/2023",
        "26/06/2023",
        "02/07/2023",
        "02/07/2023",
        "03/07/2023",
        "Hôm nay",
    ]
    pages = {
        HOUSES: result_page(*(card("/a", day) for day in dates), card(None, dates[1])),
        PLOTS: result_page(),
    }
    captures = (
        {"url": f"{seed}/p0", "body": body, "fetched_at": at(hours=17)}
        for seed, body in pages.items()
    )
    tables.add("result_captures", *captures)
    schedule_df = JOBS["recrawl_schedule"](spark, tables.folder, out, weekly_fetches=16)
    assert collect_sorted_tuples(schedule_df) == [
        (PLOTS, 2, 0, 1.0, 168.0),
        (HOUSES, 2, 2, 7.0, 24.0),
    ]
    with pytest.raises(ValueError, match="budget"):
        JOBS["recrawl_schedule"](spark, tables.folder, out, weekly_fetches=3)


def test_confidence_interval_contains_true_missed_ad_count(spark, tables):
    rng = random.Random(0)
    crawled_ids = rng.sample(range(2000), 1600)
    queued_ids = rng.sample(range(2000), 700)
    tables.add("api_queries", {"region_v2": 1, "cg": 1})
    pages = {
        LIST_URL.format(1, 1, offset, offset // 20 + 1): crawled_ids[
            max(offset - 3, 0) : offset + 20
        ]
        for offset in range(0, 1600, 20)
    }
    tables.add(
        "api_list_captures",
        *(
            {"url": url, "body": list_page(1600, ad_ids)}
            for url, ad_ids in pages.items()
        ),
    )
    tasks = (
        json.dumps({"list_id": ad_id, "list_time": 1})
        for ad_id in queued_ids + queued_ids[:99]
    )
    tables.add(
        "queue_messages", *({"queue_name": "ads", "body": body} for body in tasks)
    )
    [row] = collect_rows(JOBS["missed_ads_estimate"](spark, tables.folder))
    assert (row["walked"], row["queued"]) == (1600, 700) and 280 < row[
        "missed_low"
    ] < 400 < row["missed_high"] < 520


def test_confidence_interval_has_about_95_percent_coverage(spark):
    samples = np.random.default_rng(0).hypergeometric(800, 200, 300, 2000)
    overlaps_df = create_local_table(
        spark, [(overlap,) for overlap in samples.tolist()], "b int"
    )
    missed, std_error = chapman_estimate(F.lit(800), F.lit(300), F.col("b"))
    assert (
        0.92
        < overlaps_df.select(
            F.avg((F.abs(missed - 200) <= 1.96 * std_error).cast("int"))
        ).first()[0]
        < 0.98
    )


def detect_change_points(spark, sequences):
    rows = [
        (str(group), 3 * index, bool(hit))
        for group, hits in enumerate(sequences)
        for index, hit in enumerate(hits)
    ]
    events_df = create_local_table(spark, rows, "name string, at bigint, hit boolean")
    boundaries = [[0] for _ in sequences]
    for group, last in collect_sorted_tuples(
        change_points.segment_by_rate(events_df, "name", "at", F.col("hit")),
        "group",
        "last",
    ):
        boundaries[int(group)].append(last // 3 + 1)
    return boundaries


def test_short_log_segmentation_matches_exhaustive_search(spark):
    def search_exhaustively(hits):
        n, penalty = len(hits), 2 * math.log(len(hits))
        costs = {
            (a, b): segment_cost(b - a, sum(hits[a:b])) + penalty
            for a, b in combinations(range(n + 1), 2)
        }
        segmentations = [
            [0, *cuts, n]
            for count in range(n)
            for cuts in combinations(range(1, n), count)
        ]
        total_costs = [sum(map(costs.get, pairwise(cuts))) for cuts in segmentations]
        tie_threshold = min(total_costs) + 1e-7
        return min(
            (
                cuts
                for cuts, cost in zip(segmentations, total_costs)
                if cost <= tie_threshold
            ),
            key=lambda cuts: cuts[::-1],
        )

    sequences = [hits for n in range(1, 10) for hits in product((0, 1), repeat=n)]
    assert detect_change_points(spark, sequences) == list(
        map(search_exhaustively, sequences)
    )


def test_long_log_segmentation_matches_unpruned_search(spark, as_if_huge):
    rng = np.random.default_rng(0)
    rate_sequences = [
        np.repeat(rng.choice([0, 0.05, 0.1, 0.2, 0.5, 1], 6), rng.integers(5, 900, 6))
        for _ in range(8)
    ]
    sequences = [
        *(rng.random(len(rates)) < rates for rates in rate_sequences),
        rng.random(6000) < np.linspace(0, 1, 6000),
    ]
    sequences.append(([0, 1] * 300 + [1] * 20) * 3)
    assert detect_change_points(spark, sequences) == list(map(best_cuts, sequences))


def test_segmentation_is_unaffected_by_partition_coalescing(spark, any_size):
    rng = np.random.default_rng(0)
    sequences = [
        rng.random(300) < np.repeat(rng.choice([0.05, 0.5, 0.9], 3), 100)
        for _ in range(40)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"):
        assert detect_change_points(spark, sequences) == list(map(best_cuts, sequences))


def test_pruning_limits_candidates_for_long_constant_rate_log(monkeypatch):
    cumulative_hits = np.cumsum(np.random.default_rng(0).random(50_000) < 0.3)
    candidate_counts = []
    prune = change_points._may_be_best
    monkeypatch.setattr(
        change_points,
        "_may_be_best",
        lambda state: candidate_counts.append(state.shape[1]) or prune(state),
    )
    candidates = (
        (index, hit_count, index, index + 1)
        for index, hit_count in enumerate(cumulative_hits.tolist(), start=1)
    )
    last_cut = change_points._search_change_points(
        change_points._Cut(0, 0, None, 1, []),
        candidates,
        2 * math.log(len(cumulative_hits)),
    )
    assert (
        change_points._backtrack_segments(last_cut)
        == [(1, len(cumulative_hits), len(cumulative_hits), cumulative_hits[-1])]
        and max(candidate_counts) < 400
    )
