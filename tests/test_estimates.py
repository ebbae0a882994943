"""Tests that compare sketches with exact results and evaluate models on held-out rows."""

import math
from collections import Counter
from datetime import timedelta
from pathlib import Path
from statistics import median

import numpy as np
import pytest

from offermill.models.categories import ad_category_classify
from offermill.models.prices import price_estimate
from offermill.models.segments import assign_segments, market_segments
from offermill.plans.sketches import (
    approx_price_quantiles,
    approx_seen_filter,
    approx_supply_counts,
)
from offermill.plans.terms_sql import LISTING_CTES
from offermill.sources.inputs import Inputs, Source
from offermill.sources.workspace import Workspace
from tests.support.brute_force import (
    BruteForceOracle,
    group_rows,
    is_finite_positive,
    version,
)
from tests.support.tables import at, collect_rows, run_sql, collect_sorted_tuples


def query(folder, statement):
    return run_sql(folder, f"WITH {LISTING_CTES} {statement}")[1]


def make_time_based_splitter(folder):
    max_stored_at = query(folder, "SELECT max(stored_at) AS newest FROM listing")[0][
        "newest"
    ]
    return lambda listing: (
        "test" if max_stored_at - listing["stored_at"] < timedelta(days=60) else "train"
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = query(
        folder,
        """SELECT real_estate_type, date_trunc('month', stored_at)::DATE AS stored_month, count(*) AS records,
            count(DISTINCT url) AS listings, count(DISTINCT phone_key) AS phones
        FROM listing GROUP BY ROLLUP (real_estate_type, stored_month)""",
    )
    estimates = group_rows(
        collect_rows(approx_supply_counts(spark, folder)),
        "real_estate_type",
        "stored_month",
    )
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        (estimate,) = estimates[row["real_estate_type"], row["stored_month"]]
        assert estimate["records"] == row["records"]
        assert estimate["listings"] == pytest.approx(row["listings"], rel=0.05, abs=2)
        assert estimate["phones"] == pytest.approx(row["phones"], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    groups = group_rows(
        query(folder, "SELECT * FROM listing WHERE unit IS NOT NULL"),
        "real_estate_type",
        "province",
    )
    quantiles = collect_rows(approx_price_quantiles(spark, folder))
    assert len(quantiles) == 6 * len(groups)
    for quantile in quantiles:
        unit_prices = [
            row["unit"]
            for row in groups[quantile["real_estate_type"], quantile["province"]]
        ]
        assert (
            quantile["n"] == len(unit_prices) and quantile["unit_price"] in unit_prices
        )
        assert (
            sum(price < quantile["unit_price"] for price in unit_prices)
            <= (quantile["pct"] + 1) / 100 * len(unit_prices) + 1
        )
        assert (
            sum(price <= quantile["unit_price"] for price in unit_prices)
            >= (quantile["pct"] - 1) / 100 * len(unit_prices) - 1
        )


def test_seen_filter_is_compact_and_has_no_false_negatives(spark, folder, out):
    oracle = BruteForceOracle(folder)
    membership = {
        version(row): row["maybe_stored"]
        for row in collect_rows(approx_seen_filter(spark, folder, out))
    }
    assert set(membership) == set(map(version, oracle.links()))
    assert {
        maybe_stored
        for key, maybe_stored in membership.items()
        if key in oracle.stored_listings
    } == {True}
    false_positive_flags = [
        maybe_stored
        for key, maybe_stored in membership.items()
        if key not in oracle.stored_listings
    ]
    assert sum(false_positive_flags) <= max(5, 0.02 * len(false_positive_flags))
    size_bytes = sum(file.stat().st_size for file in Path(out).rglob("*.parquet"))
    assert size_bytes <= 4 * len(oracle.table("listing_store")) + 1024


def test_saved_seen_filter_works_without_listing_store(spark, awkward, out):
    expected = collect_sorted_tuples(approx_seen_filter(spark, awkward, out))
    capture_inputs = Inputs(
        spark, result_captures=Source(f"{awkward}/result_captures.parquet")
    )
    assert (
        collect_sorted_tuples(
            approx_seen_filter(spark, capture_inputs, out, rebuild=False)
        )
        == expected
    )


def test_seen_filter_from_empty_store_matches_nothing(spark, tables, awkward):
    inputs = Inputs(
        spark,
        tables.folder,
        result_captures=Source(f"{awkward}/result_captures.parquet"),
    )
    assert set(
        collect_sorted_tuples(approx_seen_filter(spark, inputs), "maybe_stored")
    ) == {(False,)}


def test_price_estimates_cover_all_listings_and_beat_the_baseline(spark, folder, out):
    listings = [
        row
        for row in query(folder, "SELECT * FROM latest_listing")
        if is_finite_positive(row["area"])
    ]
    assign_split = make_time_based_splitter(folder)
    predictions = {
        row["url"]: row for row in collect_rows(price_estimate(spark, folder, out))
    }
    expected_roles = {
        row["url"]: assign_split(row) if row["unit"] else "unpriced" for row in listings
    }
    assert {url: row["role"] for url, row in predictions.items()} == expected_roles
    assert all(is_finite_positive(row["estimate"]) for row in predictions.values())

    train, test = (
        [row for row in listings if expected_roles[row["url"]] == split]
        for split in ("train", "test")
    )
    if len(train) >= 1000:
        median_unit_prices = {
            category: median(row["unit"] for row in rows)
            for category, rows in group_rows(train, "real_estate_type").items()
        }
        baseline_error = median(
            abs(median_unit_prices[row["real_estate_type"]] / row["unit"] - 1)
            for row in test
        )
        model_error = median(
            abs(predictions[row["url"]]["estimate"] / row["price"] - 1) for row in test
        )
        assert model_error <= 0.9 * baseline_error
        (report,) = collect_sorted_tuples(
            Workspace(spark, out).snapshot("price_model_errors").read()
        )
        assert report == pytest.approx(
            (len(test), model_error, baseline_error), rel=0.03
        )


def test_classifier_covers_all_offers_and_halves_majority_baseline_errors(
    spark, folder, out
):
    listings = query(folder, "SELECT * FROM latest_listing")
    assign_split = make_time_based_splitter(folder)
    expected = [
        ("listing", row["url"], assign_split(row), row["real_estate_type"])
        for row in listings
    ]
    expected += [
        ("ad", str(ad_id), "apply", None)
        for ad_id in group_rows(BruteForceOracle(folder).table("ad_store"), "list_id")
    ]
    predictions = collect_sorted_tuples(ad_category_classify(spark, folder, out))
    assert Counter(row[:4] for row in predictions) == Counter(expected)

    train_label_counts = Counter(
        actual for _, _, role, actual, _ in predictions if role == "train"
    )
    confusion_matrix = Counter(
        (actual, predicted)
        for _, _, role, actual, predicted in predictions
        if role == "test"
    )
    assert {row[4] for row in predictions} <= set(train_label_counts)
    report = collect_sorted_tuples(
        Workspace(spark, out).snapshot("category_model_confusion").read()
    )
    assert {row[:2]: row[2] for row in report} == confusion_matrix
    if train_label_counts.total() >= 1000:
        majority_class = train_label_counts.most_common(1)[0][0]
        errors = sum(
            count
            for (actual, predicted), count in confusion_matrix.items()
            if actual != predicted
        )
        assert (
            errors
            <= sum(
                count
                for (actual, _), count in confusion_matrix.items()
                if actual != majority_class
            )
            / 2
        )


def test_classifier_predicts_from_text_ignoring_case_and_accents(spark, tables):
    train_fields = {"stored_at": at(days=-60)}
    tables.add(
        "listing_store",
        train_fields | {"url": "1", "title": "Bán căn hộ", "real_estate_type": "flat"},
        train_fields | {"url": "2", "title": "Bán đất nền", "real_estate_type": "land"},
        {"url": "/flat", "title": "ĐẤT NỀN", "real_estate_type": "unseen"},
    )
    tables.add("ad_store", {"list_id": 3, "doc": '{"ad": {"subject": "can ho"}}'})
    assert collect_sorted_tuples(
        ad_category_classify(spark, tables.folder), "offer_id", "role", "predicted_type"
    ) == [
        ("/flat", "test", "land"),
        ("1", "train", "flat"),
        ("2", "train", "land"),
        ("3", "apply", "flat"),
    ]


def check_segments(rows, num_segments):
    points = np.array([(row["x"], row["y"]) for row in rows])
    labels = np.array([row["segment"] for row in rows])
    assert set(labels) == set(range(num_segments))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_segments)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(rows)), labels]
    assert np.mean(squared_errors <= squared_distances.min(axis=1) + 1e-18) >= 0.98
    assert squared_errors.sum() <= 0.4 * (points**2).sum()


def test_segments_are_compact_and_reproducible_from_saved_model(spark, folder, out):
    priced_listings = query(
        folder,
        "SELECT url, price, area, unit FROM latest_listing WHERE unit IS NOT NULL ORDER BY url",
    )
    segments_df = market_segments(spark, folder, out)
    rows = collect_rows(segments_df.orderBy("url"))
    for axis, column in (("x", "area"), ("y", "unit")):
        log_values = np.array([math.log(row[column]) for row in priced_listings])
        assert [row[axis] for row in rows] == pytest.approx(
            (log_values - log_values.mean()) / log_values.std(), abs=1e-9
        )
    check_segments(rows, 6)
    reassigned_df = assign_segments(
        spark.createDataFrame(priced_listings),
        Workspace(spark, out).snapshot("segment_model").read(),
    )
    assert collect_sorted_tuples(
        reassigned_df, "url", "segment"
    ) == collect_sorted_tuples(segments_df, "url", "segment")


@pytest.mark.parametrize(
    ("prices", "used"),
    [
        ([3.0] * 7, 1),
        ([1.0, 2.0, 2.0], 2),
        ([2.0] * 50 + [2.001, 2.002, 2.003, 2.004, 900.0], 6),
    ],
)
def test_segments_handle_few_or_near_duplicate_points(spark, tables, prices, used):
    tables.add(
        "listing_store",
        *(
            {"url": str(n), "price": price, "area": 70.3}
            for n, price in enumerate(prices)
        ),
    )
    rows = collect_rows(market_segments(spark, tables.folder))
    assert {row["x"] for row in rows} == {0}
    check_segments(rows, used)


def test_price_model_fits_markets_with_20x_price_gap_despite_outliers(
    spark, tables, out
):
    city = {"detail_location": "Quận 1, Huế", "price": 10.0, "area": 100.0}
    rural = {
        "detail_location": "Huyện Xa, Lào Cai",
        "price": 0.5,
        "area": 100.0,
        "real_estate_type": "dat_dat_nen",
    }
    train_rows = [city] * 1500 + [rural] * 700 + [city | {"price": 10_000.0}] * 60
    tables.add(
        "listing_store",
        *(
            row | {"url": str(n), "stored_at": at(days=-99)}
            for n, row in enumerate(train_rows)
        ),
    )
    tables.add("listing_store", city | {"url": "city"}, rural | {"url": "rural"})
    estimates = dict(
        collect_sorted_tuples(
            price_estimate(spark, tables.folder, out).filter("role = 'test'"),
            "url",
            "estimate",
        )
    )
    assert estimates == pytest.approx({"city": 10.0, "rural": 0.5}, rel=0.05)
    report_df = Workspace(spark, out).snapshot("price_model_fit").read()
    assert collect_sorted_tuples(
        report_df, "train_rows", "used_prior", "converged"
    ) == [(len(train_rows), False, True)]


def test_models_report_non_convergence_at_iteration_limit(spark, sample, out):
    with pytest.warns(UserWarning, match="not converged"):
        price_estimate(spark, sample, out, max_iterations=2)
    with pytest.warns(UserWarning, match="not converged"):
        market_segments(spark, sample, out, max_passes=0)
    for table in ("price_model_fit", "segment_model"):
        assert set(
            collect_sorted_tuples(
                Workspace(spark, out).snapshot(table).read(), "converged"
            )
        ) == {(False,)}


def test_models_warn_when_training_split_is_empty(spark, tables):
    tables.add("listing_store", {"url": "1", "price": 9.0, "area": 40.0})
    with pytest.warns(UserWarning, match="old enough"):
        assert collect_sorted_tuples(price_estimate(spark, tables.folder)) == [
            ("1", "test", 9.0, pytest.approx(2.0))
        ]
    with pytest.warns(UserWarning, match="old enough"):
        assert collect_sorted_tuples(
            ad_category_classify(spark, tables.folder), "role", "predicted_type"
        ) == [("test", None)]


@pytest.mark.filterwarnings("ignore:.*old enough")
@pytest.mark.parametrize(
    "job",
    [
        approx_supply_counts,
        approx_price_quantiles,
        market_segments,
        price_estimate,
        ad_category_classify,
    ],
)
def test_empty_store_returns_no_rows(spark, tables, job):
    assert job(spark, tables.folder).isEmpty()
