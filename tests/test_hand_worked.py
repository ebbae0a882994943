"""Tests on small synthetic stores with hand-computed expected results."""

import json
from datetime import date
from unicodedata import normalize

import pytest

from offermill.sources.workspace import Workspace
from tests.support.expected import JOBS, assert_matches_expected
from tests.support.markup import card, detail_page, element, result_page
from tests.support.page_rules import HOST, LIST_URL
from tests.support.tables import at, collect_sorted_tuples

BASE_LOCATION = {"detail_location": "Phường 1, Quận 2, Huế"}
EDGE_CASE_JSON_FIELDS = f'"long": {"1234567" * 6}9, "ad": {{"price": 2500000000.0, "list_id": [1e400, "a\\ud83d", "}}, \\""]}}'


def test_numbers_compare_exactly_and_unparseable_documents_are_quarantined(
    spark, tables, out
):
    long_number = "7" * 5000
    documents = [
        f'{{"same": 9007199254740993, "other": 0.1, "long": {long_number}}}',
        f'{{"same": 9007199254740993.0, "other": 0.10000000000000000001, "long": {long_number}}}',
        f'{{"deep": {"[" * 200_000}{"]" * 200_000}}}',
    ]
    tables.add(
        "ad_store",
        *(
            {"record_id": n, "list_id": 1, "doc": doc}
            for n, doc in enumerate(documents)
        ),
    )
    assert collect_sorted_tuples(
        JOBS["ad_version_diff"](spark, tables.folder, out), "record_id", "path"
    ) == [(1, "$.other")]
    profile = collect_sorted_tuples(
        JOBS["ad_schema_profile"](spark, tables.folder, out),
        "path",
        "json_type",
        "records",
    )
    assert profile == [(f"$.{name}", "number", 2) for name in ("long", "other", "same")]
    for table in ("uncompared_ads", "unprofiled_ads"):
        assert collect_sorted_tuples(
            Workspace(spark, out).snapshot(table).read(), "record_id", "reason"
        ) == [(2, "bad_json")]


def test_strips_nfd_normalized_phone_caption(spark, tables):
    page = detail_page(element("phone", normalize("NFD", "0901 234 *** · Hiện số\n")))
    tables.add("detail_captures", {"url": "u", "body": page})
    assert collect_sorted_tuples(
        JOBS["listing_assemble"](spark, tables.folder), "phone_number"
    ) == [("0901 234 ***",)]


def test_price_trend_compares_calendar_months_and_deduplicates_versions(spark, tables):
    listings = [
        ("a", "05/01/2022", 2.0),
        ("a", "05/01/2022", 99.0),
        ("b", "31/01/2022", 6.0),
        ("a", "01/02/2022", 5.0),
    ]
    listings += [
        ("c", "01/04/2022", None),
        ("d", "09/01/2023", 8.0),
        ("e", "31/02/2023", 1.0),
    ]
    columns = ("url", "published_date", "price")
    tables.add(
        "listing_store",
        *(
            BASE_LOCATION | dict(zip(columns, listing), area=100.0)
            for listing in listings
        ),
    )
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            JOBS["monthly_price_trend"](spark, tables.folder)
        )
    ] == [
        (date(2022, 1, 1), 2, 0, 40, None, None),
        (date(2022, 2, 1), 1, 1, 50, 1.25, None),
        (date(2022, 4, 1), 1, 0, None, None, None),
        (date(2023, 1, 1), 1, 0, 80, None, 2),
    ]


def test_projects_with_equal_listing_counts_share_a_rank(spark, tables):
    listings = [
        ("1", "old", "Huế", 1.0),
        ("1", "x", "Vinh", 2.0),
        ("2", "x", "Huế", 4.0),
        ("3", "y", "Huế", None),
    ]
    listings += [("4", "y", "", None), ("5", "z", "Huế", 1.0), ("6", None, "Huế", 1.0)]
    common_fields = {"area": 50.0, "phone_number": "0901234567"}
    columns = ("url", "project", "detail_location", "price")
    tables.add(
        "listing_store",
        *(common_fields | dict(zip(columns, listing)) for listing in listings),
    )
    assert collect_sorted_tuples(JOBS["project_summary"](spark, tables.folder)) == [
        ("x", "Huế", 2, 1, 60, 50, 1),
        ("y", "Huế", 2, 1, None, None, 1),
        ("z", "Huế", 1, 1, 20, 50, 3),
    ]


def test_publisher_profile_groups_by_normalized_phone_number(spark, tables):
    listings = [
        ("a", "01/03/2022", " Lan ", "0901 234 567"),
        ("a", "01/03/2022", "Copy", "0901234567"),
    ]
    listings += [
        ("a", "09/03/2022", "LAN", "0901.234.567"),
        ("b", "09/03/2022", "", "0901234567"),
    ]
    listings += [
        ("c", "Hôm nay", None, "0901234567"),
        ("d", "01/01/2022", "Lan", "0901 234 ***"),
    ]
    columns = ("url", "published_date", "published_by", "phone_number")
    tables.add(
        "listing_store",
        *(BASE_LOCATION | dict(zip(columns, listing)) for listing in listings),
    )
    assert collect_sorted_tuples(JOBS["publisher_profile"](spark, tables.folder)) == [
        ("0901234567", "LAN", 4, 3, 1, 1, date(2022, 3, 1), date(2022, 3, 9), 2)
    ]


@pytest.mark.parametrize("other_phones", [0, 400], ids=["hot", "one of many"])
def test_publisher_profile_handles_null_keys_and_duplicates(
    spark, tables, other_phones
):
    listing = BASE_LOCATION | {
        "url": "a",
        "published_date": "01/03/2022",
        "published_by": "Lan",
        "phone_number": "0901234567",
    }
    duplicate = listing | {"record_id": 900}
    # Ties on record ID and timestamp are broken by the smallest address.
    listings = [
        duplicate,
        duplicate,
        duplicate
        | {"detail_location": "Phường 9, Quận 1, Huế", "phone_number": "0900000000"},
    ]
    listings += [
        listing | {"url": None, "published_by": "An"},
        listing | {"published_date": None, "published_by": " "},
    ]
    listings += [
        dict.fromkeys(["real_estate_type", *listing])
        | {"url": url, "phone_number": "0901234567"}
        for url in "bcd"
    ]
    listings += [
        listing | {"url": "masked first", "phone_number": phone}
        for phone in ("0901 234 ***", "0901234567")
    ]
    null_key_listing = {
        "url": None,
        "real_estate_type": None,
        "detail_location": None,
        "phone_number": "0907654321",
    }
    listings += [null_key_listing, null_key_listing | {"published_date": "Hôm nay"}]
    tables.add(
        "listing_store",
        *listings,
        *({"url": str(n), "phone_number": f"{n:010d}"} for n in range(other_phones)),
    )
    assert collect_sorted_tuples(JOBS["publisher_profile"](spark, tables.folder))[
        other_phones:
    ] == [
        ("0901234567", "An", 6, 4, 1, 1, date(2022, 3, 1), date(2022, 3, 1), 2),
        ("0907654321", None, 2, 0, 0, 0, None, None, None),
    ]


def test_delisting_candidates_handles_null_keys_and_duplicates(spark, tables, any_size):
    dates = ["09/03/2022", "01/04/2022", "09/03/2022", None, None, "", "31/02/2022"]
    latest = {
        "url": "gone",
        "published_date": "09/03/2022",
        "record_id": 900,
        "price": 2.0,
    }
    # Ties on record ID and timestamp are broken by the greatest date string, then the highest price.
    records = [
        latest,
        latest,
        latest | {"price": 1.0},
        latest | {"published_date": "01/04/2022", "price": 7.0},
    ]
    records += [{"url": "gone", "published_date": day, "price": 9.0} for day in dates]
    records += [{"url": None, "stored_at": None, "real_estate_type": None}] * 4 + [
        {"url": f"{HOST}/shown"}
    ]
    tables.add("listing_store", *records)
    tables.add(
        "result_captures",
        {"url": "p", "body": result_page(card("/shown"), card("/shown"))},
    )
    assert collect_sorted_tuples(
        JOBS["delisting_candidates"](spark, tables.folder)
    ) == [
        (None, None, None, 1, None, None, None),
        ("gone", "nha_rieng", 2, 5, date(2022, 3, 9), date(2022, 4, 1), 24),
    ]


def test_time_on_market_pools_ages_that_violate_monotonicity(spark, tables):
    published_dates = {
        "a": "30/06/2023",
        "b": "21/06/2023",
        "c": "11/06/2023",
        "d": "01/06/2023",
        "later": "02/07/2023",
    }
    tables.add(
        "listing_store",
        *(
            {"url": f"{HOST}/{name}", "published_date": day}
            for name, day in published_dates.items()
        ),
    )
    tables.add(
        "result_captures",
        {"url": "p", "body": result_page(card("/a"), card("/c"), card("/c"))},
    )
    actual = collect_sorted_tuples(
        JOBS["time_on_market"](spark, tables.folder),
        "age_days",
        "still_shown",
        "on_market",
        "median_days",
    )
    assert actual == [(1, 1, 1, 10), (10, 0, 0.5, 10), (20, 1, 0.5, 10), (30, 0, 0, 10)]


def test_price_index_handles_ten_thousand_years_with_many_disconnected_months(
    spark, tables
):
    reposts = [
        ("a", "01/01/0001", 2.0),
        ("a", "01/06/5000", 3.0),
        ("b", "09/06/5000", 1.0),
        ("b", "01/12/9999", 2.0),
    ]
    reposts += [
        (str(year), f"01/{month}/{year}", 1.0)
        for year in range(1000, 9000)
        for month in ("02", "03")
    ]
    tables.add(
        "listing_store",
        *(
            {"url": url, "published_date": day, "price": price}
            for url, day, price in reposts
        ),
    )
    assert collect_sorted_tuples(
        JOBS["repeat_listing_index"](spark, tables.folder)
    ) == [
        (date(1, 1, 1), 1, 100),
        (date(5000, 6, 1), 2, pytest.approx(150)),
        (date(9999, 12, 1), 1, pytest.approx(300)),
    ]


def test_price_index_with_distributed_solver_matches_expected(spark, awkward):
    assert_matches_expected(
        JOBS["repeat_listing_index"](spark, awkward, max_local_pairs=0),
        awkward,
        "repeat_listing_index",
    )


def test_state_store_uses_configured_partition_count(spark, tables, tmp_path):
    tables.add("log_lines", {"line": f"{at():%d-%b-%y %H:%M:%S}"})
    JOBS["stream_worker_sessions"](
        spark, tables.folder, str(tmp_path), state_partitions=7
    )
    assert len(list(tmp_path.glob("checkpoints/log_slots/state/0/[0-9]*"))) == 7
