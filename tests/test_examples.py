"""Tests with hand-computed results. Pages, phone numbers, JSON and logs are synthetic, some deliberately malformed."""

import json
from datetime import date

import pytest

from offermill import AdApi, ListingSite
from offermill import AdApi
from offermill.plans import ad_store, api_pages, detail_pages, logs, market
from offermill.sources.workspace import Workspace
from tests.support.markup import card, detail_page, item, result_page
from tests.support.page_rules import HOST, LIST_URL
from tests.support.tables import at, collect_rows, collect_sorted_tuples

SECTION = f"{HOST}/ban-nha-rieng"

# Maps (main text, extra text) to the expected (price, price text, price per m², rejection reason).
PRICES = {
    ("2,5 tỷ", "~35,71 triệu/m²"): (2.5, None, "35.71", None),
    ("850 triệu", None): (0.85, None, None, None),
    ("35,71 triệu/m²", "~2,5 tỷ"): (2.5, None, "35.71", None),
    ("40 triệu/m²", None): (None, None, "40", None),
    ("Thỏa thuận", None): (None, "Thỏa thuận", None, None),
    ("1 tỷ", "~850 nghìn/m²"): (1.0, None, "850 nghìn", None),
    ("1.200 tỷ", None): (1.2, None, None, None),
    ("15 triệu/tháng", None): (None, None, None, "bad_price"),
    ("1,2 tỷ/m²", None): (None, None, None, "bad_price"),
    (None, "~3 triệu/m²"): (None, None, None, "bad_item"),
}


def test_normalizes_prices(spark, tables):
    pages = [
        {"url": repr(price_texts), "body": item("short_info", "Mức giá", *price_texts)}
        for price_texts in PRICES
    ]
    tables.add("detail_captures", *pages)
    result = collect_sorted_tuples(
        detail_pages.price_normalize(spark, tables.folder).drop("price_per_m2_million")
    )
    assert {row[0]: row[1:] for row in result} == {
        repr(price_texts): expected for price_texts, expected in PRICES.items()
    }


@pytest.mark.parametrize(
    ("dots", "areas"), [(False, [1.2, 70.5]), (True, [70.5, 1200.0, 1200.5])]
)
def test_dot_is_thousands_separator_only_when_enabled(spark, tables, dots, areas):
    texts = ("70,5 m²", "1.200 m²", "1.200,5 m²")
    pages = (
        {"url": text, "body": detail_page(item("short_info", "Diện tích", text))}
        for text in texts
    )
    tables.add("detail_captures", *pages)
    listings_df = detail_pages.listing_assemble(
        spark, tables.folder, site=ListingSite(dot_groups_thousands=dots)
    )
    assert collect_sorted_tuples(listings_df, "area") == [(area,) for area in areas]


def test_offset_frontier_paginates_totals_and_dead_letters_oversized_ones(
    spark, tables, out
):
    totals = (-1, 0, 19, 20, 41, 2**62)
    tables.add("api_queries", *({"region_v2": total, "cg": 1} for total in totals))
    first_pages = (
        {"url": LIST_URL.format(total, 1, 0, 1), "body": json.dumps({"total": total})}
        for total in totals
    )
    tables.add("api_list_captures", *first_pages)
    frontier_df = api_pages.offset_frontier(
        spark, tables.folder, out, api=AdApi(max_total=10**9)
    )
    assert dict(frontier_df.dtypes)["page"] == "bigint"
    page_counts_df = frontier_df.groupBy("region_v2").count()
    assert collect_sorted_tuples(page_counts_df) == [(0, 1), (19, 1), (20, 2), (41, 3)]
    assert collect_sorted_tuples(
        Workspace(spark, out).dead_letters().read(), "reason"
    ) == [("bad_total",)]


def test_valid_response_requires_status_200_and_single_json_object(spark, tables):
    cases = {
        (200, " {}\n"): None,
        (200, '{"a": 1, "a": 2}'): None,
        (204, "{}"): "http_status",
        (None, "{}"): "http_status",
        (None, None): "no_response",
        **{
            (200, body): "bad_json"
            for body in (
                "",
                "[]",
                "null",
                '{"a": 1',
                "{} x",
                "{}]",
                "{}, 0]",
                '{"a": 01}',
            )
        },
    }
    tables.add(
        "api_ad_captures",
        *({"url": repr(case), "status": case[0], "body": case[1]} for case in cases),
    )
    reasons_by_url = dict(
        collect_sorted_tuples(
            api_pages.status_gate(spark, tables.folder), "url", "reason"
        )
    )
    assert reasons_by_url == {repr(case): reason for case, reason in cases.items()}


def test_version_diff_compares_parsed_json_values(spark, tables):
    before = '{"n": 100, "z": 0, "s": "é", "big": 9007199254740993, "t": 1, "gone": null, "e": {}, "r": 0, "r": 1}'
    after = '{"r": 1, "s": "\\u00e9", "z": -0e0, "n": 1e2, "big": 9007199254740992, "t": true, "e": [[[[["x"]]]]]}'
    tables.add("ad_store", {"list_id": 1, "doc": before}, {"list_id": 1, "doc": after})
    assert collect_sorted_tuples(
        ad_store.ad_version_diff(spark, tables.folder), "path", "change"
    ) == [
        ("$.big", "changed"),
        ("$.e[0][0][0][0][0]", "added"),
        ("$.gone", "removed"),
        ("$.t", "changed"),
    ]


def test_crawl_report_counts_three_field_lines_and_uses_all_lines_for_duration(
    spark, tables
):
    lines = [
        "05-Mar-23 08:00:00 - Start",
        f"05-Mar-23 08:00:05 - nha_rieng - Fetch raw: {HOST}/pr1",
        f"05-Mar-23 08:00:09 - nha_rieng - Already exist: {HOST}/pr2",
        "05-Mar-23 08:10:00 - dat_dat_nen - Fail: timeout - retry",
        f"06-Mar-23 09:30:00 - nha_rieng - Fetch raw: {HOST}/pr3",
        "",
    ]
    tables.add("log_lines", *({"line": line} for line in lines))
    assert collect_sorted_tuples(logs.crawl_report(spark, tables.folder)) == [
        ("log", "nha_rieng", 2, 1, None, 1.5, 25.5)
    ]


def test_run_duration_matches_python_rounding_on_ties(spark, tables):
    durations = [*range(-882, 90_000, 36), 0, 86_399, 86_400]
    events = (
        (duration, at(seconds=seconds))
        for duration in durations
        for seconds in (0, duration)
    )
    tables.add(
        "log_lines",
        *(
            {"log_id": str(duration), "line": f"{timestamp:%d-%b-%y %H:%M:%S}"}
            for duration, timestamp in events
        ),
    )
    expected = sorted(
        (str(duration), round(duration % 86_400 / 3600, 2), round(duration / 3600, 2))
        for duration in durations
    )
    assert (
        collect_sorted_tuples(
            logs.run_duration(spark, tables.folder), "log_id", "hours", "elapsed_hours"
        )
        == expected
    )


def test_repost_counts_as_reactivation_only_after_an_inactive_day(spark, tables):
    tables.add(
        "listing_store",
        *({"url": "u", "published_date": f"0{day}/01/2023"} for day in (1, 3, 6)),
    )
    supply = collect_sorted_tuples(
        market.active_supply_daily(spark, tables.folder, active_days=2).drop(
            "real_estate_type"
        )
    )
    expected_counts = {
        1: (1, 1, 0),
        2: (1, 0, 0),
        3: (1, 0, 0),
        4: (1, 0, 0),
        6: (1, 1, 1),
    }
    assert supply == [
        (date(2023, 1, day), *counts) for day, counts in expected_counts.items()
    ]


def test_quarantines_malformed_stored_documents(spark, tables, out):
    tables.add(
        "ad_store", *({"list_id": 1, "doc": doc} for doc in ('{"a": 1}', '{"a": ', "7"))
    )
    assert collect_sorted_tuples(
        ad_store.ad_schema_profile(spark, tables.folder), "path", "records"
    ) == [("$.a", 1)]
    assert ad_store.ad_version_diff(spark, tables.folder, out).isEmpty()
    assert set(
        collect_sorted_tuples(
            Workspace(spark, out).snapshot("uncompared_ads").read(), "reason"
        )
    ) == {("bad_json",)}
    assert (
        collect_sorted_tuples(ad_store.ad_flatten(spark, tables.folder), "subject")
        == [(None,)] * 3
    )
