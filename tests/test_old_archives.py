"""Tests for reports on archives that contain captures of the same pages from multiple crawls."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from offermill.crawl.responses import ENDPOINTS, read_latest_captures
from offermill.sources.schemas import TABLE_SCHEMAS
from tests.support.expected import JOBS, assert_matches_expected
from tests.support.tables import InputTables, at, collect_sorted_tuples

REPORTS = [
    "ad_explode",
    "already_seen",
    "api_page_scan",
    "card_explode",
    "listing_assemble",
    "listing_validate",
    "related_link_depth",
    "status_gate",
    "thousands_reparse",
    "time_on_market",
]


@pytest.fixture(scope="module")
def recrawled(awkward, tmp_path_factory):
    """Extend the edge-case tables with three earlier crawls in which each URL returned another page's body."""
    tables = InputTables(tmp_path_factory.mktemp("recrawled"))
    for name in TABLE_SCHEMAS:
        rows = pq.read_table(f"{awkward}/{name}.parquet").to_pylist()
        tables.add(name, *rows)
        for weeks_ago in (1, 2, 3) if name in ENDPOINTS.values() else ():
            earlier_captures = (
                {
                    "capture_id": 10**12 * weeks_ago + index,
                    "url": row["url"],
                    "fetched_at": row["fetched_at"] - timedelta(weeks=weeks_ago),
                    "body": rows[index - weeks_ago]["body"],
                }
                for index, row in enumerate(rows)
            )
            tables.add(name, *earlier_captures)
    return tables.folder


def add_crawls(tables, days):
    """Write one file per day, each with captures of the same three pages, and return the paths."""
    crawls = (
        [
            {"url": url, "body": f"day {day}", "fetched_at": at(days=day)}
            for url in "abc"
        ]
        for day in range(days)
    )
    return [tables.add("result_captures", *captures) for captures in crawls]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_ignore_earlier_crawls(spark, awkward, recrawled, any_size, name):
    assert assert_matches_expected(JOBS[name](spark, recrawled), awkward, name) > 0


def test_returns_only_latest_captures_including_failures(spark, tables):
    add_crawls(tables, 20)
    tables.add(
        "result_captures",
        {"url": "a", "status": None, "fetched_at": at(days=19)},
        {"url": "d", "body": "once"},
    )
    latest_df = read_latest_captures(spark, tables.folder, "result_captures")
    assert collect_sorted_tuples(latest_df, "url", "body") == [
        ("a", None),
        ("b", "day 19"),
        ("c", "day 19"),
        ("d", "once"),
    ]


def test_body_scan_skips_files_of_superseded_captures(spark, tables):
    *superseded_files, _ = add_crawls(tables, 5)
    latest_df = read_latest_captures(spark, tables.folder, "result_captures")
    for path in map(Path, superseded_files):
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(bytes(path.stat().st_size))
    assert collect_sorted_tuples(latest_df, "url", "body") == [
        (url, "day 4") for url in "abc"
    ]
