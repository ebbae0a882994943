"""Tests for logs, dead letters and replay when successive jobs share an output folder. All pages are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from offermill.sources.inputs import Inputs
from offermill.sources.stores import OfferStore
from offermill.sources.workspace import Workspace
from tests.support.expected import JOBS, assert_matches_expected
from tests.support.markup import card, detail_page, result_page
from tests.support.page_rules import HOST, LIST_URL
from tests.support.tables import at, collect_sorted_tuples

HOUSES = f"{HOST}/ban-nha-rieng"
PLOTS = f"{HOST}/ban-dat-dat-nen"


def capture(tables, table_name, bodies_by_url, **time_offset):
    return tables.add(
        table_name,
        *(
            {"url": url, "body": body, "fetched_at": at(**time_offset)}
            for url, body in bodies_by_url.items()
        ),
    )


def list_page(total, *list_ids):
    return json.dumps(
        {
            "total": total,
            "ads": [{"list_id": list_id, "list_time": None} for list_id in list_ids],
        }
    )


def sizes(spark, data, out):
    workspace = Workspace(spark, out)
    inputs = Inputs(spark, data)
    tables = (
        workspace.listings(inputs),
        workspace.ads(inputs),
        workspace.dead_letters(),
        workspace.queue("pages"),
    )
    return [table.read().count() for table in tables]


def test_replay_log_matches_written_row_counts(spark, awkward, out):
    initial_counts = sizes(spark, awkward, out)
    skipped_count = (
        JOBS["dead_letter_replay"](spark, awkward, out)
        .filter("outcome = 'already_stored'")
        .count()
    )
    listing_count, ad_count, dead_letter_count, _ = (
        after - before
        for before, after in zip(initial_counts, sizes(spark, awkward, out))
    )
    report = JOBS["crawl_report"](spark, awkward, out, from_folder=True)
    assert collect_sorted_tuples(
        report.groupBy().sum("fetch_raw", "already_exist", "fail")
    ) == [(listing_count + ad_count, skipped_count, dead_letter_count)]


def test_daily_ingest_log_matches_reported_counts(spark, awkward, out):
    runs = JOBS["incremental_ingest"](spark, awkward, out)
    [(appended, already_stored)] = collect_sorted_tuples(
        runs.groupBy().sum("appended", "already_stored")
    )
    dead_letter_count = Workspace(spark, out).dead_letters().read().count()
    report = JOBS["crawl_report"](spark, awkward, out, from_folder=True)
    assert collect_sorted_tuples(
        report, "real_estate_type", "fetch_raw", "already_exist", "fail"
    ) == [("ad", appended, already_stored, dead_letter_count)]


def test_replayed_batches_do_not_lose_or_duplicate_log_lines(spark, awkward, out):
    report = JOBS["logged_crawl"](spark, awkward, out, drill=True)
    assert_matches_expected(report, awkward, "logged_crawl")
    dead_letters = (
        Workspace(spark, out)
        .dead_letters()
        .read()
        .filter("stage IN ('pages', 'cards', 'listings', 'ads')")
    )
    assert collect_sorted_tuples(report.groupBy().sum("fail")) == [
        (dead_letters.count(),)
    ]


def test_worker_logs_each_task_once_despite_special_characters_or_malformed_payloads(
    spark, tables, out, despite_crashes
):
    tasks = [
        {"url": "a - b\nc", "real_estate_type": category}
        for category in ("x - y", "x - y", "z")
    ] + [{"url": "-"}, []]
    tables.add(
        "queue_messages",
        *({"queue_name": "listings", "body": json.dumps(task)} for task in tasks),
    )
    capture(tables, "detail_captures", {"a - b\nc": detail_page()})
    despite_crashes(
        JOBS["listing_detail_worker"], spark, tables.folder, out, writes=[3, 0]
    )
    report = JOBS["crawl_report"](spark, tables.folder, out, from_folder=True)
    assert collect_sorted_tuples(
        report, "real_estate_type", "fetch_raw", "already_exist", "fail"
    ) == [
        ("unknown", None, None, 2),
        ("x%20-%20y", 1, 1, None),
        ("z", None, 1, None),
    ]


def test_single_message_batch_skips_superseded_bodies_and_reads_store_once(
    spark, tables, out, monkeypatch
):
    files = [
        capture(tables, "detail_captures", {"u": detail_page(title=day)}, days=day)
        for day in range(6)
    ]
    # Corrupt the body column of the superseded captures so that any attempt to read it fails.
    for file in files[:-1]:
        body_metadata = pq.read_metadata(file).row_group(0).column(4)
        with Path(file).open("r+b") as handle:
            handle.seek(body_metadata.dictionary_page_offset)
            handle.write(b"\xff" * body_metadata.total_compressed_size)
    read_counts = Counter()
    original_read = OfferStore.read
    for published_date in ("first", "second"):
        monkeypatch.setattr(
            OfferStore,
            "read",
            lambda store, run=published_date: read_counts.update([run])
            or original_read(store),
        )
        task = {"url": "u", "published_date": published_date}
        tables.add(
            "queue_messages", {"queue_name": "listings", "body": json.dumps(task)}
        )
        result = JOBS["listing_detail_worker"](spark, tables.folder, out)
    assert collect_sorted_tuples(result, "published_date", "title") == [
        ("first", "5"),
        ("second", "5"),
    ]
    assert read_counts["second"] == 1
