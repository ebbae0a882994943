"""Tests for idempotent reruns, crash recovery at every write, and input arriving in multiple batches."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import repeat
from pathlib import Path

import pytest
from offermill.plans.daily_ingest import incremental_ingest
from offermill.plans.listing_store import listing_current_upsert
from offermill.sources.inputs import Inputs, Pace, Source
from offermill.sources.schemas import AD_VERSION_KEY, LISTING_VERSION_KEY
from offermill.sources.workspace import Workspace
from offermill.streaming import workers
from offermill.streaming.monitors import stream_worker_sessions
from offermill.streaming.price_changes import stream_price_changes
from tests.support.brute_force import group_rows
from tests.support.expected import JOBS, assert_matches_expected, get_oracle
from tests.support.page_rules import AD_URL
from tests.support.tables import START_TIME, assert_same_rows, at, collect_sorted_tuples

# Maps each streaming job to the tables it reads as streams.
STREAM_INPUTS = {
    "result_page_worker": ["queue_messages"],
    "listing_detail_worker": ["queue_messages"],
    "ad_detail_worker": ["queue_messages"],
    "task_stream_drain": ["queue_messages"],
    "dead_letter_route": ["queue_messages"],
    "stream_log_windows": ["log_lines"],
    "stream_worker_sessions": ["log_lines"],
    "stream_fetch_health": ["result_captures", "api_ad_captures"],
    "stream_task_capture_join": ["queue_messages", "detail_captures"],
    "stream_price_changes": ["listing_store"],
}


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_stream_with_incremental_input_recovers_from_crash_after_every_write(
    spark, awkward, tmp_path, out, despite_crashes, name
):
    folders = {table: tmp_path / table for table in STREAM_INPUTS[name]}
    inputs = Inputs(
        spark,
        awkward,
        **{table: Source(str(folder)) for table, folder in folders.items()},
    )
    for part in (1, 2):
        for table, folder in folders.items():
            folder.mkdir(exist_ok=True)
            shutil.copy(
                sorted(Path(awkward, f"{table}.parquet").iterdir())[part], folder
            )
        result = despite_crashes(JOBS[name], spark, inputs, out, writes=repeat(1))
    # If tasks for the same version have conflicting categories, the earliest batch takes precedence.
    assert_matches_expected(
        result.drop("real_estate_type") if name == "listing_detail_worker" else result,
        awkward,
        name,
    )


def test_every_message_is_routed_to_exactly_one_output(spark, awkward, out):
    inputs = Inputs(spark, awkward, pace=Pace(files_per_batch=2))
    workers.dead_letter_route(spark, inputs, out, stop_before_commit=True)
    failed = collect_sorted_tuples(
        workers.dead_letter_route(spark, inputs, out), "message_id"
    )
    passed = collect_sorted_tuples(
        spark.read.parquet(f"{out}/passed_messages"), "message_id"
    )
    assert sorted(failed + passed) == [
        (message["message_id"],) for message in get_oracle(awkward).messages
    ]


def test_workers_and_router_produce_same_dead_letters(spark, awkward, out):
    for worker in (
        workers.result_page_worker,
        workers.listing_detail_worker,
        workers.ad_detail_worker,
    ):
        worker(spark, awkward, out)
    dead_letters = (
        Workspace(spark, out).dead_letters().read().filter("stage != 'cards'")
    )
    assert_matches_expected(
        dead_letters.drop("rejected_at"), awkward, "dead_letter_route"
    )


@pytest.mark.parametrize(
    "name", ["listing_current_upsert", "ad_current_upsert", "crawl_report"]
)
def test_overwritten_table_is_correct_after_crashes_and_reruns(
    spark, awkward, out, despite_crashes, name
):
    assert_matches_expected(
        despite_crashes(JOBS[name], spark, awkward, out), awkward, name
    )


def test_upsert_does_not_overwrite_with_late_arriving_older_record(spark, tables, out):
    tables.add(
        "listing_store",
        {"url": "a", "price": 1.0, "stored_at": at(days=-1)},
        {"url": "a", "price": None},
    )
    listing_current_upsert(spark, tables.folder, out)
    tables.add(
        "listing_store",
        *({"url": url, "price": 3.0, "stored_at": at(days=-90)} for url in "ab"),
    )
    merged = collect_sorted_tuples(
        listing_current_upsert(spark, tables.folder, out),
        "url",
        "price",
        "action",
        "previous_price",
    )
    assert merged == [("a", None, "updated", 1.0), ("b", 3.0, "inserted", None)]


def test_failed_ad_is_retried_on_a_later_day_and_stored_once(spark, tables, out):
    task = {"queue_name": "ads", "body": '{"list_id": 1, "list_time": null}'}
    tables.add("queue_messages", task, task | {"enqueued_at": at(days=1)})
    tables.add(
        "api_ad_captures",
        {"url": AD_URL.format(1), "body": "{}", "fetched_at": at(days=1)},
    )
    count_columns = ("already_stored", "appended", "failed", "store_records")
    runs = [
        collect_sorted_tuples(
            incremental_ingest(spark, tables.folder, out, day=at(days=n).date()),
            *count_columns,
        )
        for n in (0, 1, 1)
    ]
    assert runs == [[(0, 0, 1, 0)], [(0, 1, 0, 1)], [(1, 0, 0, 1)]]
    assert collect_sorted_tuples(
        Workspace(spark, out).dead_letters().read(), "reason"
    ) == [("no_response",)]


def test_backfill_matches_sequential_daily_runs(spark, awkward, tmp_path):
    backfill, daily = (
        Workspace(spark, str(tmp_path / name)) for name in ("at_once", "in_turn")
    )
    runs = collect_sorted_tuples(incremental_ingest(spark, awkward, backfill.root))
    assert len(runs) > 2
    assert [
        collect_sorted_tuples(
            incremental_ingest(spark, awkward, daily.root, day=run[0])
        )[0]
        for run in runs
    ] == runs
    inputs = Inputs(spark, awkward)
    stored = [
        collect_sorted_tuples(
            workspace.ads(inputs).appended.read(), *AD_VERSION_KEY, "doc"
        )
        for workspace in (backfill, daily)
    ]
    rejected = [
        collect_sorted_tuples(workspace.dead_letters().read().drop("rejected_at"))
        for workspace in (backfill, daily)
    ]
    assert stored[0] == stored[1] and rejected[0] == rejected[1]


def test_record_ids_are_unique_and_increasing_without_large_gaps(spark, tables, out):
    store = Workspace(spark, out).ads(Inputs(spark, tables.folder))
    for batch in "ab":
        store.append(
            spark.range(100, numPartitions=9).selectExpr(
                "id list_id", "id list_time", "'{}' doc"
            ),
            batch,
        )
    first_ids, second_ids = (
        collect_sorted_tuples(store.appended.read(batch), "record_id") for batch in "ab"
    )
    assert (
        len({*first_ids, *second_ids}) == 200
        and max(first_ids) < min(second_ids)
        and max(second_ids) < (1000,)
    )


def test_dead_letter_replay_persists_recovered_records(spark, awkward, out):
    JOBS["dead_letter_replay"](spark, awkward, out)
    workspace = Workspace(spark, out)
    inputs = Inputs(spark, awkward)
    rows_by_outcome = group_rows(get_oracle(awkward).dead_letter_replay(), "outcome")
    recovered = group_rows(rows_by_outcome["recovered"], "queue_name")
    assert_same_rows(workspace.queue("pages").read(), recovered["pages"])
    assert_same_rows(
        workspace.dead_letters().read().selectExpr("payload AS body", "reason"),
        rows_by_outcome["failed"],
    )
    for queue, version_key in (
        ("listings", LISTING_VERSION_KEY),
        ("ads", AD_VERSION_KEY),
    ):
        appended = (
            getattr(workspace, queue)(inputs).appended.read().select(*version_key)
        )
        assert_same_rows(
            appended,
            (tasks[0] for tasks in group_rows(recovered[queue], *version_key).values()),
        )


def test_polling_worker_processes_new_tasks_until_stopped(spark, tables, out):
    inputs = Inputs(spark, tables.folder, pace=Pace(poll_seconds=1))
    queue = Workspace(spark, out).queue("ads")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            workers.ad_detail_worker, spark, inputs, out, from_folder=True
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for list_id in (1, 2):
                tables.add(
                    "api_ad_captures", {"url": AD_URL.format(list_id), "body": "{}"}
                )
                queue.append(
                    spark.createDataFrame(
                        [(f'{{"list_id": {list_id}, "list_time": 0}}',)], ["body"]
                    ),
                    str(list_id),
                )
                query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_tuples(future.result(), "list_id") == [(1,), (2,)]


def test_late_record_retracts_a_price_change(spark, tables, out):
    def add_listing(day, price):
        tables.add(
            "listing_store",
            {"record_id": day, "url": "a", "stored_at": at(days=day), "price": price},
        )

    add_listing(1, 3.0)
    add_listing(3, 2.0)
    assert collect_sorted_tuples(
        stream_price_changes(spark, tables.folder, out), "record_id", "direction"
    ) == [(3, "cut")]
    add_listing(2, 2.0)
    assert collect_sorted_tuples(
        stream_price_changes(spark, tables.folder, out), "record_id", "direction"
    ) == [(2, "cut")]


def test_late_log_line_in_file_with_old_mtime_merges_sessions(spark, tables, out):
    tables.add(
        "log_lines", {"line": "05-Mar-23 08:00:00"}, {"line": "05-Mar-23 08:20:00"}
    )
    assert collect_sorted_tuples(
        stream_worker_sessions(spark, tables.folder, out), "n_lines"
    ) == [(1,), (1,)]
    os.utime(
        tables.add("log_lines", {"line": "05-Mar-23 08:10:00"}),
        (START_TIME.timestamp(),) * 2,
    )
    assert collect_sorted_tuples(
        stream_worker_sessions(spark, tables.folder, out), "n_lines"
    ) == [(3,)]
