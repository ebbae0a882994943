"""Tests for delayed retry scheduling and crash recovery. All responses are synthetic."""

import json

import pytest

from offermill.operators.as_of import as_of_join
from offermill.session import create_local_table
from offermill.sources.inputs import Inputs
from offermill.sources.workspace import Workspace
from offermill.streaming.retries import JOURNAL_SCHEMA, stream_delayed_retry
from tests.support.expected import assert_matches_expected
from tests.support.page_rules import AD_URL
from tests.support.tables import at, collect_sorted_tuples


def message(message_id, list_id, hours):
    body = json.dumps({"list_id": list_id, "list_time": None})
    return {
        "message_id": message_id,
        "queue_name": "ads",
        "body": body,
        "enqueued_at": at(hours=hours),
    }


def capture(list_id, hours, status=200, body='{"a": 1}'):
    return {
        "url": AD_URL.format(list_id),
        "fetched_at": at(hours=hours),
        "status": status,
        "body": body,
    }


@pytest.fixture
def flaky_site(tables):
    failures_then_success = [
        capture(1, 0, 429),
        capture(1, 1, None, None),
        capture(1, 2, 503),
        capture(1, 7),
    ]
    tables.add(
        "api_ad_captures",
        *failures_then_success,
        capture(2, -1),
        capture(3, 0.5, 404),
        capture(4, 32),
        capture(5, 0),
    )
    tables.add("ad_store", {"list_id": 5})
    tables.add(
        "queue_messages", *(message(list_id, list_id, 0) for list_id in range(1, 6))
    )
    return tables


def read_worker_outputs(spark, tables, out):
    workspace = Workspace(spark, out)
    stored = workspace.ads(Inputs(spark, tables.folder)).appended.read()
    return collect_sorted_tuples(stored, "doc"), collect_sorted_tuples(
        workspace.dead_letters().read(), "message_id", "reason"
    )


EXPECTED_OUTPUTS = (
    [(f'{{"list_id":{list_id},"list_time":null,"a": 1}}',) for list_id in (1, 2)],
    [(3, "http_status"), (4, "no_response")],
)


def test_pending_retries_do_not_block_other_tasks_and_survive_restarts(
    spark, flaky_site, out
):
    def run(**options):
        return stream_delayed_retry(spark, flaky_site.folder, out, **options)

    assert collect_sorted_tuples(
        run(finish_waiting=False), "message_id", "outcome"
    ) == [(2, "fetched")]
    flaky_site.add(
        "queue_messages",
        {"queue_name": "pages", "body": "", "enqueued_at": at(hours=3)},
        message(1, 1, 0),
    )
    assert collect_sorted_tuples(
        run(stop_before_commit=True), "message_id", "tries"
    ) == [(2, 1), (3, 2)]
    flaky_site.add("queue_messages", message(0, 2, -2))
    assert (
        assert_matches_expected(run(), flaky_site.folder, "stream_delayed_retry") == 5
    )
    assert read_worker_outputs(spark, flaky_site, out) == EXPECTED_OUTPUTS
    history = (
        Workspace(spark, out)
        .table("ad_retries", JOURNAL_SCHEMA)
        .read()
        .filter("message_id = 1")
    )
    assert set(collect_sorted_tuples(history, "tries", "due_at")) == {
        (1, at(hours=1)),
        (3, at(hours=7)),
        (4, at(hours=7)),
    }


def test_crash_after_any_write_causes_no_data_loss_or_duplicates(
    spark, flaky_site, out, despite_crashes
):
    result = despite_crashes(
        stream_delayed_retry, spark, flaky_site.folder, out, writes=[1] * 12
    )
    assert_matches_expected(result, flaky_site.folder, "stream_delayed_retry")
    assert read_worker_outputs(spark, flaky_site, out) == EXPECTED_OUTPUTS


def test_custom_retry_delays_are_applied_and_validated(spark, flaky_site):
    result = stream_delayed_retry(spark, flaky_site.folder, delay_hours=[0.5, 40])
    assert collect_sorted_tuples(result, "list_id", "tries") == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    with pytest.raises(ValueError):
        stream_delayed_retry(spark, flaky_site.folder, delay_hours=[3, 1])


def test_as_of_join_with_ties_and_a_hot_key(spark, any_size):
    events = [
        (key, event_id * 7 % 30, event_id) for key in "aaab" for event_id in range(40)
    ]
    requests = [(key, time) for key in "aabc" for time in range(-1, 33, 3)]
    latest_events = [
        max(
            [event[1:] for event in events if event[0] == key and event[1] <= time],
            default=[None],
        )
        for key, time in requests
    ]
    dfs = create_local_table(spark, requests, "key string, t int"), create_local_table(
        spark, events, "key string, t int, id int"
    )
    assert collect_sorted_tuples(as_of_join(*dfs, ["key"], "t")) == sorted(
        (*request, event[-1]) for request, event in zip(requests, latest_events)
    )
