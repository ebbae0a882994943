"""Tests for concurrent writes and the order in which they become visible."""

import time
from functools import partial
from threading import Barrier

import pytest

from offermill.session import run_concurrently, materialize
from offermill.sources.inputs import Inputs
from offermill.sources.workspace import Workspace
from tests.support.tables import collect_sorted_tuples


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=30)

    def action(name):
        sc.setLocalProperty("test.own", name)
        barrier.wait()
        return sc.getLocalProperty("test.inherited"), sc.getLocalProperty("test.own")

    sc.setLocalProperty("test.inherited", "caller")
    assert run_concurrently(spark, *(partial(action, name) for name in "abc")) == [
        ("caller", name) for name in "abc"
    ]


def test_error_propagates_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: time.sleep(0.2) or completed.append("slow")
        )
    assert completed == ["slow"]


def test_concurrent_checkpoints_preserve_spark_conf(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    checkpointed_dfs = run_concurrently(
        spark, *(partial(materialize, spark.range(num_rows)) for num_rows in range(6))
    )
    assert [df.count() for df in checkpointed_dfs] == list(range(6)) and spark.conf.get(
        conf_key
    ) == original_value


def test_checkpoint_leaves_no_active_jobs(spark):
    slow_df = spark.range(0, 2, 1, 2).filter(
        "java_method('java.lang.Thread', 'sleep', id + 60000) IS NOT NULL"
    )
    empty_df = spark.range(0, 9, 1, 1).filter("id * id = 7")
    assert materialize(empty_df.join(slow_df, "id")).isEmpty()
    deadline = time.monotonic() + 20
    while spark.sparkContext.statusTracker().getActiveJobsIds():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_append_commits_only_after_other_writes_succeed(spark, tables, out):
    store = Workspace(spark, out).ads(Inputs(spark, tables.folder))
    records_df = spark.range(5).selectExpr("id list_id", "id list_time", "'{}' doc")
    visible_counts = []

    def slow_write():
        time.sleep(1)
        visible_counts.append(store.read().count())

    with pytest.raises(ZeroDivisionError):
        store.append(records_df, "a", after=[lambda: 1 / 0])
    store.append(records_df, "a", after=[slow_write])
    store.append(records_df, "b", after=[slow_write])
    assert (
        visible_counts == [0, 5]
        and len(set(collect_sorted_tuples(store.read(), "record_id"))) == 10
    )
