"""Tests for readers, output tables and side outputs. Log lines and malformed capture records are synthetic."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offermill import Inputs, Source
from offermill.plans.archive import html_snapshot_scan
from offermill.plans.listing_store import listing_store_compact, listing_store_quality
from offermill.plans.logs import crawl_report, log_records
from offermill.plans.queues import outcome_log
from offermill.session import setting, shared_folder
from offermill.sources.files import read_lines
from offermill.sources.tables import MergeOnReadTable
from offermill.sources.workspace import Workspace
from tests.support.expected import JOBS, assert_matches_expected, get_oracle
from tests.support.tables import assert_same_rows, collect_rows, collect_sorted_tuples


def test_read_lines_preserves_order_across_splits(spark, tmp_path, any_size):
    files = {
        "a+b c.log": [f"dòng {n % 7}" * (n % 3) for n in range(3000)],
        "short.log": ["", "x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        result = collect_sorted_tuples(read_lines(spark, str(tmp_path)))
    assert result == [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize(
    ("name", "table", "file"),
    [("crawl_report", "log_lines", "log_id")],
)
def test_text_source_matches_table_source(spark, sample, tmp_path, name, table, file):
    for row in sorted(get_oracle(sample).table(table), key=lambda row: row["line_no"]):
        with open(tmp_path / row[file], "a", encoding="utf-8") as text_file:
            print(row["line"], file=text_file)
    assert_matches_expected(
        JOBS[name](
            spark, Inputs(spark, sample, **{table: Source(str(tmp_path), "text")})
        ),
        sample,
        name,
    )


def test_log_files_can_be_streamed_as_text(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(
        b"05-Mar-23 08:00:00\r\n05-Mar-23 08:00:05 - x - Fetch raw: u\r\n"
    )
    sessions_df = JOBS["stream_worker_sessions"](
        spark, Inputs(spark, log_lines=Source(str(tmp_path), "text"))
    )
    assert collect_sorted_tuples(sessions_df, "log_id", "n_lines", "fetched") == [
        ("a.log", 2, 1)
    ]


def test_malformed_json_captures_are_quarantined(spark, tables, tmp_path, out):
    valid_record = {
        "capture_id": 1,
        "url": "u",
        "fetched_at": "2023-07-01T00:00:00Z",
        "status": 200,
        "body": "nhà",
    }
    malformed_lines = [
        '{"capture_id": 2, "url": "u", "fet',
        json.dumps(valid_record | {"capture_id": 3, "status": "OK"}),
    ]
    path = tmp_path / "captures.jsonl"
    path.write_text(
        "\n".join([json.dumps(valid_record), *malformed_lines, '{"capture_id": 4}'])
    )
    inputs = Inputs(spark, tables.folder, detail_captures=Source(str(path), "json"))
    assert collect_sorted_tuples(
        html_snapshot_scan(spark, inputs, out), "capture_id", "body_bytes", "attempts"
    ) == [(1, 4, 1)]
    workspace = Workspace(spark, out)
    assert collect_sorted_tuples(
        workspace.snapshot("responses").read(), "url", "status", "body"
    ) == [("u", 200, "nhà")]
    incomplete_json = (
        '{"capture_id":4,"url":null,"fetched_at":null,"status":null,"body":null}'
    )
    quarantined_df = workspace.snapshot("unreadable_captures").read()
    assert collect_sorted_tuples(quarantined_df) == [
        ("detail", text) for text in (*malformed_lines, incomplete_json)
    ]
    assert collect_sorted_tuples(JOBS["project_from_url"](spark, inputs)) == [
        ("u", None)
    ]
    assert set(
        collect_sorted_tuples(JOBS["stream_fetch_health"](spark, inputs), "fetches")
    ) == {(1,)}


def test_failed_write_leaves_snapshot_and_append_tables_unchanged(spark, out):
    workspace = Workspace(spark, out)
    initial_df = spark.range(4)
    failing_df = initial_df.filter(F.assert_true(F.col("id") < 3).isNull())
    snapshot = workspace.snapshot("replaced")
    table = workspace.table("grown", "id bigint")
    snapshot.replace(initial_df)
    table.append(initial_df, "one")
    for write in (snapshot.replace, lambda df: table.append(df, "two")):
        with pytest.raises(PySparkException):
            write(failing_df)
    table.append(spark.range(9), "one")
    assert (
        collect_sorted_tuples(snapshot.read())
        == collect_sorted_tuples(table.read())
        == collect_sorted_tuples(initial_df)
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/grown"), "id"
    ) == collect_sorted_tuples(initial_df)
    snapshot.replace(initial_df.limit(0))
    assert snapshot.read().isEmpty()


def test_merge_on_read_table_reads_only_from_last_full_revision(spark, out):
    table = MergeOnReadTable(spark, out, ["id"], "id bigint, value int", full_every=3)
    expected = {}
    assert table.read().isEmpty()
    for revision, batch_id in enumerate("zyxwvut"):
        for is_replay in (False, True):
            table.revise(
                spark.range(revision, revision + 2).withColumn(
                    "value", F.lit(revision + is_replay)
                ),
                batch_id,
            )
        expected |= {revision: revision, revision + 1: revision}
        assert dict(collect_sorted_tuples(table.read())) == expected
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            == revision % 3 + 1
        )


def test_streaming_output_table_is_readable_outside_its_job(spark, sample, out):
    JOBS["stream_log_windows"](spark, sample, out)
    table = Workspace(spark, out).revised(
        "log_windows", ["window_start", "real_estate_type"]
    )
    assert_matches_expected(table.read(), sample, "stream_log_windows")


def test_inputs_can_be_orc_files_or_catalog_tables(spark, sample, tmp_path):
    lines_df = Inputs(spark, sample).table("log_lines")
    lines_df.write.orc(str(tmp_path / "lines"))
    lines_df.write.saveAsTable("crawl_log")
    for source in (
        Source(str(tmp_path / "lines"), "orc"),
        Source("crawl_log", "table"),
    ):
        for name in ("run_duration", "stream_log_windows"):
            assert_matches_expected(
                JOBS[name](spark, Inputs(spark, log_lines=source)), sample, name
            )


def test_compaction_partitions_store_and_is_idempotent(spark, sample, out):
    store_df = Inputs(spark, sample).table("listing_store")
    table = Workspace(spark, out).snapshot("compacted_listings")
    version_count = listing_store_compact(spark, sample, out).count()
    assert_same_rows(
        table.read().select(*store_df.columns),
        get_oracle(sample).table("listing_store"),
    )
    kept_path = f"{table.current_path()}/records=kept"
    assert (
        len(list(Path(kept_path).glob("real_estate_type=*")))
        == store_df.select("real_estate_type").distinct().count()
    )
    recompacted_df = listing_store_compact(
        spark, Inputs(spark, listing_store=Source(kept_path)), out
    )
    assert collect_sorted_tuples(recompacted_df, "copies") == [(1,)] * version_count


def test_side_outputs_are_consistent_with_job_results(spark, awkward, out):
    workspace = Workspace(spark, out)
    violation_counts_df = (
        listing_store_quality(spark, awkward, out)
        .groupBy("check_name")
        .sum("violations")
    )
    failed_checks_df = (
        workspace.snapshot("failing_listings")
        .read()
        .select(F.explode("failed_checks").alias("name"))
    )
    assert collect_sorted_tuples(
        failed_checks_df.groupBy("name").count()
    ) == collect_sorted_tuples(violation_counts_df)
    rejected_df = JOBS["listing_validate"](spark, awkward, out).dropna()
    pages_by_url = get_oracle(awkward).latest("detail_captures")
    quarantined_df = workspace.snapshot("quarantined_pages").read()
    assert_same_rows(
        quarantined_df,
        (pages_by_url[row["url"]] | row for row in collect_rows(rejected_df)),
    )
    crawl_report(spark, awkward, out)
    assert_matches_expected(
        workspace.snapshot("status_counts").read(), awkward, "status_counts"
    )
    unknown_status_df = log_records(spark, awkward).dropna(subset="reason")
    assert collect_sorted_tuples(
        workspace.snapshot("unknown_status").read()
    ) == collect_sorted_tuples(unknown_status_df)


def test_outcome_log_round_trips_as_log_records(spark, awkward, out):
    outcomes_df = outcome_log(spark, awkward, out)
    records_df = log_records(
        spark, Inputs(spark, log_lines=Source(f"{out}/logs", "text"))
    )
    expected_records = (
        {
            "ts": row["enqueued_at"].replace(microsecond=0),
            "status": row["outcome"],
            "reason": None,
        }
        for row in get_oracle(awkward).outcome_log()
    )
    assert_same_rows(records_df.select("ts", "status", "reason"), expected_records)
    totals_df = Workspace(spark, out).snapshot("outcome_totals").read()
    assert collect_sorted_tuples(totals_df) == collect_sorted_tuples(
        outcomes_df.groupBy("queue_name", "outcome").count()
    )


def test_missing_and_unknown_input_errors_include_input_name(spark, tmp_path):
    with pytest.raises(ValueError, match="listing_stores"):
        Inputs(spark, listing_stores=Source("x"))
    with pytest.raises(ValueError, match="ad_store"):
        Inputs(spark).table("ad_store")
    with pytest.raises(FileNotFoundError, match="log_lines"):
        Inputs(spark, str(tmp_path)).stream("log_lines")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
