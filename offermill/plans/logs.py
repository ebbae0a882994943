"""Reports on worker logs, read from a table of numbered lines or a directory of text log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.crawl.logs import count_status, compute_durations, parse_records
from offermill.crawl.outcomes import read_job_logs
from offermill.crawl.responses import accepted
from offermill.functions.log_text import ALREADY_STORED, FAILED, FETCHED, STATUS_COLUMNS
from offermill.operators.change_points import segment_by_rate
from offermill.operators.ordered import with_window_columns, running_sum
from offermill.operators.skew import measure_keys
from offermill.registry import job
from offermill.session import run_concurrently, materialize
from offermill.sources.inputs import Data, read_table
from offermill.sources.workspace import Workspace


@job
def log_scan(spark: SparkSession, data: Data) -> DataFrame:
    """List the non-empty lines of all logs with their line numbers."""
    return read_table(spark, data, "log_lines").filter(F.col("line") != "")


@job
def log_records(spark: SparkSession, data: Data) -> DataFrame:
    """Parse each 'time - category - status: detail' line into a typed record."""
    return parse_records(read_table(spark, data, "log_lines"))


@job
def run_duration(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each run's duration from the first and last lines of its log."""
    return compute_durations(read_table(spark, data, "log_lines"))


@job
def status_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the outcomes of each log by status and category."""
    return _count_statuses(log_records(spark, data))


@job
def status_pivot(spark: SparkSession, data: Data) -> DataFrame:
    """Pivot each log's counts to one row per category and one column per status, for use in a bar chart."""
    return _pivot_statuses(status_counts(spark, data))


@job
def crawl_report(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    from_folder: bool = False
) -> DataFrame:
    """Write the report of outcomes per log and category, with each run's duration.

    The counts are also written in long format, and lines with an unknown status are quarantined. If
    ``from_folder`` is set, read the logs that the workers and crawls wrote to the output directory.
    """
    workspace = Workspace(spark, out)
    lines = (
        read_job_logs(workspace)
        if from_folder
        else read_table(spark, data, "log_lines")
    )
    records = parse_records(lines)
    counts, durations, _ = run_concurrently(
        spark,
        lambda: workspace.snapshot("status_counts").replace(_count_statuses(records)),
        lambda: materialize(compute_durations(lines).drop("started_at", "ended_at")),
        lambda: workspace.snapshot("unknown_status").replace(
            records.filter(F.col("reason").isNotNull())
        ),
    )
    return workspace.snapshot("crawl_report").replace(
        _pivot_statuses(counts).join(durations, "log_id")
    )


@job
def log_failure_streaks(
    spark: SparkSession, data: Data, *, min_failures: int = 3
) -> DataFrame:
    """Detect outages and blocking from consecutive task failures in a log, and flag whether the run recovered."""
    lines = read_table(spark, data, "log_lines")
    is_failed = (F.col("status") == FAILED).alias("failed")
    records = accepted(parse_records(lines)).select(
        "log_id", "line_no", "ts", is_failed
    )
    success_flag = (~F.col("failed")).cast("int")
    running_counts = with_window_columns(
        records,
        ["log_id"],
        ["line_no"],
        {"successes": running_sum(success_flag)},
        measure_keys(lines, ["log_id"]),
    )
    # Gaps and islands: grouping by the count of prior successes keeps each streak with the success that ends it.
    failure_line = F.when(F.col("failed"), F.col("line_no"))
    streaks = running_counts.groupBy(
        "log_id", (F.col("successes") - success_flag).alias("streak")
    ).agg(
        F.min(failure_line).alias("first_line"),
        F.max(failure_line).alias("last_line"),
        F.count(failure_line).alias("failures"),
        F.min_by("ts", failure_line).alias("started_at"),
        F.max_by("ts", failure_line).alias("ended_at"),
        F.bool_or(~F.col("failed")).alias("recovered"),
    )
    return streaks.filter(F.col("failures") >= min_failures).drop("streak")


@job
def log_change_points(
    spark: SparkSession, data: Data, *, cut_cost: float = 2.0
) -> DataFrame:
    """Segment each log at change points in its failure rate, to show where a run degraded or recovered.

    The segmentation maximises likelihood with a penalty of ``cut_cost * log(n)`` per change point, where ``n`` is the
    log's outcome count. A higher penalty reports only clearer changes. Lines without a known outcome are ignored.
    """
    records = accepted(log_records(spark, data))
    segments = segment_by_rate(
        records, "log_id", "line_no", F.col("status") == FAILED, cut_cost
    )
    renamed = segments.toDF(
        "log_id", "segment_no", "first_line", "last_line", "n_lines", "failures"
    )
    failure_rate = F.col("failures") / F.col("n_lines")
    return renamed.withColumns(
        {"segment_no": F.col("segment_no").cast("int"), "fail_rate": failure_rate}
    )


@job
def log_store_reconcile(spark: SparkSession, data: Data) -> DataFrame:
    """Find logged URLs that are missing from the store, flagging those logged as stored as lost writes."""
    url_records = accepted(log_records(spark, data)).filter(F.col("detail") != "")
    logged_urls = url_records.groupBy(F.col("detail").alias("url")).agg(
        count_status(FETCHED).alias("fetched"),
        count_status(ALREADY_STORED).alias("skipped"),
        count_status(FAILED).alias("failed"),
        F.count_distinct("log_id").alias("logs"),
        F.max("ts").alias("last_logged_at"),
    )
    stored_urls = read_table(spark, data, "listing_store").select("url").distinct()
    finding = F.when(F.col("fetched") + F.col("skipped") > 0, "lost_write").otherwise(
        "never_stored"
    )
    return logged_urls.join(stored_urls, "url", "left_anti").withColumn(
        "finding", finding
    )


def _count_statuses(records: DataFrame) -> DataFrame:
    return (
        accepted(records)
        .groupBy("log_id", "status", "real_estate_type")
        .agg(F.count("*").alias("n"))
    )


def _pivot_statuses(counts: DataFrame) -> DataFrame:
    """Pivot counts to one column per status. Missing counts stay null so that charts draw no bar for them."""
    pivoted = (
        counts.groupBy("log_id", "real_estate_type")
        .pivot("status", list(STATUS_COLUMNS))
        .sum("n")
    )
    return pivoted.withColumnsRenamed(STATUS_COLUMNS)
