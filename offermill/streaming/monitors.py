"""Streaming metrics for a running crawl. Late rows are aggregated by event time, and restarts never double-count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermill.crawl.logs import count_status, parse_records, with_outcome
from offermill.crawl.responses import ENDPOINTS, accepted, fetch_error_reason
from offermill.functions.dates import period_number
from offermill.functions.log_text import FAILED, FETCHED, STATUS_COLUMNS
from offermill.operators.records import labelled_union
from offermill.registry import job
from offermill.sources.inputs import Data, Inputs
from offermill.sources.workspace import Workspace
from offermill.streaming.runner import maintain_aggregate

# Enough for a few state rows per hour. State that grows with every log uses the session's shuffle partition count.
_STATE_PARTITIONS = 4


@job
def stream_log_windows(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    state_partitions: int = _STATE_PARTITIONS
) -> DataFrame:
    """Maintain outcome counts and the failure rate per UTC hour and category as log lines arrive."""
    inputs = Inputs.of(spark, data)
    records = accepted(parse_records(inputs.stream("log_lines")))
    windowed = records.groupBy(F.window("ts", "1 hour"), "real_estate_type").agg(
        *(count_status(status).alias(name) for status, name in STATUS_COLUMNS.items()),
        (count_status(FAILED) / F.count("*")).alias("fail_rate"),
    )
    totals = windowed.select(
        F.col("window.start").alias("window_start"), *windowed.columns[1:]
    )
    keys = ["window_start", "real_estate_type"]
    return maintain_aggregate(
        totals,
        keys,
        Workspace(spark, out),
        "log_windows",
        inputs.pace,
        state_partitions,
    )


@job
def stream_fetch_health(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    state_partitions: int = _STATE_PARTITIONS
) -> DataFrame:
    """Track timeouts, blocked requests and traffic per endpoint over a 1-hour window that slides every 15 minutes."""
    inputs = Inputs.of(spark, data)
    captures = labelled_union(
        "endpoint",
        {endpoint: inputs.stream(name) for endpoint, name in ENDPOINTS.items()},
    )
    error_columns = {
        "timeout": "timeouts",
        "blocked": "blocked",
        "other_error": "other_errors",
    }
    body_bytes = F.coalesce(F.octet_length("body"), F.lit(0))
    windowed = (
        captures.select(
            "endpoint",
            "fetched_at",
            fetch_error_reason().alias("fault"),
            body_bytes.alias("size"),
        )
        .groupBy("endpoint", F.window("fetched_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("fetches"),
            *(
                F.count_if(F.col("fault") == reason).alias(name)
                for reason, name in error_columns.items()
            ),
            F.sum("size").alias("body_bytes"),
        )
    )
    totals = windowed.select(
        "endpoint", F.col("window.start").alias("window_start"), *windowed.columns[2:]
    )
    keys = ["endpoint", "window_start"]
    return maintain_aggregate(
        totals,
        keys,
        Workspace(spark, out),
        "fetch_health",
        inputs.pace,
        state_partitions,
    )


@job
def stream_worker_sessions(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    max_gap_seconds: int = 600,
    state_partitions: int = 0
) -> DataFrame:
    """Sessionize each log as its lines arrive. A gap longer than ``max_gap_seconds`` is a stall and ends the session.

    The stream keeps one row per log and time bucket of ``max_gap_seconds``, so no bucket spans two
    sessions and a late line updates a single row. Spark's session windows would either drop late lines
    or rewrite every session in each batch.
    """
    inputs = Inputs.of(spark, data)
    lines = with_outcome(inputs.stream("log_lines")).filter(F.col("ts").isNotNull())
    totals = lines.groupBy(
        "log_id", period_number("ts", max_gap_seconds).alias("slot")
    ).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("n_lines"),
        count_status(FETCHED).alias("fetched"),
    )
    time_buckets = maintain_aggregate(
        totals,
        ["log_id", "slot"],
        Workspace(spark, out),
        "log_slots",
        inputs.pace,
        state_partitions,
    )
    return sessionize(time_buckets, max_gap_seconds)


def sessionize(time_buckets: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge the time buckets of the ``log_slots`` table into sessions. Safe to call while the stream is running."""
    # Window partition size is bounded by a log's duration, regardless of its line count.
    log_window = Window.partitionBy("log_id").orderBy("slot")
    gap_seconds = F.unix_seconds("started_at") - F.unix_seconds(
        F.lag("ended_at").over(log_window)
    )
    sessions = time_buckets.withColumn(
        "after_stall", gap_seconds > max_gap_seconds
    ).withColumn("session", F.count_if("after_stall").over(log_window))
    return (
        sessions.groupBy("log_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("fetched").alias("fetched"),
        )
        .drop("session")
    )
