"""Parse worker log lines into typed records and run durations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.columns import evaluate_once
from offermill.functions.dates import DAY
from offermill.functions.log_text import (
    SEPARATOR,
    STATUS_COLUMNS,
    parse_line_timestamp,
    rounded_hours,
)
from offermill.functions.text import strip


def with_outcome(lines: DataFrame) -> DataFrame:
    """Parse ``ts`` from every line, and ``real_estate_type``, ``status`` and ``detail`` from three-field lines."""
    parts = F.when(F.size("_pieces") == 3, F.col("_pieces"))
    outcome = F.split(parts[2], ":", 2)
    fields = {
        "ts": parse_line_timestamp("line"),
        "real_estate_type": parts[1],
        "status": strip(outcome[0]),
        "detail": strip(F.get(outcome, 1)),
    }
    return (
        lines.withColumn("_pieces", evaluate_once(F.split("line", SEPARATOR)))
        .withColumns(fields)
        .drop("_pieces")
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the lines that report an outcome, setting ``reason`` if the status is unknown."""
    records = (
        with_outcome(lines).filter(F.col("real_estate_type").isNotNull()).drop("line")
    )
    return records.withColumn(
        "reason", F.when(~F.col("status").isin(*STATUS_COLUMNS), "unknown_status")
    )


def count_status(status: str) -> Column:
    """Return an aggregate expression that counts records with the given status."""
    return F.count_if(F.col("status") == status)


def compute_durations(lines: DataFrame) -> DataFrame:
    """Return the timestamps of each log's first and last non-empty lines, and the duration in hours.

    ``elapsed_hours`` is the full duration. ``hours`` excludes whole days, for consistency with existing crawl reports.
    """
    boundary_lines = (
        lines.filter(F.col("line") != "")
        .groupBy("log_id")
        .agg(
            F.min_by("line", "line_no").alias("first"),
            F.max_by("line", "line_no").alias("last"),
        )
    )
    elapsed_seconds = F.unix_seconds("ended_at") - F.unix_seconds("started_at")
    timestamps = boundary_lines.select(
        "log_id",
        parse_line_timestamp("first").alias("started_at"),
        parse_line_timestamp("last").alias("ended_at"),
    )
    return timestamps.withColumns(
        {
            "hours": rounded_hours(F.pmod(elapsed_seconds, F.lit(DAY))),
            "elapsed_hours": rounded_hours(elapsed_seconds),
        }
    )
