"""Crawl outcome logging: one line per outcome, in the format that the report jobs parse."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.log_text import (
    ALREADY_STORED,
    FAILED,
    FETCHED,
    STATUS_COLUMNS,
    format_line,
    parse_line_timestamp,
)
from offermill.operators.ordered import with_window_columns, position
from offermill.operators.records import labelled_union, union_all
from offermill.session import materialize, create_local_table
from offermill.sources import schemas
from offermill.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Log categories for ads and for other uncategorized records.
AD, UNKNOWN = "ad", "unknown"


def log_outcomes(
    workspace: Workspace,
    log: str,
    batch: str,
    *,
    failures: Sequence[DataFrame],
    skipped: DataFrame,
    stored: DataFrame | None = None,
    category: str = UNKNOWN,
) -> None:
    """Append one line to ``log`` per row of the input DataFrames, each of which must have a ``url`` column.

    ``failures`` come from ``to_dead_letters``. Rows without a ``real_estate_type`` are logged under ``category``.
    Per-status counts are collected during the write for use by ``batch_totals``.
    """

    def to_log_lines(status: str, df: DataFrame) -> DataFrame:
        row_category = (
            F.col("real_estate_type")
            if "real_estate_type" in df.columns
            else F.lit(None)
        )
        line = format_line(
            F.current_timestamp(),
            F.coalesce(row_category, F.lit(category)),
            F.lit(status),
            F.col("url"),
        )
        return df.select(line.alias("line"), F.lit(status).alias("status"))

    outcomes = [
        (FETCHED, stored),
        (ALREADY_STORED, skipped),
        *((FAILED, df) for df in failures),
    ]
    line_dfs = (to_log_lines(status, df) for status, df in outcomes if df is not None)
    totals = {
        name: F.count_if(F.col("status") == status)
        for status, name in STATUS_COLUMNS.items()
    }
    log_totals = partial(logger.info, "%s, batch %s: %s", log, batch)
    workspace.log(log).append(
        union_all(*line_dfs), batch, totals=totals, on_totals=log_totals
    )


def batch_totals(workspace: Workspace) -> DataFrame:
    """Return the workspace's outcome counts per ``log_id`` and ``batch`` without scanning the log lines."""
    count_cols = STATUS_COLUMNS.values()
    logs = {name: workspace.log(name) for name in workspace.log_names()}
    rows = [
        (name, batch, *map(log.totals(batch).get, count_cols))
        for name, log in logs.items()
        for batch in log.batches()
    ]
    counts_ddl = ", ".join(f"{name} bigint" for name in count_cols)
    return create_local_table(
        workspace.spark, rows, f"log_id string, batch string, {counts_ddl}"
    )


def read_job_logs(workspace: Workspace) -> DataFrame:
    """Read the workspace's logs into a DataFrame, with one ``log_id`` per job and lines numbered chronologically."""
    logs = {name: workspace.log(name).read() for name in workspace.log_names()}
    if not logs:
        return create_local_table(
            workspace.spark, [], schemas.TABLE_SCHEMAS["log_lines"]
        )
    sort_keys = {
        "time": parse_line_timestamp("line"),
        "read_order": F.monotonically_increasing_id(),
    }
    lines = materialize(labelled_union("log_id", logs).withColumns(sort_keys))
    return with_window_columns(
        lines, ["log_id"], list(sort_keys), {"line_no": position()}
    ).select("log_id", "line_no", "line")
