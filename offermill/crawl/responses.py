"""Resolve fetch attempts to one response per URL, and join tasks to their responses.

A URL's response is its latest capture, even if that capture failed. Bodies make up most of an archive's
size, so they are parsed where they are read and only the extracted columns are shuffled.

Failures are recorded in a ``reason`` column, null for a valid row. An existing reason is never overwritten.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermill.functions.dates import day_of
from offermill.functions.html import Profile, select_elements
from offermill.operators.fanout import file_count, ensure_parallelism
from offermill.operators.records import keep_last
from offermill.operators.skew import (
    KeyDistribution,
    lookup,
    measure_keys,
    materialize_and_measure,
    prune_by_keys,
)
from offermill.session import limit_arrow_batches, materialize
from offermill.sources.inputs import Data, Inputs
from offermill.sources.schemas import FETCH_ORDER

NO_RESPONSE = "no_response"

ENDPOINTS = {
    "result": "result_captures",
    "detail": "detail_captures",
    "api_list": "api_list_captures",
    "api_ad": "api_ad_captures",
}

# HTTP 403 Forbidden and 429 Too Many Requests.
BLOCKING_STATUSES = (403, 429)

# Maximum number of file names in a file-pruning filter.
_MAX_NAMED_FILES = 10_000


def accepted(rows: DataFrame) -> DataFrame:
    """Keep rows with a null ``reason`` and drop that column."""
    return rows.filter(F.col("reason").isNull()).drop("reason")


def timeout_reason() -> Column:
    """Return ``NO_RESPONSE`` for a capture with a null body, otherwise null."""
    return F.when(F.col("body").isNull(), NO_RESPONSE)


def fetch_error_reason() -> Column:
    """Classify a failed capture as 'timeout', 'blocked' or 'other_error'; null for status 200 with a body."""
    return (
        F.when(F.col("body").isNull(), "timeout")
        .when(F.col("status").isin(*BLOCKING_STATUSES), "blocked")
        .when(~F.col("status").eqNullSafe(200), "other_error")
    )


def read_requested_captures(
    inputs: Inputs, name: str, requests: DataFrame, load: KeyDistribution | None = None
) -> DataFrame:
    """Read the latest capture of each ``url`` in ``requests``, partitioned for parallel parsing.

    The result may include other captures. For columnar archives, the metadata columns identify the latest
    captures, and bodies are read only from the files that contain them. If ``load`` is omitted, the key
    distribution is computed from ``requests``.
    """
    load = load or measure_keys(requests, ["url"])
    archive = inputs.captures_by_file(name)
    if archive is None:
        return prune_by_keys(inputs.captures(name), requests, load)
    latest_attempts = _latest_attempts(prune_by_keys(archive, requests, load))
    if file_count(archive) > 1:
        latest_attempts = materialize(latest_attempts)
    return _read_attempts(archive, latest_attempts, replace(load, keys=("capture_id",)))


def read_latest_captures(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Read the latest capture of every URL in an archive, partitioned for parallel parsing.

    The result may include other captures. Each crawl refetches the same pages, so an old archive consists
    mostly of superseded captures. When the metadata columns of a columnar archive confirm this, superseded
    captures are pruned before parsing, and files with no latest capture are skipped.
    """
    inputs = Inputs.of(spark, data)
    archive = inputs.captures_by_file(name)
    if archive is None or not _is_mostly_superseded(archive):
        return inputs.captures(name)
    return _read_attempts(
        archive, *materialize_and_measure(_latest_attempts(archive), ["capture_id"])
    )


def parse_pages(captures: DataFrame, profile: Profile) -> DataFrame:
    """Parse each capture's HTML, adding a ``reason`` and one column per selector."""
    limit_arrow_batches(captures.sparkSession)
    parsed = captures.withColumns(
        {"reason": timeout_reason(), "page": select_elements(F.col("body"), profile)}
    )
    return parsed.select(*captures.columns, "reason", "page.*")


def latest(captures: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``url``, with ``columns`` evaluated on its latest capture."""
    return keep_last(
        captures.select("url", *FETCH_ORDER, *columns), ["url"], FETCH_ORDER
    ).drop(*FETCH_ORDER)


def responses_by_day(
    requests: DataFrame, captures: DataFrame, *columns: str
) -> DataFrame:
    """Return ``columns`` and ``reason`` for each requested ``url`` and UTC ``day``, as of the end of that day."""
    key = ["url", "day"]
    response = F.struct(*columns, "reason").alias("response")
    attempts = captures.select(
        "url", day_of("fetched_at").alias("day"), *FETCH_ORDER, response
    )
    timeline = attempts.unionByName(requests.select(*key), allowMissingColumns=True)
    daily = keep_last(
        timeline,
        key,
        FETCH_ORDER,
        F.bool_or(F.col("capture_id").isNull()).alias("is_requested"),
    )
    # Each URL now has one row per day, regardless of how often it was fetched or requested.
    last_response = F.last("response", ignorenulls=True).over(
        Window.partitionBy("url").orderBy("day")
    )
    reason = F.when(F.col("response").isNull(), NO_RESPONSE).otherwise(
        F.col("response.reason")
    )
    forward_filled = daily.withColumn("response", last_response).filter("is_requested")
    return forward_filled.select(
        *key, *(f"response.{name}" for name in columns), reason.alias("reason")
    )


def attach_responses(
    tasks: DataFrame, responses: DataFrame, load: KeyDistribution | None = None
) -> DataFrame:
    """Left-join tasks to their response columns and ``reason`` on ``url``, in place of a live fetch.

    If tasks may contain duplicate URLs, pass their URL key distribution as ``load``.
    """
    right_df = responses.withColumn("_answer", F.struct("reason")).drop("reason")
    joined = (
        lookup(tasks, right_df, ["url"], "left", load)
        if load
        else tasks.join(right_df, "url", "left")
    )
    existing_reason = F.col("reason") if "reason" in tasks.columns else F.lit(None)
    reason = F.coalesce(
        existing_reason,
        F.when(F.col("_answer").isNull(), NO_RESPONSE),
        F.col("_answer.reason"),
    )
    return joined.withColumn("reason", reason).drop("_answer")


def _is_mostly_superseded(archive: DataFrame) -> bool:
    attempt_count, url_count = archive.agg(
        F.count("*"), F.approx_count_distinct("url")
    ).first()
    return attempt_count > 2 * url_count


def _latest_attempts(archive: DataFrame) -> DataFrame:
    """Return the ``capture_id`` and ``file`` of each URL's latest capture, without reading bodies."""
    return keep_last(
        archive.select("url", *FETCH_ORDER, "file"), ["url"], FETCH_ORDER
    ).select("capture_id", "file")


def _read_attempts(
    archive: DataFrame, attempts: DataFrame, load: KeyDistribution
) -> DataFrame:
    """Read the captures listed in ``attempts`` using file pruning. The result may include other captures."""
    if file_count(archive) > 1:
        files = [
            row.file
            for row in attempts.select("file").distinct().take(_MAX_NAMED_FILES + 1)
        ]
        if len(files) <= _MAX_NAMED_FILES:
            archive = archive.filter(F.col("file").isin(files))
    return prune_by_keys(
        ensure_parallelism(archive.drop("file"), "capture_id"), attempts, load
    )
