"""Ingests the ad queue incrementally in daily batches, with the store as the only state between runs."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermill.config import DEFAULT_API, AdApi
from offermill.crawl.ads import ad_url, embed_task_metadata, with_content
from offermill.crawl.outcomes import AD, log_outcomes
from offermill.crawl.responses import accepted, responses_by_day
from offermill.crawl.tasks import ADS, decode_tasks, read_pending_messages
from offermill.crawl.versions import unseen
from offermill.functions.dates import day_of, start_of_day
from offermill.functions.json import to_json_object
from offermill.operators.skew import lookup, measure_keys, prune_by_keys
from offermill.registry import job
from offermill.session import materialize, create_local_table
from offermill.sources.inputs import Data, Inputs
from offermill.sources.schemas import AD_VERSION_KEY
from offermill.sources.tables import new_batch_name
from offermill.sources.workspace import Workspace, to_dead_letters

RUNS_SCHEMA = (
    "run_day date, messages bigint, versions bigint, already_stored bigint, appended bigint, "
    "failed bigint, store_records bigint"
)

# Identifies an attempt to ingest one ad version on one day.
_ATTEMPT_KEY = ("day", "url", *AD_VERSION_KEY)


@job
def incremental_ingest(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    day: date | None = None,
    api: AdApi = DEFAULT_API
) -> DataFrame:
    """Ingest the new ads queued on one UTC ``day``, or backfill all queued days; return one row per daily run.

    A run reads only the captures fetched before its day ends. A failed version is dead-lettered
    and retried on the next day it is queued. A day can be rerun at any time, and appends only
    what is still missing. A backfill is equivalent to running the days in order, but reads the
    captures and the store only once. Each invalid task and each daily attempt at a version is logged.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    batch = new_batch_name()
    store = workspace.ads(inputs)
    captures = inputs.captures("api_ad_captures")
    messages = read_pending_messages(inputs, ADS)
    if day:
        start = start_of_day(day)
        end = start_of_day(day + timedelta(days=1))
        messages = messages.filter(
            (F.col("enqueued_at") >= start) & (F.col("enqueued_at") < end)
        )
        captures = captures.filter(F.col("fetched_at") < end)
    tasks = materialize(
        decode_tasks(messages).withColumns(
            {"day": day_of("enqueued_at"), "url": ad_url(api)}
        )
    )
    queued_versions = (
        accepted(tasks).groupBy(*_ATTEMPT_KEY).agg(F.count("*").alias("messages"))
    )
    stored = store.read().withColumn("url", ad_url(api))
    attempts = materialize(_build_attempts(tasks, queued_versions, captures, stored))
    run_report = _build_run_report(queued_versions, attempts, stored.count(), day)
    failures = [
        to_dead_letters(tasks, ADS, F.col("body")),
        to_dead_letters(attempts, ADS, to_json_object(*AD_VERSION_KEY, "day")),
    ]
    accepted_df = accepted(attempts)
    skipped_df = queued_versions.select(*_ATTEMPT_KEY).subtract(
        attempts.select(*_ATTEMPT_KEY)
    )
    outcomes = {"failures": failures, "skipped": skipped_df, "stored": accepted_df}
    write_log = partial(
        log_outcomes, workspace, "incremental_ingest", batch, category=AD, **outcomes
    )
    store.append(
        accepted_df,
        batch,
        after=[partial(workspace.reject_once, batch, *failures), write_log],
    )
    return run_report


def _build_attempts(
    tasks: DataFrame, queued_versions: DataFrame, captures: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each new version's daily attempts, with a ``doc`` or a failure ``reason``, through its first success."""
    distribution = measure_keys(tasks, ["url"])
    new_versions = unseen(queued_versions, stored, ("url", "list_time"), distribution)
    responses = responses_by_day(
        accepted(tasks),
        with_content(prune_by_keys(captures, tasks, distribution)),
        "content",
    )
    # A version has one row per day.
    first_success = F.min(F.when(F.col("reason").isNull(), F.col("day"))).over(
        Window.partitionBy(*AD_VERSION_KEY)
    )
    attempts = lookup(
        new_versions, responses, ["url", "day"], load=distribution
    ).withColumn("last_day", first_success)
    return embed_task_metadata(
        attempts.filter(F.col("day") <= F.coalesce("last_day", "day"))
    )


def _build_run_report(
    queued_versions: DataFrame,
    attempts: DataFrame,
    record_count: int,
    run_day: date | None,
) -> DataFrame:
    """Build daily run metrics from the store's initial ``record_count``. An explicit ``run_day`` always gets a row."""
    queue_counts = queued_versions.groupBy("day").agg(F.sum("messages"), F.count("*"))
    attempt_counts = attempts.groupBy("day").agg(F.count("doc"), F.count("reason"))
    daily_counts = queue_counts.join(attempt_counts, "day", "left").fillna(0).collect()
    if run_day and not daily_counts:
        daily_counts = [(run_day, 0, 0, 0, 0)]
    runs = []
    for day, messages, versions, appended, failed in sorted(daily_counts):
        record_count += appended
        runs.append(
            (
                day,
                messages,
                versions,
                versions - appended - failed,
                appended,
                failed,
                record_count,
            )
        )
    return create_local_table(queued_versions.sparkSession, runs, RUNS_SCHEMA)
