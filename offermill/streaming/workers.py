"""Streaming workers that drain the task queues.

A worker reads the queue messages table or, with ``from_folder``, the file-based queue written by
the upstream stage. Failed tasks are dead-lettered and never stop the worker. Each worker logs
its outcomes under the name of its queue.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_API, DEFAULT_SITE, AdApi, ListingSite
from offermill.crawl.ads import extract_document_metadata
from offermill.crawl.listings import PAGE_FIELDS, TASK_FIELDS
from offermill.crawl.outcomes import batch_totals
from offermill.crawl.responses import accepted
from offermill.crawl.storing import (
    queue_new_cards,
    store_ad_messages,
    store_listing_messages,
)
from offermill.crawl.tasks import ADS, LISTINGS, PAGES, decode_tasks
from offermill.crawl.triage import Triage
from offermill.functions.columns import map_lookup
from offermill.functions.log_text import STATUS_COLUMNS
from offermill.operators.fanout import file_count
from offermill.operators.records import keep_first
from offermill.plans.api_crawl import api_ad_producer
from offermill.plans.html_crawl import seed_page_producer
from offermill.plans.logs import crawl_report
from offermill.registry import job
from offermill.session import run_concurrently, materialize
from offermill.sources.inputs import Data, Inputs, Pace
from offermill.sources.schemas import LISTING_VERSION_KEY, STORE_ORDER
from offermill.sources.workspace import Workspace, to_dead_letters
from offermill.streaming.runner import BatchHandler, run_micro_batches, receive

MESSAGES = "message_id bigint, queue_name string, body string"
QUEUED_CARDS = "message_id bigint, pos int, url string, published_date string, real_estate_type string"


@job
def result_page_worker(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
    from_folder: bool = False,
    stop_before_commit: bool = False,
) -> DataFrame:
    """Drain the page queue, enqueue a listing task for each card not yet stored, and return all enqueued tasks."""
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    handler = partial(queue_new_cards, inputs=inputs, workspace=workspace, site=site)
    _run_queue_worker(
        PAGES, handler, inputs, workspace, from_folder, stop_before_commit
    )
    tasks = workspace.queue(LISTINGS).read()
    return tasks.select(F.from_json("body", QUEUED_CARDS).alias("task")).select(
        "task.*"
    )


@job
def listing_detail_worker(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
    from_folder: bool = False,
    stop_before_commit: bool = False,
) -> DataFrame:
    """Drain the listing queue, store each valid new version once, and return all appended records."""
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    handler = partial(
        store_listing_messages, inputs=inputs, workspace=workspace, site=site
    )
    _run_queue_worker(
        LISTINGS, handler, inputs, workspace, from_folder, stop_before_commit
    )
    return workspace.listings(inputs).appended.read().select(*TASK_FIELDS, *PAGE_FIELDS)


@job
def ad_detail_worker(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    api: AdApi = DEFAULT_API,
    from_folder: bool = False,
    stop_before_commit: bool = False,
) -> DataFrame:
    """Drain the ad queue, store each new version once with its task metadata, and return all appended documents."""
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    handler = partial(store_ad_messages, inputs=inputs, workspace=workspace, api=api)
    _run_queue_worker(ADS, handler, inputs, workspace, from_folder, stop_before_commit)
    return extract_document_metadata(workspace.ads(inputs).appended.read())


@job
def staged_crawl_restart(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
) -> DataFrame:
    """Run the three-stage HTML crawl as a recovery test, stopping and restarting each worker once.

    The stages share only file-based queues and tables. The result has one row per new version; ``records``
    above 1 means that the file system does not provide the guarantees that the workers rely on.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    seed_page_producer(spark, inputs, workspace.root, site=site)
    for queue, worker in (
        (PAGES, result_page_worker),
        (LISTINGS, listing_detail_worker),
    ):
        # Split the input into two batches so that the restart has both a batch to replay and unprocessed input.
        rate_limited_inputs = inputs.paced(
            Pace(math.ceil(file_count(workspace.queue(queue).read()) / 2))
        )
        worker(
            spark,
            rate_limited_inputs,
            workspace.root,
            site=site,
            from_folder=True,
            stop_before_commit=True,
        )
        worker(spark, rate_limited_inputs, workspace.root, site=site, from_folder=True)
    detail_cols = ("title", "price", "area")
    appended = (
        workspace.listings(inputs)
        .appended.read()
        .select(*LISTING_VERSION_KEY, *STORE_ORDER, *detail_cols)
    )
    versions = keep_first(
        appended, LISTING_VERSION_KEY, STORE_ORDER, F.count("*").alias("records")
    )
    return versions.select(*LISTING_VERSION_KEY, "records", *detail_cols)


@job
def logged_crawl(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
    api: AdApi = DEFAULT_API,
    drill: bool = False,
) -> DataFrame:
    """Crawl both sites with producers and workers, and build a report from the worker logs.

    Returns one row per worker and category. ``appended`` counts all records in the worker's store, so a log
    is complete if its ``fetch_raw`` sums to that. If ``drill`` is set, each worker is stopped and restarted once.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    seed_page_producer(spark, inputs, workspace.root, site=site)
    api_ad_producer(spark, inputs, workspace.root, api=api)
    for worker in (
        partial(result_page_worker, site=site),
        partial(listing_detail_worker, site=site),
        partial(ad_detail_worker, api=api),
    ):
        if drill:
            worker(
                spark, inputs, workspace.root, from_folder=True, stop_before_commit=True
            )
        worker(spark, inputs, workspace.root, from_folder=True)

    stores = {LISTINGS: workspace.listings(inputs), ADS: workspace.ads(inputs)}
    appended_counts = {PAGES: 0} | {
        queue: store.appended.read().count() for queue, store in stores.items()
    }
    count_cols = list(STATUS_COLUMNS.values())
    report = crawl_report(spark, inputs, workspace.root, from_folder=True).filter(
        F.col("log_id").isin(*appended_counts)
    )
    return report.fillna(0, count_cols).select(
        F.col("log_id").alias("worker"),
        "real_estate_type",
        *count_cols,
        sum(map(F.col, count_cols)).alias("n_lines"),
        map_lookup(F.col("log_id"), appended_counts).cast("bigint").alias("appended"),
    )


@job
def worker_totals(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
    api: AdApi = DEFAULT_API,
    from_folder: bool = False,
) -> DataFrame:
    """Drain the listing and ad queues concurrently, and return stored, skipped and failed task counts per worker.

    The counts cover all runs in the workspace. They are collected at write time, so the logs are not rescanned.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    workers = partial(listing_detail_worker, site=site), partial(
        ad_detail_worker, api=api
    )
    run_concurrently(
        spark,
        *(
            partial(worker, spark, inputs, workspace.root, from_folder=from_folder)
            for worker in workers
        ),
    )
    batches = (
        batch_totals(workspace)
        .withColumnRenamed("log_id", "worker")
        .filter(F.col("worker").isin(LISTINGS, ADS))
    )
    count_cols = STATUS_COLUMNS.values()
    totals = batches.groupBy("worker").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return totals.filter(sum(map(F.col, count_cols)) > 0)


@job
def task_stream_drain(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Decode and validate each pending message of the three queues once, and return all tasks decoded so far."""
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    tasks = decode_tasks(inputs.stream("queue_messages")).drop("enqueued_at", "body")
    table = workspace.table("decoded_tasks", tasks.schema.toDDL())
    run_micro_batches(
        tasks,
        workspace.checkpoint("decoded_tasks"),
        partial(receive, table, keys=["message_id"]),
        inputs.pace,
    )
    return table.read()


@job
def dead_letter_route(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
    api: AdApi = DEFAULT_API,
    stop_before_commit: bool = False,
) -> DataFrame:
    """Split the messages of all queues into dead letters, with their failure reason, and messages that would succeed.

    Each message is written to exactly one of the two tables. Returns only the dead letters written by this router.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    passed_table = workspace.table("passed_messages", f"{MESSAGES}, is_stored boolean")

    def route_batch(messages: DataFrame, batch: str) -> None:
        classified = materialize(
            Triage(messages, inputs, workspace, site, api).judged()
        )
        workspace.reject(
            batch, to_dead_letters(classified, F.col("queue_name"), F.col("body"))
        )
        passed_table.append(accepted(classified), batch)

    _drain_messages(
        inputs.stream("queue_messages"),
        "router",
        route_batch,
        workspace,
        inputs.pace,
        stop_before_commit,
    )
    routed_batches = passed_table.batches()
    return (
        workspace.dead_letters()
        .read(*routed_batches)
        .filter(F.lit(bool(routed_batches)))
        .drop("rejected_at")
    )


def _run_queue_worker(
    queue: str,
    handler: BatchHandler,
    inputs: Inputs,
    workspace: Workspace,
    from_folder: bool,
    stop_before_commit: bool,
) -> None:
    if not from_folder:
        messages = inputs.stream("queue_messages").filter(F.col("queue_name") == queue)
        _drain_messages(
            messages,
            f"{queue}_worker",
            handler,
            workspace,
            inputs.pace,
            stop_before_commit,
        )
        return
    # A file-based queue delivers each line once, so its tasks need no IDs for deduplication.
    lines = workspace.queue(queue).stream(inputs.pace.files_per_batch)
    tasks = lines.withColumns(
        {"message_id": F.lit(None).cast("bigint"), "queue_name": F.lit(queue)}
    )
    checkpoint = workspace.checkpoint(f"{queue}_folder_worker")
    run_micro_batches(
        tasks, checkpoint, handler, inputs.pace, stop_before_commit=stop_before_commit
    )


def _drain_messages(
    messages: DataFrame,
    consumer: str,
    handler: BatchHandler,
    workspace: Workspace,
    trigger_config: Pace,
    stop_before_commit: bool,
) -> None:
    """Drain a stream of messages, deduplicating redeliveries so that each ``message_id`` is processed once."""
    inbox = workspace.table(f"inboxes/{consumer}", MESSAGES)

    def process_new_messages(batch_df: DataFrame, batch: str) -> None:
        handler(receive(inbox, batch_df, batch, ["message_id"]), batch)

    checkpoint = workspace.checkpoint(consumer)
    run_micro_batches(
        messages,
        checkpoint,
        process_new_messages,
        trigger_config,
        stop_before_commit=stop_before_commit,
    )
