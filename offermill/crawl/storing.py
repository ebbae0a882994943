"""Idempotent batch handlers for the queue workers.

Every write is tagged with the batch name and skipped if that name already exists. Writes run concurrently,
but the one that marks the batch as stored commits last. A batch can therefore be replayed after an
interruption at any point without losing or duplicating a task, record, dead letter or log entry.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.config import AdApi, ListingSite
from offermill.crawl import sections
from offermill.crawl.ads import ad_url
from offermill.crawl.listings import TASK_FIELDS
from offermill.crawl.outcomes import AD, UNKNOWN, log_outcomes
from offermill.crawl.responses import (
    accepted,
    attach_responses,
    read_requested_captures,
)
from offermill.crawl.tasks import ADS, LISTINGS, PAGES, decode_tasks
from offermill.crawl.versions import (
    fetch_ads,
    fetch_listings,
    attach_fetch_results,
    mark_stored,
    new_versions,
    filter_unstored,
)
from offermill.crawl.walks import card_failures
from offermill.functions.columns import total_size
from offermill.functions.json import to_json_object
from offermill.operators.skew import measure_keys, materialize_and_measure
from offermill.session import run_concurrently, materialize, run_with_metrics
from offermill.sources.inputs import Inputs
from offermill.sources.schemas import AD_VERSION_KEY, LISTING_VERSION_KEY
from offermill.sources.stores import OfferStore
from offermill.sources.workspace import Workspace, to_dead_letters


def queue_new_cards(
    messages: DataFrame,
    batch: str,
    inputs: Inputs,
    workspace: Workspace,
    site: ListingSite,
) -> None:
    """Enqueue a listing task for each unstored card on the pages referenced by ``messages``.

    Each task also records its source message ID and card position.
    """
    queue = workspace.queue(LISTINGS)
    if queue.has(batch):
        return
    requests = sections.with_category(
        messages.select("message_id", F.col("body").alias("url")), site
    )
    load = measure_keys(requests, ["url"])
    responses = sections.result_pages(
        read_requested_captures(inputs, "result_captures", requests, load), site
    )
    pages, metrics = run_with_metrics(
        attach_responses(requests, responses, load),
        materialize,
        cards=total_size("cards"),
    )
    cards = sections.explode_cards(pages, site)
    failures = [to_dead_letters(pages, PAGES, F.col("url")), card_failures(cards)]
    valid_cards = accepted(cards).select(*TASK_FIELDS, "message_id", "pos")
    stored = workspace.listings(inputs).versions_around(valid_cards)
    url_distribution = measure_keys(valid_cards, ["url"], metrics["cards"])
    flagged = materialize(
        mark_stored(valid_cards, stored, LISTING_VERSION_KEY, url_distribution)
    )
    write_dead_letters = partial(workspace.reject, batch, *failures)
    write_log = partial(
        log_outcomes,
        workspace,
        PAGES,
        batch,
        failures=failures,
        skipped=flagged.filter("is_stored"),
    )
    queue.append(
        filter_unstored(flagged).select(
            to_json_object(*valid_cards.columns).alias("body")
        ),
        batch,
        after=[write_dead_letters, write_log],
    )


def store_listing_messages(
    messages: DataFrame,
    batch: str,
    inputs: Inputs,
    workspace: Workspace,
    site: ListingSite,
) -> None:
    """Store each new listing version in ``messages`` exactly once, dead-letter failures and log all outcomes."""
    fetch = partial(fetch_listings, inputs=inputs, site=site)
    category = F.min("real_estate_type").alias("real_estate_type")
    tasks = decode_tasks(messages)
    store = workspace.listings(inputs)
    _store(
        LISTINGS, tasks, batch, workspace, store, LISTING_VERSION_KEY, fetch, category
    )


def store_ad_messages(
    messages: DataFrame, batch: str, inputs: Inputs, workspace: Workspace, api: AdApi
) -> None:
    """Store each new ad version in ``messages`` exactly once, dead-letter failures and log all outcomes."""
    tasks = decode_tasks(messages).withColumn("url", ad_url(api))
    _store(
        ADS,
        tasks,
        batch,
        workspace,
        workspace.ads(inputs),
        AD_VERSION_KEY,
        partial(fetch_ads, inputs=inputs, api=api),
    )


def _store(
    queue: str,
    decoded: DataFrame,
    batch: str,
    workspace: Workspace,
    store: OfferStore,
    version_key: tuple[str, str],
    fetch: Callable[..., DataFrame],
    *agg_exprs: Column,
) -> None:
    if store.appended.has(batch):
        return
    tasks, load = materialize_and_measure(
        decoded.withColumn("task_no", F.monotonically_increasing_id()), version_key[:1]
    )
    # Attribute each new version to one task with the record's category. Other valid tasks count as skipped.
    task_order = F.struct(
        F.col("real_estate_type").isNull(), "real_estate_type", "task_no"
    )
    storing_task = F.min(task_order)["task_no"].alias("storing_task")
    valid = accepted(tasks)
    unstored = new_versions(
        valid,
        store.versions_around(valid),
        version_key,
        storing_task,
        *agg_exprs,
        load=load,
    )
    fetched = materialize(fetch(materialize(unstored), most_tasks=load.rows))
    records = accepted(fetched)
    write_log = partial(
        log_outcomes,
        workspace,
        queue,
        batch,
        stored=records,
        category=AD if queue == ADS else UNKNOWN,
    )

    def write_outcomes() -> None:
        task_results = materialize(
            attach_fetch_results(tasks, fetched, version_key, load, "storing_task")
        )
        failures = to_dead_letters(task_results, queue, F.col("body"))
        skipped = accepted(task_results).filter(
            ~F.col("task_no").eqNullSafe(F.col("storing_task"))
        )
        write_dead_letters = partial(workspace.reject, batch, failures)
        run_concurrently(
            workspace.spark,
            write_dead_letters,
            partial(write_log, failures=[failures], skipped=skipped),
        )

    store.append(records, batch, after=[write_outcomes])
