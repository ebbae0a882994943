"""Batch jobs for pending and rejected messages: outcome logging, dead-letter replay and the fetch backlog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_API, DEFAULT_SITE, AdApi, ListingSite
from offermill.crawl.listings import TASK_FIELDS
from offermill.crawl.outcomes import AD, log_outcomes
from offermill.crawl.responses import accepted, latest, timeout_reason
from offermill.crawl.tasks import ADS, LISTINGS, PAGES, read_pending_messages
from offermill.crawl.triage import CAPTURE_TABLES, TARGET_KEY, TASK_VERSION_KEY, Triage
from offermill.crawl.versions import fetch_ads, fetch_listings, filter_unstored
from offermill.functions import log_text
from offermill.operators.ordered import with_window_columns, position
from offermill.operators.records import keep_last, labelled_union
from offermill.operators.skew import lookup
from offermill.registry import job
from offermill.session import run_concurrently, materialize, create_local_table
from offermill.sources.inputs import Data, Inputs
from offermill.sources.schemas import AD_VERSION_KEY, FETCH_ORDER, LISTING_VERSION_KEY
from offermill.sources.tables import new_batch_name
from offermill.sources.workspace import Workspace, to_dead_letters

OUTCOME_TOTALS_SCHEMA = "queue_name string, outcome string, messages bigint"


@job
def outcome_log(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
    api: AdApi = DEFAULT_API,
) -> DataFrame:
    """Determine the outcome of each listing and ad message and log it in the format the reports read.

    Among messages that could store the same version, the one with the lowest ID counts as fetched and the rest
    as already stored. Totals per outcome are written to a table. Only the input stores are checked, so the
    result is the same before and after the workers run.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    triage = Triage(
        read_pending_messages(inputs, LISTINGS, ADS), inputs, None, site, api
    )
    first_ids = (
        accepted(triage.tasks)
        .groupBy(*TASK_VERSION_KEY)
        .agg(F.min("message_id").alias("first_id"))
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), log_text.FAILED)
        .when(
            F.col("is_stored") | (F.col("message_id") > F.col("first_id")),
            log_text.ALREADY_STORED,
        )
        .otherwise(log_text.FETCHED)
    )
    results = lookup(
        triage.judged((LISTINGS, ADS)), first_ids, TASK_VERSION_KEY, "left", triage.load
    )
    category = F.coalesce("real_estate_type", "queue_name")
    line = log_text.format_line(F.col("enqueued_at"), category, outcome, F.col("url"))
    outcomes = materialize(
        results.select(
            "message_id",
            "queue_name",
            "url",
            outcome.alias("outcome"),
            "reason",
            line.alias("line"),
        )
    )
    log_table = workspace.table("logs", "line string", "text")
    batch = new_batch_name()
    count_exprs = {
        f"{queue}/{status}": F.count_if(
            (F.col("queue_name") == queue) & (F.col("outcome") == status)
        )
        for queue in (LISTINGS, ADS)
        for status in log_text.STATUS_COLUMNS
    }
    log_table.append(
        outcomes.sortWithinPartitions("message_id"), batch, totals=count_exprs
    )
    totals = [
        (*name.split("/"), count)
        for name, count in log_table.totals(batch).items()
        if count
    ]
    workspace.snapshot("outcome_totals").replace(
        create_local_table(spark, totals, OUTCOME_TOTALS_SCHEMA).coalesce(1)
    )
    return outcomes.drop("line")


@job
def dead_letter_replay(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
    api: AdApi = DEFAULT_API,
) -> DataFrame:
    """Retry each distinct dead letter in the input table, write the recovered records and return the outcomes.

    Recovered listings and ads are stored once per version. Recovered pages are requeued on the page queue.
    Failures become new dead letters, now with a failure reason. A rerun adds only log lines: every run writes
    one per version it stores and one per dead letter that fails or is already stored.
    Use ``crawl_recovery`` to replay dead letters written by this library's own jobs.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    batch = new_batch_name()
    dead_letters = (
        inputs.table("dead_letters")
        .groupBy("queue_name", "body")
        .agg(
            F.count("*").alias("rejections"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
    )
    triage = Triage(dead_letters, inputs, workspace, site, api)
    tasks = materialize(triage.with_stored())
    pending = {
        queue: filter_unstored(accepted(tasks)).filter(F.col("queue_name") == queue)
        for queue in (LISTINGS, ADS)
    }
    listings = keep_last(
        pending[LISTINGS].select(*TASK_FIELDS),
        LISTING_VERSION_KEY,
        ["real_estate_type"],
    )
    ads = pending[ADS].select(*AD_VERSION_KEY).distinct()
    fetched_listings, fetched_ads = run_concurrently(
        spark,
        lambda: materialize(fetch_listings(materialize(listings), inputs, site)),
        lambda: materialize(fetch_ads(materialize(ads), inputs, api)),
    )
    fetched_by_queue = {LISTINGS: fetched_listings, ADS: fetched_ads}
    fetch_statuses = {
        queue: df.select("url", "reason").distinct()
        for queue, df in fetched_by_queue.items()
    }
    fetch_statuses[PAGES] = latest(
        triage.latest_captures(PAGES), timeout_reason().alias("reason")
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), "failed")
        .when(F.col("is_stored"), "already_stored")
        .otherwise("recovered")
    )
    results = materialize(
        triage.with_verdicts(tasks, fetch_statuses).withColumn("outcome", outcome)
    )

    _report_replay(
        workspace, batch, results, accepted(fetched_listings), accepted(fetched_ads)
    )
    pages = accepted(results).filter(F.col("queue_name") == PAGES)
    # Name the batch by content hash so the append is idempotent when the same dead letters are replayed.
    digest = pages.agg(
        F.hex(F.bit_xor(F.xxhash64("body", "last_rejected_at")))
    ).first()[0]
    workspace.queue(PAGES).append(pages, f"replay-{digest}")
    workspace.listings(inputs).append(accepted(fetched_listings), batch)
    workspace.ads(inputs).append(accepted(fetched_ads), batch)
    return results.select(*dead_letters.columns, "outcome", "reason")


@job
def fetch_backlog(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
    api: AdApi = DEFAULT_API,
) -> DataFrame:
    """Write the URLs for which pending tasks still need a response, partitioned by queue.

    URLs are ranked by fewest attempts, then by longest wait.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    triage = Triage(
        read_pending_messages(inputs, *CAPTURE_TABLES), inputs, workspace, site, api
    )
    required_urls = (
        accepted(triage.with_stored())
        .filter(~F.col("is_stored"))
        .groupBy(*TARGET_KEY)
        .agg(F.count("*").alias("tasks"), F.min("enqueued_at").alias("waiting_since"))
    )
    captures = labelled_union(
        "queue_name", {queue: triage.captures(queue) for queue in CAPTURE_TABLES}
    )
    attempts = captures.select(
        *TARGET_KEY, *FETCH_ORDER, F.col("body").isNotNull().alias("is_answered")
    )
    latest_attempts = keep_last(
        attempts, TARGET_KEY, FETCH_ORDER, F.count("*").alias("attempts")
    )
    url_statuses = required_urls.join(latest_attempts, TARGET_KEY, "left").fillna(
        {"is_answered": False, "attempts": 0}
    )
    backlog = materialize(
        url_statuses.filter(~F.col("is_answered")).select(
            *required_urls.columns, "attempts"
        )
    )
    order_by = ["attempts", "waiting_since", "url"]
    ranked = with_window_columns(
        backlog, ["queue_name"], order_by, {"fetch_order": position()}
    )
    return workspace.snapshot("fetch_lists").replace(
        ranked, partition_by=["queue_name"]
    )


def _report_replay(
    workspace: Workspace,
    batch: str,
    results: DataFrame,
    listings: DataFrame,
    ads: DataFrame,
) -> None:
    """Write the dead letters and log lines for a replay that is about to store the given listings and ads."""
    category = F.when(F.col("queue_name") == ADS, AD).otherwise(
        F.col("real_estate_type")
    )
    messages = results.withColumn("real_estate_type", category)
    failures = to_dead_letters(messages, F.col("queue_name"), F.col("body"))
    stored = listings.select("url", "real_estate_type").union(
        ads.select("url", F.lit(AD))
    )
    outcomes = {
        "failures": [failures],
        "skipped": accepted(messages).filter("is_stored"),
        "stored": stored,
    }
    write_log = partial(
        log_outcomes, workspace, "dead_letter_replay", batch, **outcomes
    )
    run_concurrently(
        workspace.spark, partial(workspace.reject_once, batch, failures), write_log
    )
