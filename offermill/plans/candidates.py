"""Single-step jobs from crawl candidates to stored offers: build URLs, deduplicate, fetch and append."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_API, DEFAULT_SITE, AdApi, ListingSite
from offermill.crawl import ads, sections
from offermill.crawl.listings import PAGE_FIELDS, TASK_FIELDS
from offermill.crawl.responses import (
    accepted,
    attach_responses,
    read_latest_captures,
    latest,
    timeout_reason,
)
from offermill.crawl.storing import store_ad_messages, store_listing_messages
from offermill.crawl.tasks import ADS, LISTINGS, decode_tasks, read_pending_messages
from offermill.crawl.versions import fetch_ads, unseen
from offermill.operators.records import labelled_union
from offermill.operators.skew import measure_keys, prune_by_keys
from offermill.registry import job
from offermill.session import materialize
from offermill.sources.inputs import Data, Inputs, read_captures, read_table
from offermill.sources.schemas import AD_VERSION_KEY, LISTING_VERSION_KEY
from offermill.sources.tables import new_batch_name
from offermill.sources.workspace import Workspace


@job
def probe_urls(
    spark: SparkSession, data: Data, *, api: AdApi = DEFAULT_API
) -> DataFrame:
    """List the initial request URL of every seed and API query, which a fetcher uses to start a crawl."""
    seeds = sections.seeds(read_table(spark, data, "start_url_lines"))
    queries = read_table(spark, data, "api_queries").distinct()
    urls_by_site = {
        "listing": seeds.select(sections.page_url(F.lit(0)).alias("url")),
        "ad": queries.select(ads.list_url(F.lit(1), api).alias("url")),
    }
    return labelled_union("site", urls_by_site)


@job
def detail_urls(
    spark: SparkSession,
    data: Data,
    *,
    site: ListingSite = DEFAULT_SITE,
    api: AdApi = DEFAULT_API
) -> DataFrame:
    """List the distinct detail URLs that the captured cards and the queued ad tasks point to."""
    cards = sections.extract_linked_cards(
        read_latest_captures(spark, data, "result_captures"), site
    )
    urls_by_site = {
        "listing": cards.select("url"),
        "ad": _read_pending_tasks(spark, data, ADS).select(
            ads.ad_url(api).alias("url")
        ),
    }
    return labelled_union("site", urls_by_site).distinct()


@job
def already_seen(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Report the cards and ad tasks that a crawl skips as already stored, and when each version was first stored."""
    cards = sections.extract_linked_cards(
        read_latest_captures(spark, data, "result_captures"), site
    )
    seen_by_site = {
        "listing": _summarise_sightings(
            cards, read_table(spark, data, "listing_store"), LISTING_VERSION_KEY
        ),
        "ad": _summarise_sightings(
            _read_pending_tasks(spark, data, ADS),
            read_table(spark, data, "ad_store"),
            AD_VERSION_KEY,
        ),
    }
    return labelled_union("site", seen_by_site)


@job
def ad_dedup(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate the ad queue to one row per version, with its first message ID and message count."""
    tasks_by_version = _read_pending_tasks(spark, data, ADS).groupBy(*AD_VERSION_KEY)
    return tasks_by_version.agg(
        F.min("message_id").alias("first_message_id"), F.count("*").alias("messages")
    )


@job
def new_ads(spark: SparkSession, data: Data) -> DataFrame:
    """List the queued ad tasks whose version is not yet in the ad store."""
    tasks = materialize(
        _read_pending_tasks(spark, data, ADS).select("message_id", *AD_VERSION_KEY)
    )
    return unseen(tasks, read_table(spark, data, "ad_store"), AD_VERSION_KEY)


@job
def response_lookup(spark: SparkSession, data: Data) -> DataFrame:
    """Join each queued listing task to its response status and body size, or the reason it has no response."""
    tasks = materialize(
        _read_pending_tasks(spark, data, LISTINGS).select("message_id", "url")
    )
    distribution = measure_keys(tasks, ["url"])
    captures = prune_by_keys(
        read_captures(spark, data, "detail_captures"), tasks, distribution
    )
    responses = latest(
        captures,
        "status",
        F.octet_length("body").alias("body_bytes"),
        timeout_reason().alias("reason"),
    )
    return attach_responses(tasks, responses, distribution).select(
        "message_id", "url", "status", "body_bytes", "reason"
    )


@job
def ad_key_stamp(
    spark: SparkSession, data: Data, *, api: AdApi = DEFAULT_API
) -> DataFrame:
    """Build the document for each queued ad version without writing it to the store."""
    versions = materialize(
        _read_pending_tasks(spark, data, ADS).select(*AD_VERSION_KEY).distinct()
    )
    fetched_ads = fetch_ads(versions, Inputs.of(spark, data), api)
    return accepted(fetched_ads).select(*AD_VERSION_KEY, "doc")


@job
def listing_append(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Process the listing queue as one batch without a streaming checkpoint; return the appended records."""
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    batch = new_batch_name()
    store_listing_messages(
        read_pending_messages(inputs, LISTINGS), batch, inputs, workspace, site
    )
    return (
        workspace.listings(inputs)
        .appended.read(batch)
        .select(*TASK_FIELDS, *PAGE_FIELDS)
    )


@job
def ad_append(
    spark: SparkSession, data: Data, out: str | None = None, *, api: AdApi = DEFAULT_API
) -> DataFrame:
    """Process the ad queue as one batch without a streaming checkpoint; return the appended documents."""
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    batch = new_batch_name()
    store_ad_messages(read_pending_messages(inputs, ADS), batch, inputs, workspace, api)
    return workspace.ads(inputs).appended.read(batch).select(*AD_VERSION_KEY, "doc")


def _summarise_sightings(
    candidates: DataFrame, store: DataFrame, version_key: tuple[str, str]
) -> DataFrame:
    union_df = store.select(*version_key, "stored_at").unionByName(
        candidates.select(*version_key), allowMissingColumns=True
    )
    version_stats = union_df.groupBy(*version_key).agg(
        F.count_if(F.col("stored_at").isNull()).alias("sightings"),
        F.min("stored_at").alias("first_stored_at"),
    )
    seen_df = version_stats.filter(
        (F.col("sightings") > 0) & F.col("first_stored_at").isNotNull()
    )
    offer_id, version = (F.col(name).cast("string") for name in version_key)
    return seen_df.select(
        offer_id.alias("offer_id"),
        version.alias("offer_version"),
        "sightings",
        "first_stored_at",
    )


def _read_pending_tasks(spark: SparkSession, data: Data, queue: str) -> DataFrame:
    return accepted(decode_tasks(read_pending_messages(Inputs.of(spark, data), queue)))
