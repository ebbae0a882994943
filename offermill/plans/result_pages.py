"""Standalone jobs for each stage from seed files to listing queue, for inspecting a crawl or feeding a fetcher."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_SITE, ListingSite
from offermill.crawl import sections
from offermill.crawl.listings import TASK_FIELDS
from offermill.crawl.responses import accepted, read_latest_captures
from offermill.crawl.tasks import LISTINGS
from offermill.crawl.versions import unseen, filter_unstored
from offermill.crawl.walks import SectionCrawl, probed_seeds
from offermill.functions.json import to_json_object
from offermill.registry import job
from offermill.session import materialize
from offermill.sources.inputs import Data, Inputs, read_table
from offermill.sources.schemas import LISTING_VERSION_KEY
from offermill.sources.tables import new_batch_name
from offermill.sources.workspace import Workspace


@job
def seed_scan(spark: SparkSession, data: Data) -> DataFrame:
    """List the URLs in the seed files with the number of lines each appears on."""
    return sections.seeds(read_table(spark, data, "start_url_lines"))


@job
def max_page(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Extract each seed's last page number from its first page's pagination, or report the failure reason."""
    return probed_seeds(Inputs.of(spark, data), site).select(
        "seed_url", "probe_url", "max_page", "reason"
    )


@job
def page_frontier(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """List the distinct result pages reachable from the seeds."""
    pages = sections.explode_section_pages(probed_seeds(Inputs.of(spark, data), site))
    return pages.select("seed_url", "page", F.col("url").alias("page_url"))


@job
def category_from_url(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Tag each captured result page with the property category derived from its URL."""
    pages = read_table(spark, data, "result_captures").select("url").distinct()
    return sections.with_category(pages, site).withColumnRenamed("url", "page_url")


@job
def empty_page_filter(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """List the fetched result pages and their card counts, excluding pages with the no-results marker."""
    pages = accepted(
        sections.result_pages(
            read_latest_captures(spark, data, "result_captures"), site
        )
    )
    return pages.filter(~F.col("is_empty")).select(
        F.col("url").alias("page_url"), F.size("cards").alias("cards")
    )


@job
def card_explode(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Explode result pages into one row per card, with its document position, listing URL and unparsed date."""
    cards = sections.extract_cards(
        read_latest_captures(spark, data, "result_captures"), site
    )
    return cards.select("page_url", "pos", "href", "url", "published_date")


@job
def new_listings(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """List the cards whose version is not in the listing store, including duplicates."""
    cards = materialize(
        sections.extract_linked_cards(
            read_latest_captures(spark, data, "result_captures"), site
        )
    )
    return unseen(cards, read_table(spark, data, "listing_store"), LISTING_VERSION_KEY)


@job
def task_publish(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Enqueue one listing task per new version directly from the seeds and return the message bodies.

    This bypasses the page queue and is intended for backfills whose result pages have all been fetched.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    batch = new_batch_name()
    crawl = SectionCrawl(inputs, site)
    new_versions = filter_unstored(crawl.versions(workspace.listings(inputs).read()))
    workspace.reject(batch, *crawl.failures())
    queue = workspace.queue(LISTINGS)
    queue.append(new_versions.select(to_json_object(*TASK_FIELDS).alias("body")), batch)
    return queue.read(batch)
