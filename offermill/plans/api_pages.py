"""Single-step jobs over the API's list pages and ad responses, for inspecting a crawl or feeding a fetcher."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_API, AdApi
from offermill.crawl import ads
from offermill.crawl.responses import (
    accepted,
    read_latest_captures,
    read_requested_captures,
)
from offermill.crawl.walks import query_failures
from offermill.operators.records import keep_last
from offermill.registry import job
from offermill.session import materialize
from offermill.sources.inputs import Data, Inputs
from offermill.sources.schemas import AD_VERSION_KEY, FETCH_ORDER
from offermill.sources.tables import new_batch_name
from offermill.sources.workspace import Workspace


@job
def api_page_scan(spark: SparkSession, data: Data) -> DataFrame:
    """Parse each captured list page into its reported total and ad count, or a rejection reason."""
    return ads.parse_list_totals(read_latest_captures(spark, data, "api_list_captures"))


@job
def offset_frontier(
    spark: SparkSession, data: Data, out: str | None = None, *, api: AdApi = DEFAULT_API
) -> DataFrame:
    """Generate page requests from each query's reported total; queries without a total are dead-lettered."""
    inputs = Inputs.of(spark, data)
    queries = inputs.table("api_queries")
    totals = ads.parse_list_totals(
        read_requested_captures(
            inputs, "api_list_captures", ads.with_probe_url(queries, api)
        )
    )
    probed_queries = materialize(ads.probe_queries(queries, totals, api))
    Workspace(spark, out).reject_once(new_batch_name(), query_failures(probed_queries))
    offset = ads.page_offset(F.col("page"), api).alias("page_offset")
    return ads.explode_query_pages(probed_queries, api).select(
        *ads.QUERY_KEY, "page", offset, "url"
    )


@job
def ad_explode(spark: SparkSession, data: Data) -> DataFrame:
    """Explode the captured list pages into one row per valid entry, with its ad version key."""
    entries = ads.explode_entries(
        ads.list_pages(read_latest_captures(spark, data, "api_list_captures"))
    )
    return accepted(entries).select("page_url", "pos", *AD_VERSION_KEY)


@job
def status_gate(spark: SparkSession, data: Data) -> DataFrame:
    """Validate that each ad's latest response is a single JSON object with HTTP 200, or give a rejection reason."""
    validated_ads = ads.validate_ads(
        read_latest_captures(spark, data, "api_ad_captures")
    )
    latest_results = keep_last(
        validated_ads.select("url", *FETCH_ORDER, "status", "reason"),
        ["url"],
        FETCH_ORDER,
    )
    return latest_results.drop("fetched_at")
