"""Crawl audits that detect missed offers, redundant fetches and selector drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermill.config import DEFAULT_API, DEFAULT_SITE, AdApi, ListingSite
from offermill.crawl.ads import QUERY_KEY
from offermill.crawl.listings import DETAIL_ELEMENTS, get_rejection_reasons
from offermill.crawl.responses import (
    accepted,
    attach_responses,
    read_latest_captures,
    latest,
    parse_pages,
)
from offermill.crawl.sections import explode_cards, extract_linked_cards, split_page_url
from offermill.crawl.versions import unseen
from offermill.crawl.walks import ListCrawl, SectionCrawl
from offermill.functions.dates import day_of
from offermill.functions.html import Selector
from offermill.functions.offers import publication_day
from offermill.operators.graph import breadth_first
from offermill.operators.records import keep_last
from offermill.operators.skew import lookup, measure_keys, prune_by_keys
from offermill.registry import job
from offermill.session import materialize
from offermill.sources.inputs import Data, Inputs, read_captures, read_table
from offermill.sources.schemas import LISTING_VERSION_KEY, STORE_ORDER


@job
def crawl_funnel(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Compute funnel counts per seed for every crawl stage, from result pages to storable new versions."""
    inputs = Inputs.of(spark, data)
    crawl = SectionCrawl(inputs, site)
    is_valid = F.col("reason").isNull()
    page_counts = crawl.pages.groupBy("seed_url").agg(
        F.count("*").alias("pages"),
        F.count("reason").alias("failed_pages"),
        F.count_if(is_valid & F.col("is_empty")).alias("empty_pages"),
        F.sum(F.when(is_valid, F.array_size("cards"))).alias("cards"),
    )
    versions = materialize(
        accepted(crawl.cards).select("seed_url", *LISTING_VERSION_KEY).distinct()
    )
    distribution = measure_keys(versions, ["url"])
    new_versions = materialize(
        unseen(
            versions, inputs.table("listing_store"), LISTING_VERSION_KEY, distribution
        )
    )
    responses = get_rejection_reasons(
        prune_by_keys(inputs.captures("detail_captures"), new_versions, distribution),
        site,
    )
    version_counts = versions.groupBy("seed_url").agg(F.count("*").alias("versions"))
    new_version_counts = (
        attach_responses(new_versions, responses, distribution)
        .groupBy("seed_url")
        .agg(F.count("*").alias("new_versions"), F.count_if(is_valid).alias("storable"))
    )
    funnel = crawl.seeds.select("seed_url")
    for stage_counts in (page_counts, version_counts, new_version_counts):
        funnel = funnel.join(stage_counts, "seed_url", "left")
    return funnel.fillna(0)


@job
def api_pagination_audit(
    spark: SparkSession, data: Data, *, api: AdApi = DEFAULT_API
) -> DataFrame:
    """Reconcile each query's reported total with the ads returned by its pages.

    Ads posted during the crawl shift the offsets, which shows up as drift, overlap and shortfall.
    """
    crawl = ListCrawl(Inputs.of(spark, data), api)
    page_stats = crawl.pages.groupBy(*QUERY_KEY).agg(
        F.max("total").alias("total"),
        F.count("*").alias("pages"),
        F.count("reason").alias("failed_pages"),
        F.try_subtract(F.max("page_total"), F.min("page_total")).alias("total_drift"),
    )
    ads = (
        accepted(crawl.entries)
        .groupBy(*QUERY_KEY, "list_id")
        .agg(
            F.count("*").alias("tasks"),
            (F.min("page") < F.max("page")).alias("overlaps"),
        )
    )
    ad_counts = ads.groupBy(*QUERY_KEY).agg(
        F.sum("tasks").alias("tasks"),
        F.count("*").alias("distinct_ads"),
        F.count_if("overlaps").alias("overlapping_ads"),
    )
    audit = page_stats.join(ad_counts, list(QUERY_KEY), "left").fillna(
        0, ["tasks", "distinct_ads", "overlapping_ads"]
    )
    return audit.withColumn("shortfall", F.col("total") - F.col("distinct_ads"))


@job
def result_page_overlap(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """For each result page, count the versions new to its section and those shared with other sections.

    A page whose versions all appear on earlier pages of its section is redundant and need not be fetched.
    """
    cards = extract_linked_cards(
        read_latest_captures(spark, data, "result_captures"), site
    )
    page_key = ["page_url", "seed_url", "page"]
    paged_cards = cards.withColumns(split_page_url(F.col("page_url"))).filter(
        F.col("page").isNotNull()
    )
    occurrences = materialize(
        paged_cards.select(
            *page_key, F.struct(*LISTING_VERSION_KEY).alias("version")
        ).distinct()
    )
    distribution = measure_keys(occurrences, ["version"])
    first_pages = occurrences.groupBy("version", "seed_url").agg(
        F.min("page").alias("first_page")
    )
    shared_flags = occurrences.groupBy("version").agg(
        (F.min("seed_url") < F.max("seed_url")).alias("is_shared")
    )
    joined_df = lookup(
        lookup(occurrences, first_pages, ["version", "seed_url"], load=distribution),
        shared_flags,
        ["version"],
        load=distribution,
    )
    counts = joined_df.groupBy(*page_key).agg(
        F.count("*").alias("versions"),
        F.count_if(F.col("page") == F.col("first_page")).alias("first_shown"),
        F.count_if("is_shared").alias("shared"),
    )
    return counts.withColumn("redundant", F.col("first_shown") == 0)


@job
def selector_health(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Compare each selector's daily hit rate with that of all earlier days to detect markup changes."""
    presence_profile = {
        name: Selector(selector.tag, selector.css_class, having=selector.having)
        for name, selector in site.profile(*DETAIL_ELEMENTS).items()
    }
    captures = read_captures(spark, data, "detail_captures")
    pages = parse_pages(
        captures.filter((F.col("status") == 200) & F.col("body").isNotNull()),
        presence_profile,
    )
    daily_counts = pages.groupBy(day_of("fetched_at").alias("fetch_day")).agg(
        F.count("*").alias("captures"),
        *(F.count(name).alias(name) for name in presence_profile)
    )
    history_window = (
        Window.partitionBy("element")
        .orderBy("fetch_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_counts.unpivot(
        ["fetch_day", "captures"], list(presence_profile), "element", "hits"
    ).select(
        "fetch_day",
        "element",
        "captures",
        "hits",
        (F.col("hits") / F.col("captures")).alias("hit_rate"),
        (
            F.sum("hits").over(history_window) / F.sum("captures").over(history_window)
        ).alias("earlier_rate"),
    )


@job
def delisting_candidates(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Find stored listings that no longer appear on any result page, with how long they were advertised."""
    store = read_table(spark, data, "listing_store")
    records = store.select(
        *LISTING_VERSION_KEY, *STORE_ORDER, "real_estate_type", "price"
    )
    distribution = measure_keys(records, ["url"])
    if distribution.hot_buckets:
        # Only each version's latest record matters, so deduplicate hot keys to one row per publication date.
        deduplicated_df = keep_last(
            records.filter(distribution.is_hot()), LISTING_VERSION_KEY, STORE_ORDER
        )
        records = records.filter(~distribution.is_hot()).unionByName(deduplicated_df)
    # The date ranking, deduplication and join share one shuffle. Sorting by URL improves shuffle compression.
    version_rank = F.dense_rank().over(
        Window.partitionBy("url").orderBy("published_date")
    )
    listings = keep_last(
        records.sortWithinPartitions("url").withColumn("version", version_rank),
        ["url"],
        STORE_ORDER,
        F.max("version").cast("bigint").alias("versions"),
        F.min(publication_day()).alias("first_day"),
        F.max(publication_day()).alias("last_day"),
    )
    cards = extract_linked_cards(
        read_latest_captures(spark, data, "result_captures"), site
    )
    return listings.join(cards.select("url").distinct(), "url", "left_anti").select(
        "url",
        "real_estate_type",
        F.col("price").alias("last_price"),
        "versions",
        "first_day",
        "last_day",
        (F.date_diff("last_day", "first_day") + 1).alias("days_advertised"),
    )


@job
def related_link_depth(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Traverse related-listing links breadth-first from the listings on result pages to find those not on any."""
    cards = extract_linked_cards(
        read_latest_captures(spark, data, "result_captures"), site
    )
    start_nodes = materialize(cards.select(F.col("url").alias("node")).distinct())
    details = parse_pages(
        read_latest_captures(spark, data, "detail_captures"), site.profile("cards")
    )
    pages = materialize(latest(details, "cards", "reason"))
    edges = accepted(explode_cards(pages, site)).select(
        F.col("page_url").alias("via"), F.col("url").alias("node")
    )
    reachable_urls = breadth_first(start_nodes, edges).toDF("url", "depth", "via_url")
    fetched_urls = accepted(pages).select("url", F.lit(True).alias("has_response"))
    return reachable_urls.join(fetched_urls, "url", "left").fillna(
        {"has_response": False}
    )
