"""Crawl coverage and freshness for the two sites: estimates ads missed by pagination and schedules recrawls."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_API, DEFAULT_SITE, AdApi, ListingSite
from offermill.crawl import sections
from offermill.crawl.responses import accepted
from offermill.crawl.tasks import ADS, decode_tasks
from offermill.crawl.versions import fetch_once, mark_stored
from offermill.crawl.walks import ListCrawl, probed_seeds
from offermill.functions.dates import day_of
from offermill.functions.offers import publication_day
from offermill.operators.allocation import allocate_visits
from offermill.operators.records import labelled_union
from offermill.operators.skew import materialize_and_measure, prune_by_keys
from offermill.registry import job
from offermill.session import materialize, run_with_metrics
from offermill.sources.inputs import Data, Inputs
from offermill.sources.schemas import AD_VERSION_KEY, LISTING_VERSION_KEY
from offermill.sources.stores import LOCAL_UTC_OFFSET
from offermill.sources.workspace import Workspace

_DAYS_PER_WEEK = 7


@job
def recrawl_schedule(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
    weekly_fetches: float | None = None,
) -> DataFrame:
    """Allocate a weekly fetch budget across the site's sections to minimise discovery latency for new listings.

    Each visit to a section costs ``pages`` fetches. ``weekly_new`` counts the versions on those pages published
    in the seven local days up to the page's fetch. Discovery latency averages half the recrawl interval, and the
    schedule minimises its sum over all new listings, with at least one visit per section per week. The budget,
    ``weekly_fetches``, defaults to enough for two visits to every section. Seeds whose probe fails are omitted.
    """
    inputs = Inputs.of(spark, data)
    seeds = materialize(probed_seeds(inputs, site)).filter(F.col("max_page") >= 0)
    parse = partial(
        sections.result_pages,
        site=site,
        extra=[day_of("fetched_at", LOCAL_UTC_OFFSET).alias("fetched_on")],
    )
    cards = sections.explode_cards(
        fetch_once(
            sections.explode_section_pages(seeds), inputs, "result_captures", parse
        ),
        site,
    )
    recent_cards = accepted(cards).filter(
        F.date_diff("fetched_on", publication_day()).between(0, _DAYS_PER_WEEK - 1)
    )
    weekly_counts = (
        recent_cards.select("seed_url", *LISTING_VERSION_KEY)
        .distinct()
        .groupBy("seed_url")
        .count()
    )
    section_stats = seeds.join(weekly_counts, "seed_url", "left").select(
        "seed_url",
        (F.col("max_page").cast("bigint") + 1).alias("pages"),
        F.coalesce("count", F.lit(0)).alias("weekly_new"),
    )
    section_stats, metrics = run_with_metrics(
        section_stats, materialize, pages=F.coalesce(F.sum("pages"), F.lit(0))
    )
    budget = 2 * metrics["pages"] if weekly_fetches is None else weekly_fetches
    visits = allocate_visits(
        section_stats, F.col("weekly_new"), F.col("pages"), budget - metrics["pages"]
    )
    schedule = section_stats.withColumns(
        {"weekly_visits": visits, "interval_hours": 24 * _DAYS_PER_WEEK / visits}
    )
    return Workspace(spark, out).snapshot("recrawl_schedule").replace(schedule)


@job
def missed_ads_estimate(
    spark: SparkSession, data: Data, *, api: AdApi = DEFAULT_API, z: float = 1.96
) -> DataFrame:
    """Estimate how many live ads API pagination missed, including ads that no source observed.

    Uses capture-recapture, with the list page crawl and the ad queue as two samples of the same ads. If they are
    independent, the fraction of queued ads found by the crawl estimates its overall coverage. That holds best for
    similar ads, so results are stratified by ``kind``: an ad's latest version is 'stored', a 'repost' or 'new'.
    The confidence interval extends ``z`` standard errors to either side.
    """
    inputs = Inputs.of(spark, data)
    queued_tasks = decode_tasks(
        inputs.table("queue_messages").filter(F.col("queue_name") == ADS)
    )
    sources = {"walked": ListCrawl(inputs, api).entries, "queued": queued_tasks}
    observations = labelled_union(
        "source",
        {name: accepted(df).select(*AD_VERSION_KEY) for name, df in sources.items()},
    )
    source_flags = (F.bool_or(F.col("source") == name).alias(name) for name in sources)
    ads = observations.groupBy("list_id").agg(
        F.max("list_time").alias("list_time"), *source_flags
    )
    counts = (
        _with_kind(ads, inputs.table("ad_store"))
        .groupBy("kind")
        .agg(
            *(F.count_if(name).alias(name) for name in sources),
            F.count_if(F.col("walked") & F.col("queued")).alias("in_both"),
        )
    )
    missed, std_error = chapman_estimate(
        F.col("walked"), F.col("queued"), F.col("in_both")
    )
    return counts.withColumns(
        {
            "estimated_ads": F.col("walked") + missed,
            "missed": missed,
            "missed_low": F.greatest(
                missed - z * std_error, F.col("queued") - F.col("in_both")
            ),
            "missed_high": missed + z * std_error,
        }
    )


def chapman_estimate(n1: Column, n2: Column, overlap: Column) -> tuple[Column, Column]:
    """Return Chapman's estimate of the count missed by the first of two independent samples, and its standard error."""
    n1, n2, overlap = (count.cast("double") for count in (n1, n2, overlap))
    variance = (
        (n1 + 1)
        * (n2 + 1)
        * (n1 - overlap)
        * (n2 - overlap)
        / ((overlap + 1) ** 2 * (overlap + 2))
    )
    return (n1 + 1) * (n2 - overlap) / (overlap + 1), F.sqrt(variance)


def _with_kind(ads: DataFrame, store: DataFrame) -> DataFrame:
    ads, distribution = materialize_and_measure(ads, ["list_id"])
    known_ids = (
        prune_by_keys(store, ads, distribution)
        .select("list_id", F.lit(True).alias("is_known"))
        .distinct()
    )
    kind = (
        F.when(F.col("is_stored"), "stored")
        .when(F.col("is_known"), "repost")
        .otherwise("new")
    )
    return (
        mark_stored(ads, store, AD_VERSION_KEY, distribution)
        .join(known_ids, "list_id", "left")
        .withColumn("kind", kind)
    )
