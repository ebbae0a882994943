"""Sketch-based approximations for cases where the exact reports are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_SITE, ListingSite
from offermill.crawl.responses import read_latest_captures
from offermill.crawl.sections import extract_linked_cards
from offermill.functions.dates import month_of
from offermill.functions.offers import is_priced, phone_key, places, unit_price
from offermill.operators.bloom import build_filter, probe_filter
from offermill.registry import job
from offermill.sources.inputs import Data, read_table
from offermill.sources.schemas import LISTING_VERSION_KEY
from offermill.sources.workspace import Workspace

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

PERCENTS = (10, 25, 50, 75, 90, 99)


@job
def approx_supply_counts(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Estimate distinct listing and seller counts by category and month, with rollup totals.

    One mergeable sketch is written per category and month. Totals are computed from the sketches alone, so
    reporting on another time range does not require rescanning the store.
    """
    keys = ["real_estate_type", "stored_month"]
    records = read_table(spark, data, "listing_store").withColumn(
        "stored_month", month_of("stored_at")
    )
    sketches = records.groupBy(*keys).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg("url", HLL_PRECISION).alias("listings"),
        F.hll_sketch_agg(phone_key("phone_number"), HLL_PRECISION).alias("phones"),
    )
    stored_sketches = (
        Workspace(spark, out).snapshot("supply_sketches").replace(sketches)
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("listings", "phones")
    )
    return stored_sketches.rollup(*keys).agg(
        F.sum("records").alias("records"), *estimates
    )


@job
def approx_price_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate unit price percentiles by category and province in a single pass over all priced records."""
    priced = (
        read_table(spark, data, "listing_store")
        .filter(is_priced())
        .withColumns(places())
    )
    quantiles = F.percentile_approx(
        unit_price(), [percent / 100 for percent in PERCENTS], QUANTILE_ACCURACY
    )
    group_percentiles = priced.groupBy("real_estate_type", "province").agg(
        F.count("*").alias("n"),
        F.map_from_arrays(F.lit(list(PERCENTS)), quantiles).alias("bands"),
    )
    exploded = group_percentiles.select(
        "*", F.explode("bands").alias("pct", "unit_price")
    )
    return exploded.select("real_estate_type", "province", "pct", "n", "unit_price")


@job
def approx_seen_filter(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    rebuild: bool = True,
    site: ListingSite = DEFAULT_SITE,
) -> DataFrame:
    """Identify card versions that are definitely new, using a Bloom filter with 2.5 bytes per stored record.

    The filter is written to a table. If ``rebuild`` is false, the last filter is reused and the store is not read.
    """
    version_hash = F.xxhash64(*LISTING_VERSION_KEY, F.col("published_date").isNull())
    table = Workspace(spark, out).snapshot("stored_versions_filter")
    if rebuild:
        store = read_table(spark, data, "listing_store")
        bloom_filter = build_filter(store, version_hash, store.count())
        # Disable Parquet min/max statistics: for the bitmaps, they would be as large as a small filter itself.
        table.replace_with(
            bloom_filter.write.option(
                "parquet.column.statistics.enabled", "false"
            ).parquet
        )
    cards = extract_linked_cards(
        read_latest_captures(spark, data, "result_captures"), site
    )
    versions = cards.select(*LISTING_VERSION_KEY).distinct()
    stored_filter = table.read()
    (num_shards,) = stored_filter.select("shards").first() or (1,)
    return probe_filter(
        versions, version_hash, stored_filter, num_shards, "maybe_stored"
    )
