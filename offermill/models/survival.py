"""Estimates time on market from a single snapshot of which listings are still active.

For current-status data, the maximum-likelihood survival curve is the non-increasing isotonic regression fit.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermill.config import DEFAULT_SITE, ListingSite
from offermill.crawl.responses import read_latest_captures
from offermill.crawl.sections import extract_linked_cards
from offermill.functions.dates import day_of
from offermill.functions.offers import publication_day
from offermill.operators.records import keep_last
from offermill.registry import job
from offermill.session import pickle_module_by_value
from offermill.sources.inputs import Data, Inputs
from offermill.sources.schemas import STORE_ORDER
from offermill.sources.stores import LOCAL_UTC_OFFSET


@job
def time_on_market(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Estimate each category's survival probability by listing age and its median days on market.

    A listing's age runs from its first publication day to the day of the latest result capture. The median is
    null for a category whose survival curve stays above 0.5 at every observed age.
    """
    inputs = Inputs.of(spark, data)
    records = inputs.table("listing_store").select(
        "url", *STORE_ORDER, "real_estate_type", "published_date"
    )
    listings = keep_last(
        records, ["url"], STORE_ORDER, F.min(publication_day()).alias("first_day")
    )
    crawl_day = (
        inputs.table("result_captures")
        .agg(F.max(day_of("fetched_at", LOCAL_UTC_OFFSET)))
        .scalar()
    )
    cards = extract_linked_cards(
        read_latest_captures(spark, inputs, "result_captures"), site
    )
    active_urls = cards.select("url", F.lit(True).alias("is_shown"))
    counts_by_age = (
        listings.select(
            "url",
            "real_estate_type",
            F.date_diff(crawl_day, "first_day").alias("age_days"),
        )
        .filter(F.col("age_days") >= 0)
        .join(active_urls.distinct(), "url", "left")
        .groupBy("real_estate_type", "age_days")
        .agg(F.count("*").alias("listings"), F.count("is_shown").alias("still_shown"))
    )
    # Each category now has one row per age in days, so group size is bounded by the date range.
    curve_schema = f"{counts_by_age.schema.toNullable().toDDL()}, on_market double"
    curves = counts_by_age.groupBy("real_estate_type").applyInArrow(
        _fit_curve, curve_schema
    )
    median_candidate = F.when(F.round("on_market", 9) <= 0.5, F.col("age_days"))
    return curves.withColumn(
        "median_days",
        F.min(median_candidate).over(Window.partitionBy("real_estate_type")),
    )


def _fit_curve(category: pa.Table) -> pa.Table:
    """Fit a non-increasing survival curve with the pool adjacent violators algorithm (PAVA)."""
    sorted_counts = category.sort_by("age_days")
    pools = []
    for active, total in zip(
        sorted_counts["still_shown"].to_pylist(), sorted_counts["listings"].to_pylist()
    ):
        num_ages = 1
        while pools and pools[-1][0] * total < active * pools[-1][1]:
            active, total, num_ages = map(
                sum, zip(pools.pop(), (active, total, num_ages))
            )
        pools.append((active, total, num_ages))
    active, total, num_ages = np.array(pools).T
    return sorted_counts.append_column(
        "on_market", pa.array(np.repeat(active / total, num_ages))
    )


pickle_module_by_value(__name__)
