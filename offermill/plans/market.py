"""Property market reports built from the stored offers. All medians and quartiles are exact."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from offermill.functions.offers import phone_key, places, publication_day, unit_price
from offermill.functions.text import null_if_empty
from offermill.operators.quantiles import exact_quantiles
from offermill.operators.records import most_frequent, join_groups, keep_last
from offermill.operators.skew import HOT_KEY_ROWS, lookup, measure_keys
from offermill.registry import job
from offermill.session import materialize, setting
from offermill.sources.inputs import Data, read_ad_store, read_table
from offermill.sources.schemas import STORE_ORDER
from offermill.sources.stores import current_listings, current_offers, listing_versions
from offermill.sources.workspace import Workspace


@job
def unified_offers(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Publish the current offers from both sites as one table with a common schema and units."""
    offers = current_offers(
        read_table(spark, data, "listing_store"), read_ad_store(spark, data)
    )
    return Workspace(spark, out).snapshot("offers").replace(offers)


@job
def district_price_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Roll up supply and asking prices by category, province and district, including all subtotals.

    ``depth`` is the number of those three columns that a row is grouped by.
    """
    levels = ("real_estate_type", "province", "district")
    listings = _read_current_listings(spark, data, "real_estate_type")
    listings = materialize(listings.select(*levels, "price", "unit"))

    def build_group_key(depth: int) -> Column:
        key_cols = (
            F.when(F.lit(index < depth), F.col(name)).alias(name)
            for index, name in enumerate(levels)
        )
        return F.struct(F.lit(depth).alias("depth"), *key_cols)

    rollup_keys = F.explode(F.array(*map(build_group_key, range(len(levels) + 1))))
    supply = (
        listings.groupBy(*levels)
        .agg(F.count("*").alias("listings"), F.count("unit").alias("priced"))
        .withColumn("group", rollup_keys)
        .groupBy("group")
        .agg(F.sum("listings").alias("listings"), F.sum("priced").alias("priced"))
    )
    quantiles = {
        "median_price": ("price", 0.5),
        "p25_unit": ("unit", 0.25),
        "median_unit": ("unit", 0.5),
        "p75_unit": ("unit", 0.75),
    }
    prices = exact_quantiles(
        listings.dropna(subset="unit").withColumn("group", rollup_keys),
        ["group"],
        quantiles,
    )
    return supply.join(prices, "group", "left").select(
        "group.*", "listings", "priced", *quantiles
    )


@job
def monthly_price_trend(spark: SparkSession, data: Data) -> DataFrame:
    """Report version counts, repost counts and median unit price by category, province and publication month."""
    store = read_table(spark, data, "listing_store").withColumns(
        {"day": publication_day(), **places()}
    )
    dated = store.filter(F.col("day").isNotNull())
    # From here on, a URL has one row per day and a series one per month, so window partitions stay small.
    versions = listing_versions(
        dated, "real_estate_type", "province", "day", unit_price().alias("unit")
    ).withColumns(
        {
            "published_month": F.trunc("day", "month"),
            "is_repost": F.col("day") > F.min("day").over(Window.partitionBy("url")),
        }
    )
    keys = ["real_estate_type", "province", "published_month"]
    versions = materialize(versions.select(*keys, "unit", "is_repost"))
    supply = versions.groupBy(*keys).agg(
        F.count("*").alias("versions"), F.count_if("is_repost").alias("reposts")
    )
    monthly = join_groups(
        supply,
        exact_quantiles(versions, keys, {"median_unit": ("unit", 0.5)}),
        keys,
        "left",
    )
    window = Window.partitionBy(*keys[:2]).orderBy(
        F.year("published_month") * 12 + F.month("published_month")
    )

    def price_ratio(months_back: int) -> Column:
        return F.try_divide(
            "median_unit",
            F.max("median_unit").over(window.rangeBetween(-months_back, -months_back)),
        )

    return monthly.withColumns(
        {"month_ratio": price_ratio(1), "year_ratio": price_ratio(12)}
    )


@job
def active_supply_daily(
    spark: SparkSession, data: Data, *, active_days: int = 30
) -> DataFrame:
    """Count active, entering and returning listings by category and day.

    A listing is active for ``active_days`` from each publication date; overlapping reposts count once.
    """
    store = read_table(spark, data, "listing_store")
    records = store.select(
        "url", *STORE_ORDER, "real_estate_type", publication_day().alias("day")
    )
    # The collected set is bounded by the number of calendar days, regardless of a listing's record count.
    listings = keep_last(
        records, ["url"], STORE_ORDER, F.sort_array(F.collect_set("day")).alias("days")
    )

    def build_active_interval(day: Column, index: Column) -> Column:
        """Build a publication's active interval, truncated at the next publication."""
        days_since_previous = F.date_diff(day, F.get("days", index - 1))
        is_returning = F.coalesce(days_since_previous > active_days, F.lit(False))
        return F.struct(
            day.alias("day"),
            F.least(
                F.date_diff(F.get("days", index + 1), day), F.lit(active_days)
            ).alias("length"),
            (days_since_previous.isNull() | is_returning).alias("entered"),
            is_returning.alias("returned"),
        )

    intervals = (
        listings.select(
            "real_estate_type", F.inline(F.transform("days", build_active_interval))
        )
        .groupBy("real_estate_type", "day", "length")
        .agg(
            F.count("*").alias("active"),
            *(F.count_if(name).alias(name) for name in ("entered", "returned")),
        )
    )
    days = intervals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    is_first_day = (F.col("age") == 0).cast("int")
    supply = days.groupBy(
        "real_estate_type", F.date_add("day", "age").alias("market_day")
    ).agg(
        F.sum("active").alias("active"),
        *(
            F.sum(F.col(name) * is_first_day).alias(name)
            for name in ("entered", "returned")
        ),
    )
    return supply.filter(F.col("market_day") <= records.agg(F.max("day")).scalar())


@job
def project_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize each housing project and rank it by listing count within its province."""
    listings = _read_current_listings(spark, data, "project", "phone_number").filter(
        F.col("project").isNotNull()
    )
    phone = phone_key("phone_number").alias("phone")
    listings = materialize(
        listings.select("project", "province", "unit", "area", phone)
    )
    supply = (
        listings.groupBy("project", "province")
        .count()
        .groupBy("project")
        .agg(
            most_frequent(F.col("province"), F.col("count")).alias("province"),
            F.sum("count").alias("listings"),
        )
    )
    phone_counts = listings.groupBy("project").agg(
        F.count_distinct("phone").alias("phones")
    )
    quantiles = {"median_unit": ("unit", 0.5), "median_area": ("area", 0.5)}
    medians = exact_quantiles(
        listings.filter(F.col("unit").isNotNull()), ["project"], quantiles
    )

    # Rank distinct project sizes instead of projects: n listings yield at most sqrt(2n) distinct sizes.
    project_sizes = materialize(
        supply.select("project", F.struct("province", "listings").alias("size"))
    )
    rank_window = Window.partitionBy("size.province").orderBy(F.desc("size.listings"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        project_sizes.groupBy("size")
        .count()
        .select("size", rank.cast("int").alias("supply_rank"))
    )
    projects = (
        lookup(project_sizes, ranks, ["size"])
        .join(phone_counts, "project")
        .join(medians, "project", "left")
    )
    return projects.select("project", "size.*", "phones", *quantiles, "supply_rank")


@job
def publisher_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Profile posting volume, coverage and frequency per phone number to distinguish brokers from owners."""
    columns = (
        "real_estate_type",
        "detail_location",
        "published_by",
        phone_key("phone_number").alias("phone_key"),
    )
    versions = listing_versions(
        read_table(spark, data, "listing_store"), *columns
    ).withColumns(places())
    versions = materialize(
        versions.filter(F.col("phone_key").isNotNull()).select(
            "phone_key",
            "url",
            "real_estate_type",
            F.concat("district", F.lit(","), "province").alias("district"),
            null_if_empty(F.trim("published_by")).alias("name"),
            publication_day().alias("day"),
        )
    )
    # Hot keys cause no table replication here, so any phone key that would skew its task can be treated as hot.
    with setting(spark, HOT_KEY_ROWS[0], 0):
        is_hot = measure_keys(versions, ["phone_key"]).is_hot()
    return _profile_regular_phones(versions.filter(~is_hot)).unionByName(
        _profile_hot_phones(versions.filter(is_hot))
    )


def _profile_regular_phones(versions: DataFrame) -> DataFrame:
    """Profile phone keys whose rows fit in one task, computing all aggregates after a single shuffle."""

    def phone_window(column: str) -> WindowSpec:
        return Window.partitionBy("phone_key", column)

    is_first_version = F.col("url").isNotNull() & (
        F.row_number().over(phone_window("url").orderBy("day")) == 1
    )
    versions_with_counts = (
        versions.repartition("phone_key")
        .withColumn("opens_listing", is_first_version)
        .withColumn("under_name", F.count("*").over(phone_window("name")))
        .withColumn("on_day", F.count("*").over(phone_window("day")))
    )
    return versions_with_counts.groupBy("phone_key").agg(
        most_frequent(F.col("name"), F.col("under_name")).alias("usual_name"),
        F.count("*").alias("versions"),
        F.count_if("opens_listing").alias("listings"),
        _count_distinct_low_cardinality("real_estate_type").alias("categories"),
        _count_distinct_low_cardinality("district").alias("districts"),
        *_day_aggregates(F.col("on_day")),
    )


def _profile_hot_phones(versions: DataFrame) -> DataFrame:
    """Profile hot phone keys, pre-aggregating by each column so that no task receives all rows for a key."""
    columns = ("url", "real_estate_type", "district", "name", "day")
    value_counts = versions.groupingSets(
        [["phone_key", column] for column in columns], "phone_key", *columns
    ).agg(F.count("*").alias("count"), (F.grouping("url") == 0).alias("by_url"))
    return value_counts.groupBy("phone_key").agg(
        most_frequent(F.col("name"), F.col("count")).alias("usual_name"),
        F.sum(F.when(F.col("by_url"), F.col("count"))).alias("versions"),
        F.count("url").alias("listings"),
        _count_distinct_low_cardinality("real_estate_type").alias("categories"),
        F.count("district").alias("districts"),
        *_day_aggregates(F.col("count")),
    )


def _count_distinct_low_cardinality(column: str) -> Column:
    """Count distinct values in a low-cardinality column without the extra shuffle of ``count_distinct``."""
    return F.size(F.collect_set(column)).cast("bigint")


def _day_aggregates(daily_count: Column) -> list[Column]:
    """Return aggregate expressions for the first ``day``, the last ``day`` and the peak daily count."""
    peak = F.max(F.when(F.col("day").isNotNull(), daily_count))
    return [
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        peak.alias("peak_versions"),
    ]


def _read_current_listings(spark: SparkSession, data: Data, *columns: str) -> DataFrame:
    """Read the current listings with their location columns and, if priced, their ``unit`` price."""
    store = read_table(spark, data, "listing_store")
    listings = current_listings(store, "detail_location", "price", "area", *columns)
    return listings.withColumns({"unit": unit_price(), **places()})
