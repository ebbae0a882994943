"""Jobs over the full archive of listing pages: raw field extraction, normalisation steps and record assembly."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_SITE, ListingSite
from offermill.crawl import listings
from offermill.crawl.responses import (
    accepted,
    read_latest_captures,
    latest,
    parse_pages,
)
from offermill.functions import listing_text as text
from offermill.registry import job
from offermill.session import materialize
from offermill.sources.inputs import Data, read_table
from offermill.sources.workspace import Workspace


@job
def detail_extract(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Extract the address, description, title, publisher and phone of each page, exactly as displayed."""
    pages = _read_pages(
        spark, data, site, "address", "description", "title", "publisher", "phone"
    )
    return _select_with_response(
        pages,
        "address",
        "description",
        "title",
        F.col("publisher").alias("published_by"),
        "phone",
    )


@job
def labelled_facts(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Explode each page into one row per labelled item, including items that listing records do not use.

    ``is_last`` flags the last occurrence of a label in its block, which takes precedence over any duplicates.
    """

    def extract_facts(block: str, has_extra: bool) -> Column:
        labels = F.col(f"{block}.label")

        def to_fact_struct(item: Column, pos: Column) -> Column:
            last_pos = F.size(labels) - F.array_position(
                F.reverse(labels), item["label"]
            )
            return F.struct(
                F.lit(block).alias("block"),
                pos.alias("pos"),
                item["label"].alias("label"),
                item["value"].alias("fact_value"),
                (item["extra"] if has_extra else F.lit(None).cast("string")).alias(
                    "extra"
                ),
                last_pos.eqNullSafe(pos).alias("is_last"),
            )

        return F.transform(block, to_fact_struct)

    pages = _select_with_response(
        _read_pages(spark, data, site, "short_info", "spec"), "short_info", "spec"
    )
    return pages.select(
        "url",
        F.inline(
            F.concat(extract_facts("short_info", True), extract_facts("spec", False))
        ),
    )


@job
def short_info_columns(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Extract the bedroom, price and area items of each page's summary as raw text columns."""
    price_columns = F.col("price_item.value").alias("price_raw"), F.col(
        "price_item.extra"
    ).alias("ext_raw")
    return _select_with_response(
        _read_raw_facts(spark, data, site), "bedroom_raw", *price_columns, "area_raw"
    )


@job
def spec_columns(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Extract the raw toilet count from each page's specification list."""
    return _select_with_response(_read_raw_facts(spark, data, site), "toilet_raw")


@job
def price_slot_swap(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Extract each page's raw total price and price per square metre, regardless of display order."""
    total_raw, unit_raw = text.extract_price_texts(F.col("price_item"))
    return _read_price_items(spark, data, site).select(
        "url", total_raw.alias("total_raw"), unit_raw.alias("unit_raw")
    )


@job
def price_normalize(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Normalise each price to billions of VND and millions per square metre, or report an error reason."""
    price_item = F.col("price_item")
    validated = _read_price_items(spark, data, site).withColumn(
        "reason", listings.price_error_reason(price_item, site)
    )
    fields = listings.price_fields(price_item, site)
    price_columns = (
        F.when(F.col("reason").isNull(), value).alias(name)
        for name, value in fields.items()
    )
    return validated.select("url", *price_columns, "reason")


@job
def unit_price_normalize(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Normalise each displayed price per square metre, even if the total price is invalid."""
    prices = _read_price_items(spark, data, site).withColumns(
        listings.price_fields(F.col("price_item"), site)
    )
    return prices.select("url", "price_per_m2", "price_per_m2_million")


@job
def area_rooms_normalize(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Parse each page's area, bedroom and toilet strings as numbers; unparseable values become null."""
    raw_facts = _select_with_response(
        _read_raw_facts(spark, data, site), "area_raw", "bedroom_raw", "toilet_raw"
    )
    return raw_facts.withColumns(listings.size_fields(site))


@job
def area_normalize(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Parse each page's area string into square metres."""
    return area_rooms_normalize(spark, data, site=site).select(
        "url", "area_raw", "area"
    )


@job
def room_counts(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Parse each page's bedroom and toilet counts."""
    return area_rooms_normalize(spark, data, site=site).select(
        "url", "no_bedroom", "no_toilet"
    )


@job
def address_normalize(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Remove the project name prefix from each page's address."""
    addresses = _select_with_response(
        _read_pages(spark, data, site, "address"), "address"
    )
    return addresses.withColumn(
        "detail_location", text.address_without_project(F.col("address"))
    )


@job
def phone_normalize(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """Remove the "show number" caption from each page's phone number."""
    phones = _select_with_response(_read_pages(spark, data, site, "phone"), "phone")
    return phones.withColumn("phone_number", text.phone_without_caption(F.col("phone")))


@job
def project_from_url(spark: SparkSession, data: Data) -> DataFrame:
    """Extract the housing project slug, if any, from each captured listing URL."""
    urls = read_table(spark, data, "detail_captures").select("url").distinct()
    return urls.withColumn("project", text.project_slug(F.col("url")))


@job
def thousands_reparse(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """List the pages whose price or area changes when dots are parsed as thousands separators."""
    raw_facts = _select_with_response(
        _read_raw_facts(spark, data, site), "price_item", "area_raw"
    )
    old_config, new_config = (
        replace(site, dot_groups_thousands=enabled) for enabled in (False, True)
    )
    comparison = raw_facts.select(
        "url",
        listings.price_fields(F.col("price_item"), old_config)["price"].alias(
            "old_price"
        ),
        listings.price_fields(F.col("price_item"), new_config)["price"].alias("price"),
        listings.size_fields(old_config)["area"].alias("old_area"),
        listings.size_fields(new_config)["area"].alias("area"),
    )
    return comparison.filter(
        ~(F.equal_null("old_price", "price") & F.equal_null("old_area", "area"))
    )


@job
def listing_validate(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
) -> DataFrame:
    """Return each captured listing's first validation error, if any, and quarantine the invalid pages."""
    validated = listings.validate_pages(
        read_latest_captures(spark, data, "detail_captures"), site
    )
    is_rejected = F.col("reason").isNotNull()
    results = materialize(
        latest(
            validated,
            "reason",
            "status",
            F.when(is_rejected, F.col("body")).alias("body"),
        )
    )
    Workspace(spark, out).snapshot("quarantined_pages").replace(
        results.filter(is_rejected)
    )
    return results.select("url", "reason")


@job
def listing_assemble(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
) -> DataFrame:
    """Rebuild a table of clean records from every valid page of the archive, for example after a rule change."""
    records = listings.parse_listing_records(
        read_latest_captures(spark, data, "detail_captures"), site
    )
    return (
        Workspace(spark, out).snapshot("assembled_listings").replace(accepted(records))
    )


def _read_pages(
    spark: SparkSession, data: Data, site: ListingSite, *elements: str
) -> DataFrame:
    return parse_pages(
        read_latest_captures(spark, data, "detail_captures"), site.profile(*elements)
    )


def _read_raw_facts(spark: SparkSession, data: Data, site: ListingSite) -> DataFrame:
    return listings.with_raw_facts(_read_pages(spark, data, site, "short_info", "spec"))


def _read_price_items(spark: SparkSession, data: Data, site: ListingSite) -> DataFrame:
    price_item = text.last_item_with_label("short_info", text.PRICE_LABEL).alias(
        "price_item"
    )
    return _select_with_response(
        _read_pages(spark, data, site, "short_info"), price_item
    ).filter(F.col("price_item").isNotNull())


def _select_with_response(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` for each URL that has a response."""
    return accepted(latest(pages, *columns, "reason"))
