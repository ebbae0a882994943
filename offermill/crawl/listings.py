"""Parse captured detail pages into validated listing records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.config import ListingSite
from offermill.crawl.responses import latest, parse_pages
from offermill.functions import listing_text as text
from offermill.functions.text import to_decimal

# A listing record consists of the task fields followed by the fields parsed from its detail page.
TASK_FIELDS = ("url", "published_date", "real_estate_type")
PAGE_FIELDS = (
    "published_by",
    "phone_number",
    "no_bedroom",
    "price",
    "price_text",
    "price_per_m2",
    "price_per_m2_million",
    "area",
    "detail_location",
    "title",
    "project",
    "no_toilet",
    "description",
)

_REQUIRED_ELEMENTS = ("title", "address", "short_info", "spec")
DETAIL_ELEMENTS = (*_REQUIRED_ELEMENTS, "description", "publisher", "phone")


def parse_listing_records(captures: DataFrame, site: ListingSite) -> DataFrame:
    """Parse the latest capture per ``url`` into page fields and a rejection ``reason`` (null if valid)."""
    fields = {
        "published_by": F.col("publisher"),
        "phone_number": text.phone_without_caption(F.col("phone")),
        "detail_location": text.address_without_project(F.col("address")),
        "project": text.project_slug(F.col("url")),
        **price_fields(F.col("price_item"), site),
        **size_fields(site),
        "reason": _rejection_reason(site),
    }
    pages = with_raw_facts(parse_pages(captures, site.profile(*DETAIL_ELEMENTS)))
    return latest(pages.withColumns(fields), *PAGE_FIELDS, "reason")


def validate_pages(captures: DataFrame, site: ListingSite) -> DataFrame:
    """Parse every capture and add a rejection ``reason`` (null if valid)."""
    return parse_pages(captures, site.profile(*_REQUIRED_ELEMENTS)).withColumn(
        "reason", _rejection_reason(site)
    )


def get_rejection_reasons(captures: DataFrame, site: ListingSite) -> DataFrame:
    """Return only the rejection ``reason`` (null if valid) of the latest capture per ``url``."""
    return latest(validate_pages(captures, site), "reason")


def with_raw_facts(pages: DataFrame) -> DataFrame:
    """Add ``price_item``, ``area_raw``, ``bedroom_raw`` and ``toilet_raw``, using the last item for each label."""
    return pages.withColumns(
        {
            "price_item": text.last_item_with_label("short_info", text.PRICE_LABEL),
            "area_raw": text.last_item_with_label("short_info", text.AREA_LABEL)[
                "value"
            ],
            "bedroom_raw": text.last_item_with_label("short_info", text.BEDROOM_LABEL)[
                "value"
            ],
            "toilet_raw": text.last_item_with_label("spec", text.TOILET_LABEL)["value"],
        }
    )


def price_fields(item: Column, site: ListingSite) -> dict[str, Column]:
    """Build the four price columns. A price without a recognized unit is preserved in ``price_text``."""
    total_price, unit_price = text.extract_price_texts(item)
    price_per_m2 = text.unit_price_text(unit_price)
    return {
        "price": text.price_in_billions(total_price, site.dot_groups_thousands),
        "price_text": F.when(~text.has_price_unit(total_price), total_price),
        "price_per_m2": price_per_m2,
        "price_per_m2_million": to_decimal(price_per_m2),
    }


def size_fields(site: ListingSite) -> dict[str, Column]:
    """Parse the area and room counts from the columns added by ``with_raw_facts``."""
    return {
        "area": text.area_in_m2(F.col("area_raw"), site.dot_groups_thousands),
        "no_bedroom": text.bedroom_count(F.col("bedroom_raw")),
        "no_toilet": text.toilet_count(F.col("toilet_raw")),
    }


def price_error_reason(item: Column, site: ListingSite) -> Column:
    """Return the validation error for a price item, or null if it is valid."""
    total_price, _ = text.extract_price_texts(item)
    is_unparseable = (
        text.has_price_unit(total_price)
        & text.price_in_billions(total_price, site.dot_groups_thousands).isNull()
    )
    return F.when(item["value"].isNull(), "bad_item").when(is_unparseable, "bad_price")


def _rejection_reason(site: ListingSite) -> Column:
    """Return a parsed page's first validation error, or null if it is valid.

    Every item is validated, even if a later item with the same label overrides it.
    """

    def validate_short_info(item: Column) -> Column:
        label, value = item["label"], item["value"]
        area = text.area_in_m2(value, site.dot_groups_thousands)
        return (
            F.when(label.isNull(), "bad_item")
            .when(label == text.PRICE_LABEL, price_error_reason(item, site))
            .when(value.isNull(), None)
            .when((label == text.AREA_LABEL) & area.isNull(), "bad_area")
            .when(
                (label == text.BEDROOM_LABEL) & text.bedroom_count(value).isNull(),
                "bad_bedroom",
            )
        )

    def validate_spec(item: Column) -> Column:
        invalid_toilet_count = (item["label"] == text.TOILET_LABEL) & text.toilet_count(
            item["value"]
        ).isNull()
        return F.when(item["label"].isNull(), "bad_item").when(
            invalid_toilet_count, "bad_toilet"
        )

    def get_first_error(
        items_col: str, validator: Callable[[Column], Column]
    ) -> Column:
        return F.get(F.array_compact(F.transform(items_col, validator)), 0)

    return F.coalesce(
        "reason",
        F.when(F.col("address").isNull(), "missing_address"),
        get_first_error("short_info", validate_short_info),
        get_first_error("spec", validate_spec),
        F.when(F.col("title").isNull(), "missing_title"),
    )
