"""Parsers that convert the display text of a listing page into typed values."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from offermill.functions.text import strip, to_decimal, to_integer

# Labels of the attributes stored in a listing record: price, area, bedrooms, toilets.
PRICE_LABEL = "Mức giá"
AREA_LABEL = "Diện tích"
BEDROOM_LABEL = "Phòng ngủ"
TOILET_LABEL = "Số toilet"

# Unit suffixes displayed after the attribute values.
BILLION = "tỷ"
MILLION = "triệu"
MILLION_PER_M2 = "triệu/m²"
SQUARE_METRES = "m²"
BEDROOMS = "PN"
ROOMS = "phòng"

# Markers that identify a housing project in an address and in a URL.
PROJECT_IN_ADDRESS = "Dự án"
PROJECT_IN_URL = "-prj-"

# The characters of '· Hiện số' (show number), the caption after a phone number. The site uses both
# precomposed and combining tone marks. They look identical, so they are escaped here.
SHOW_NUMBER = "Hiện số"
PHONE_CAPTION = " Hins\u00b7\u00ea\u00f4\u0301\u0323\u1ec7\u1ed1"


def category(page_url: Column, slugs: Sequence[str]) -> Column:
    """Return the first of ``slugs`` found in the URL, with hyphens replaced by underscores, or null if none match."""
    return F.coalesce(
        *(F.when(page_url.contains(slug), slug.replace("-", "_")) for slug in slugs)
    )


def last_item_with_label(items: Column | str, label: str) -> Column:
    """Return the last item whose label equals ``label``, or null."""
    return F.try_element_at(
        F.filter(items, lambda item: item["label"] == label), F.lit(-1)
    )


def extract_price_texts(item: Column) -> tuple[Column, Column]:
    """Return the total price and the price per m² as text. A page may display them in either order."""
    value = item["value"]
    extra = strip(item["extra"], "~")
    is_swapped = value.contains(MILLION_PER_M2)
    return F.when(is_swapped, extra).otherwise(value), F.when(
        is_swapped, value
    ).otherwise(extra)


def has_price_unit(price_text: Column) -> Column:
    """Check whether a price has a billion or million unit, unlike 'Thỏa thuận' (negotiable)."""
    return price_text.contains(BILLION) | price_text.contains(MILLION)


def price_in_billions(price_text: Column, dot_as_thousands_sep: bool) -> Column:
    """Parse a price in billions: '2,5 tỷ' -> 2.5, '850 triệu' -> 0.85. Rents and unitless values yield null."""
    in_billions = price_text.contains(BILLION)
    unit = F.when(in_billions, f" {BILLION}").when(
        price_text.contains(MILLION), f" {MILLION}"
    )
    return _parse_amount(strip(price_text, unit), dot_as_thousands_sep) / F.when(
        in_billions, 1
    ).otherwise(1000)


def unit_price_text(text: Column) -> Column:
    """'~35,71 triệu/m²' gives '35.71'. It stays text because other units occur, as in '850 nghìn'."""
    return strip(F.translate(text, ",~", "."), f" {MILLION_PER_M2}")


def area_in_m2(text: Column, dot_as_thousands_sep: bool) -> Column:
    """Parse an area in square metres: '70,5 m²' -> 70.5."""
    return _parse_amount(strip(text, f" {SQUARE_METRES}"), dot_as_thousands_sep)


def bedroom_count(text: Column) -> Column:
    """Parse a bedroom count: '3 PN' -> 3, '5+ PN' -> null."""
    return to_integer(strip(text, f" {BEDROOMS}"))


def toilet_count(text: Column) -> Column:
    """Parse a toilet count: '2 phòng' -> 2."""
    return to_integer(strip(text, f" {ROOMS}"))


def address_without_project(address: Column) -> Column:
    """Drop the first comma-separated segment if the address mentions a project."""
    remainder = F.regexp_replace(address, "^[^,]*,?", "")
    return F.when(address.contains(PROJECT_IN_ADDRESS), remainder).otherwise(address)


def project_slug(url: Column) -> Column:
    """Extract the rest of the path segment after the URL's last project marker, or null if there is no marker."""
    after_marker = F.element_at(F.split(url, PROJECT_IN_URL), -1)
    return F.when(url.contains(PROJECT_IN_URL), F.substring_index(after_marker, "/", 1))


def phone_without_caption(phone: Column) -> Column:
    """Strip the caption from a displayed phone number, preserving mask characters and inner spaces."""
    normalized = F.replace(
        phone, F.lit(unicodedata.normalize("NFD", SHOW_NUMBER)), F.lit(SHOW_NUMBER)
    )
    return strip(strip(normalized, " \n"), PHONE_CAPTION)


def _parse_amount(text: Column, dot_as_thousands_sep: bool) -> Column:
    """Parse a number that uses a comma as the decimal separator."""
    digits = F.replace(text, F.lit(".")) if dot_as_thousands_sep else text
    return to_decimal(F.replace(digits, F.lit(","), F.lit(".")))
