"""Shared column expressions for reports on stored listings and ads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offermill.functions.json import array_at, integer_at, number_at, string_at
from offermill.functions.text import regexp_extract_or_null, null_if_empty, to_decimal


def is_positive(number: Column | str) -> Column:
    """Return true for a positive, finite number and false otherwise, including for null and NaN."""
    value = F.coalesce(number, F.lit(0.0))
    return (value > 0) & (value < float("inf"))


def positive_or_null(number: Column) -> Column:
    """Return the number if it is positive and finite, otherwise null."""
    return F.when(is_positive(number), number)


def is_priced() -> Column:
    """Check whether a listing record has a positive, finite ``price`` and ``area``."""
    return is_positive("price") & is_positive("area")


def unit_price() -> Column:
    """Compute a listing's price in millions of VND per m², or null if it lacks a valid price or area."""
    return F.when(is_priced(), F.try_divide(1000 * F.col("price"), "area"))


def publication_day() -> Column:
    """Parse a listing's ``published_date`` strictly as dd/MM/yyyy, returning null for invalid dates."""
    text = F.col("published_date")
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(
        text.rlike(r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"), iso_date.try_cast("date")
    )


def places() -> dict[str, Column]:
    """Extract province, district and ward from the last three comma-separated segments of ``detail_location``.

    Missing or empty segments are null.
    """
    segments = F.split("detail_location", ",")
    return {
        level: null_if_empty(F.trim(F.try_element_at(segments, F.lit(-offset))))
        for offset, level in enumerate(("province", "district", "ward"), start=1)
    }


def phone_key(phone: Column | str) -> Column:
    """Normalize a phone number to a ten-digit key. Any other digit count, as in masked numbers, yields null."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) == 10, digits)


def ad_fields(document: Column | str) -> dict[str, Column]:
    """Extract the standard fields of a parsed ad document. A type mismatch nulls only the affected field."""

    def parse_integer(path: str) -> Column:
        quoted_digits = regexp_extract_or_null(
            string_at(document, path), r"^([0-9]{1,18})\z"
        )
        return F.coalesce(integer_at(document, path), quoted_digits.cast("bigint"))

    directions = F.filter(
        array_at(document, "$.params"),
        lambda entry: string_at(entry, "$.id") == "direction",
    )
    return {
        "subject": string_at(document, "$.ad.subject"),
        "province": string_at(document, "$.ad.province"),
        "district": string_at(document, "$.ad.district"),
        "ward": string_at(document, "$.ad.ward"),
        "seller_phone": string_at(document, "$.ad.seller.phone"),
        "price_vnd": parse_integer("$.ad.price"),
        "rooms": parse_integer("$.ad.rooms"),
        "seller_id": parse_integer("$.ad.seller.id"),
        "size_m2": F.coalesce(
            number_at(document, "$.ad.size"),
            to_decimal(string_at(document, "$.ad.size")),
        ),
        "n_images": F.array_size(array_at(document, "$.ad.images")),
        "direction": string_at(F.get(directions, 0), "$.value"),
    }
