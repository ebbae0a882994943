"""Reference parsing rules for a single page, message or document, in plain Python and independent of the library."""

import json
import re

HOST = "https://listings.example"
AD_URL = "https://ads.example/ad/{}"
LIST_URL = "https://ads.example/list?region_v2={}&cg={}&o={}&page={}&st=s,k&limit=20&w=1&key_param_included=true"

# The site's category slugs in order of precedence, and its CSS class names.
SLUGS = (
    "can-ho-chung-cu",
    "nha-rieng",
    "nha-biet-thu-lien-ke",
    "nha-mat-pho",
    "shophouse-nha-pho-thuong-mai",
    "dat-dat-nen",
)
MARKUP = {
    "pager": ("a", "re__pagination-number"),
    "no_results": ("div", "re__srp-empty js__srp-empty"),
    "card": ("a", "js__product-link-for-product-id"),
    "date": ("span", "re__card-published-info-published-at"),
    "title": ("h1", "re__pr-title pr-title js__pr-title"),
    "address": ("span", "re__pr-short-description js__pr-address"),
    "description": (
        "div",
        "re__section-body re__detail-content js__section-body js__pr-description js__tracking",
    ),
    "publisher": ("div", "re__contact-name js_contact-name"),
    "phone": ("span", "phoneEvent js__phone-event"),
    "short_info": ("div", "re__pr-short-info-item js__pr-short-info-item"),
    "spec": ("div", "re__pr-specs-content-item"),
}
ITEM_SPANS = {
    "short_info": ("title", "value", "ext"),
    "spec": (
        "re__pr-specs-content-item-title",
        "re__pr-specs-content-item-value",
        None,
    ),
}


def category(url):
    return next((slug.replace("-", "_") for slug in SLUGS if slug in url), None)


def parse_integer(text, unit=""):
    cleaned = (text or "").strip(unit).strip()
    return int(cleaned) if re.fullmatch(r"[+-]?[0-9]{1,9}", cleaned) else None


def parse_decimal(text, unit="", dots="."):
    cleaned = (text or "").strip(unit).replace(".", dots).replace(",", ".").strip()
    return (
        float(cleaned)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", cleaned)
        else None
    )


def cards(page):
    links = page.all(*MARKUP["card"])
    return [
        (link.attributes.get("href"), link.first(*MARKUP["date"], "aria-label"))
        for link in links
    ]


def items(page, block):
    elements = page.all(*MARKUP[block])
    return [
        tuple(name and item.first("span", name) for name in ITEM_SPANS[block])
        for item in elements
    ]


def price(value, extra, dots="."):
    price_texts = [value, extra and extra.strip("~")]
    total_raw, unit_raw = (
        reversed(price_texts) if "triệu/m²" in (value or "") else price_texts
    )
    magnitude = next(
        (suffix for suffix in ("tỷ", "triệu") if suffix in (total_raw or "")), None
    )
    amount = magnitude and parse_decimal(total_raw, f" {magnitude}", dots)
    per_m2 = unit_raw and unit_raw.translate({ord("~"): None, ord(","): "."}).strip(
        " triệu/m²"
    )
    return {
        "total_raw": total_raw,
        "unit_raw": unit_raw,
        "price": amount / 1000 if amount and magnitude == "triệu" else amount,
        "price_text": None if magnitude else total_raw,
        "price_per_m2": per_m2,
        "price_per_m2_million": parse_decimal(per_m2),
        "reason": (
            "bad_item"
            if value is None
            else "bad_price" if magnitude and amount is None else None
        ),
    }


def iter_validation_errors(page):
    if not page.all(*MARKUP["address"]):
        yield "missing_address"
    for label, value, extra in items(page, "short_info"):
        yield {
            None: "bad_item",
            "Mức giá": price(value, extra)["reason"],
            "Diện tích": value is not None
            and parse_decimal(value, " m²") is None
            and "bad_area",
            "Phòng ngủ": value is not None
            and parse_integer(value, " PN") is None
            and "bad_bedroom",
        }.get(label)
    for label, value, _ in items(page, "spec"):
        yield {
            None: "bad_item",
            "Số toilet": parse_integer(value, " phòng") is None and "bad_toilet",
        }.get(label)
    if not page.all(*MARKUP["title"]):
        yield "missing_title"


def project(url):
    *prefixes, suffix = url.split("-prj-")
    return suffix.partition("/")[0] if prefixes else None


def listing(url, page):
    """Extract all fields used by any job from a detail page."""
    summary, specs = (
        {label: values for label, *values in items(page, block)} for block in ITEM_SPANS
    )
    missing_item = (None, None)
    text_fields = {
        name: page.first(*MARKUP[name])
        for name in ("title", "address", "description", "phone")
    }
    address = text_fields["address"]
    phone = text_fields["phone"]
    phone = phone and phone.replace(
        "Hie\u0323\u0302n so\u0302\u0301", "Hi\u1ec7n s\u1ed1"
    )
    price_texts = summary.get("Mức giá", missing_item)
    area, bedrooms = (
        summary.get(label, missing_item)[0] for label in ("Diện tích", "Phòng ngủ")
    )
    toilets = specs.get("Số toilet", missing_item)[0]
    return {
        "url": url,
        **text_fields,
        **price(*price_texts),
        "has_price": "Mức giá" in summary,
        "price_raw": price_texts[0],
        "ext_raw": price_texts[1],
        "area_raw": area,
        "bedroom_raw": bedrooms,
        "toilet_raw": toilets,
        "area": parse_decimal(area, " m²"),
        "no_bedroom": parse_integer(bedrooms, " PN"),
        "no_toilet": parse_integer(toilets, " phòng"),
        "published_by": page.first(*MARKUP["publisher"], "title"),
        "phone_number": phone
        and phone.strip(" \n").strip(" Hins\u00b7\u00ea\u00f4\u0301\u0323\u1ec7\u1ed1"),
        "detail_location": (
            address.partition(",")[2] if "Dự án" in (address or "") else address
        ),
        "project": project(url),
        "reason": next(filter(None, iter_validation_errors(page)), None),
    }


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_json_integer(value):
    return type(value) is int and -(2**63) <= value < 2**63


def get_nested_value(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def ad_key(task):
    """Return the (list_id, list_time) version key of a decoded ad task or list entry, or None if it is invalid."""
    if (
        not isinstance(task, dict)
        or "list_time" not in task
        or not is_json_integer(task.get("list_id"))
    ):
        return None
    is_valid = task["list_time"] is None or is_json_integer(task["list_time"])
    return (task["list_id"], task["list_time"]) if is_valid else None


def decode(queue, body):
    fields = dict.fromkeys(
        ("url", "published_date", "real_estate_type", "list_id", "list_time", "reason")
    )
    task = parse_json_object(body) or {}
    text_fields = {
        name: task.get(name) for name in ("url", "published_date", "real_estate_type")
    }
    if queue == "pages":
        return fields | {"url": body}
    if (
        queue == "listings"
        and text_fields["url"] is not None
        and all(isinstance(v, str | None) for v in text_fields.values())
    ):
        return fields | text_fields
    if queue == "ads" and ad_key(task):
        return fields | dict(zip(("list_id", "list_time"), ad_key(task)))
    return fields | {"reason": "bad_task"}


def walk_json(value, numbered, path="$"):
    """Recursively yield the JSON path and value of every descendant of ``value``."""
    if isinstance(value, dict):
        children = [(f"{path}.{name}", child) for name, child in value.items()]
    elif isinstance(value, list):
        children = [
            (f"{path}[{index if numbered else ''}]", child)
            for index, child in enumerate(value)
        ]
    else:
        children = []
    for child_path, child in children:
        yield child_path, child
        yield from walk_json(child, numbered, child_path)


def json_type(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")
