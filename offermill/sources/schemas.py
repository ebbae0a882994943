"""Explicit schemas for the input tables, so that reads do not trigger a schema inference job."""

from pyspark.sql.types import StructType

CAPTURES_SCHEMA = (
    "capture_id bigint, url string, fetched_at timestamp, status int, body string"
)

LISTING_STORE_SCHEMA = (
    "record_id bigint, stored_at timestamp, url string, published_date string, real_estate_type string, "
    "published_by string, phone_number string, no_bedroom int, price double, price_text string, "
    "price_per_m2 string, area double, detail_location string, title string, project string, "
    "no_toilet int, description string"
)

AD_STORE_SCHEMA = "record_id bigint, stored_at timestamp, list_id bigint, list_time bigint, doc string"

# Appended ads also store a parsed variant. The raw JSON is kept because parsing loses formatting and key order.
PARSED_AD_STORE_SCHEMA = f"{AD_STORE_SCHEMA}, document variant"

TABLE_SCHEMAS = {
    "start_url_lines": "file_name string, line_no bigint, line string",
    "api_queries": "region_v2 bigint, cg int",
    "result_captures": CAPTURES_SCHEMA,
    "detail_captures": CAPTURES_SCHEMA,
    "api_list_captures": CAPTURES_SCHEMA,
    "api_ad_captures": CAPTURES_SCHEMA,
    "queue_messages": "message_id bigint, queue_name string, enqueued_at timestamp, body string",
    "dead_letters": "message_id bigint, queue_name string, rejected_at timestamp, body string",
    "listing_store": LISTING_STORE_SCHEMA,
    "ad_store": AD_STORE_SCHEMA,
    "log_lines": "log_id string, line_no bigint, line string",
    "typed_offers": "typed_id bigint, address string, title string, description string",
    "pages": "page_id bigint, url string, html string",
}

# Document database dumps, read only by the import jobs.
DUMP_SCHEMAS = {"listing_dump": "line string", "ad_dump": "line string"}

INPUT_SCHEMAS = TABLE_SCHEMAS | DUMP_SCHEMAS

# Composite keys that identify one version of an offer. A repost keeps the first column and changes the second.
LISTING_VERSION_KEY = ("url", "published_date")
AD_VERSION_KEY = ("list_id", "list_time")

# Sort keys for the order in which records were stored and captures were fetched.
STORE_ORDER = ("stored_at", "record_id")
FETCH_ORDER = ("fetched_at", "capture_id")


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string."""
    return StructType.fromDDL(schema).names
