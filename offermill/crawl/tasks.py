"""Read and decode messages from the three work queues: page URLs, JSON listing tasks and JSON ad tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.json import integer_at, string_at, value_at, with_json_object
from offermill.sources.inputs import Inputs

PAGES = "pages"
LISTINGS = "listings"
ADS = "ads"

BAD_TASK = "bad_task"


def read_pending_messages(inputs: Inputs, *queues: str) -> DataFrame:
    """Read messages from the given queues, deduplicating redeliveries."""
    return (
        inputs.table("queue_messages")
        .filter(F.col("queue_name").isin(*queues))
        .distinct()
    )


def decode_tasks(messages: DataFrame) -> DataFrame:
    """Parse ``body`` into the five task fields, or set a ``reason`` if it is not a valid task for its queue.

    Fields of other queues, and all fields of an invalid task, are null. Unknown JSON keys are ignored.
    """
    queue, task = F.col("queue_name"), F.col("_task")
    parsed = with_json_object(messages, "_task", F.when(queue != PAGES, F.col("body")))
    is_valid = F.when(queue == LISTINGS, _is_listing_task(task)).when(
        queue == ADS, is_ad_task(task)
    )
    validated = parsed.withColumn(
        "_valid_in", F.when(is_valid.otherwise(queue == PAGES), queue)
    )
    listing, ad = (F.when(F.col("_valid_in") == name, task) for name in (LISTINGS, ADS))
    fields = {
        "url": F.when(queue == PAGES, F.col("body")).otherwise(
            string_at(listing, "$.url")
        ),
        "published_date": string_at(listing, "$.published_date"),
        "real_estate_type": string_at(listing, "$.real_estate_type"),
        **ad_key(ad),
        "reason": F.when(F.col("_valid_in").isNull(), BAD_TASK),
    }
    return validated.withColumns(fields).drop("_task", "_valid_in")


def ad_key(task: Column) -> dict[str, Column]:
    """Extract ``list_id`` and ``list_time`` from a parsed JSON object."""
    return {
        "list_id": integer_at(task, "$.list_id"),
        "list_time": integer_at(task, "$.list_time"),
    }


def is_ad_task(task: Column) -> Column:
    """Check that a parsed JSON value has an integer ``list_id`` and a ``list_time`` that is an integer or null."""
    return (_type_of(task, "list_id") == "BIGINT") & _type_of(task, "list_time").isin(
        "BIGINT", "VOID"
    )


def _is_listing_task(task: Column) -> Column:
    def is_optional_string(field_name: str) -> Column:
        return _type_of(task, field_name).isin("STRING", "VOID", "ABSENT")

    has_url = _type_of(task, "url") == "STRING"
    return (
        has_url
        & is_optional_string("published_date")
        & is_optional_string("real_estate_type")
    )


def _type_of(task: Column, field_name: str) -> Column:
    return F.coalesce(
        F.schema_of_variant(value_at(task, f"$.{field_name}")), F.lit("ABSENT")
    )
