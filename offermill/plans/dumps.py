"""Import and export the listing and ad stores as document database dumps in newline-delimited Extended JSON.

A document's ``_id`` starts with its storage timestamp in seconds; the remainder orders documents within
that second. A listing document has a single ``price``, which is either a number or the displayed text.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offermill.crawl.responses import accepted
from offermill.crawl.tasks import ad_key, is_ad_task
from offermill.functions.columns import evaluate_once, alias_columns
from offermill.functions.json import (
    integer_at,
    members,
    merge_json_objects,
    number_at,
    string_at,
    to_json_object,
    with_json,
    with_json_object,
    drop_json_keys,
)
from offermill.functions.text import regexp_extract_or_null
from offermill.operators.ordered import with_window_columns, position
from offermill.registry import job
from offermill.session import materialize
from offermill.sources import schemas
from offermill.sources.inputs import Data, read_table
from offermill.sources.schemas import AD_VERSION_KEY, STORE_ORDER
from offermill.sources.workspace import Workspace

REQUIRED_LISTING_FIELDS = ("url", "real_estate_type", "detail_location", "title")

# Matches a finite number in canonical Extended JSON.
_EXTENDED_JSON_NUMBER = (
    r'\{\s*"\$number(?:Int|Long|Double)"\s*:\s*"(-?[0-9][0-9.eE+-]*)"\s*\}'
)


@job
def listing_import(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Import a dump of listing documents into a listing store for downstream jobs.

    A line with a missing required field or a field of the wrong type is quarantined in full.
    """
    fields = [
        field
        for field in StructType.fromDDL(schemas.LISTING_STORE_SCHEMA)
        if field.name not in STORE_ORDER
    ]
    columns = {
        field.name: _extract_typed_field(
            f"$.{field.name}", field.dataType.simpleString()
        )
        for field in fields
    }
    columns["price_text"] = string_at("document", "$.price")
    json_keys = [name for name in columns if name != "price_text"]
    non_null_fields = F.map_filter(
        members(F.col("document")),
        lambda k, v: k.isin(json_keys) & ~F.is_variant_null(v),
    )
    has_invalid_field = F.size(non_null_fields) > sum(
        F.isnotnull(name).cast("int") for name in columns
    )
    has_missing_field = F.greatest(*map(F.isnull, REQUIRED_LISTING_FIELDS))
    reason = F.when(has_invalid_field, "bad_field").when(
        has_missing_field, "missing_field"
    )
    return _import_dump(
        read_table(spark, data, "listing_dump"),
        columns,
        reason,
        Workspace(spark, out),
        "listing",
    )


@job
def ad_import(spark: SparkSession, data: Data, out: str | None = None) -> DataFrame:
    """Import a dump of ad documents into an ad store for downstream jobs.

    A line is quarantined in full unless it has both an integer ``list_id`` and a ``list_time``.
    """
    document = F.col("document")
    columns = {
        **ad_key(document),
        "doc": drop_json_keys(document, F.col("text"), ["_id"]),
    }
    reason = F.when(~is_ad_task(document), "missing_field")
    return _import_dump(
        read_table(spark, data, "ad_dump"), columns, reason, Workspace(spark, out), "ad"
    )


@job
def listing_export(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Export the listing store as a document database dump and return its lines."""
    store = read_table(spark, data, "listing_store")
    price = F.coalesce(
        _to_extended_json_number("price"), F.col("price_text").cast("variant")
    )
    fields = [
        name for name in store.columns if name not in (*STORE_ORDER, "price_text")
    ]
    documents = store.withColumns(
        {"price": price, "area": _to_extended_json_number("area")}
    )
    return _export_dump(
        documents,
        to_json_object(_object_id(), *fields),
        Workspace(spark, out),
        "listing",
    )


@job
def ad_export(spark: SparkSession, data: Data, out: str | None = None) -> DataFrame:
    """Export the ad store as a document database dump and return its lines."""
    ads = with_json(read_table(spark, data, "ad_store"), "document", "doc")
    document = F.col("document")

    def build_document(*override_fields: str) -> Column:
        content = drop_json_keys(document, F.col("doc"), ["_id", *override_fields])
        return merge_json_objects(
            to_json_object(_object_id(), *override_fields), content
        )

    # Nearly every document already contains its record's key and does not need to be rewritten.
    has_key = is_ad_task(document) & (
        F.struct(*alias_columns(ad_key(document))) == F.struct(*AD_VERSION_KEY)
    )
    line = F.when(has_key, build_document()).otherwise(build_document(*AD_VERSION_KEY))
    return _export_dump(ads, line, Workspace(spark, out), "ad")


def _import_dump(
    lines: DataFrame,
    columns: Mapping[str, Column],
    field_error: Column,
    workspace: Workspace,
    store_name: str,
) -> DataFrame:
    """Write valid records to ``<store_name>_store``, numbered in ``_id`` order, and quarantine invalid lines."""
    line = F.col("line")
    plain_json = F.when(
        line.contains("$number"), F.regexp_replace(line, _EXTENDED_JSON_NUMBER, "$1")
    ).otherwise(line)
    json_lines = lines.filter(F.trim(line) != "").withColumn(
        "text", evaluate_once(plain_json)
    )
    object_id = F.lower(
        regexp_extract_or_null(
            string_at("document", "$._id['$oid']"), r"^(\p{XDigit}{24})\z"
        )
    )
    stored_at = F.timestamp_seconds(
        F.conv(F.substring(object_id, 1, 8), 16, 10).cast("bigint")
    )
    metadata = {
        "_id": object_id,
        "_read_order": F.monotonically_increasing_id(),
        "stored_at": stored_at,
    }
    reason = (
        F.when(F.isnull("document"), "bad_json")
        .when(F.isnull("stored_at"), "bad_id")
        .otherwise(field_error)
    )
    parsed = with_json_object(json_lines, "document", F.col("text"))
    validated = parsed.select(
        *alias_columns(metadata | columns), "line", "document"
    ).withColumn("reason", reason)
    records = materialize(
        validated.withColumn("line", F.when(F.isnotnull("reason"), line)).drop(
            "document"
        )
    )
    workspace.snapshot(f"unreadable_{store_name}_documents").replace(
        records.select("line", "reason").dropna()
    )
    valid_records = accepted(records).withColumn("_dump", F.lit(store_name))
    numbered = with_window_columns(
        valid_records, ["_dump"], ["_id", "_read_order"], {"record_id": position()}
    )
    return workspace.snapshot(f"{store_name}_store").replace(
        numbered.select("record_id", "stored_at", *columns)
    )


def _export_dump(
    records: DataFrame, line: Column, workspace: Workspace, store_name: str
) -> DataFrame:
    path = workspace.snapshot(f"{store_name}_dump").replace_with(
        records.select(_to_single_line(line)).write.text
    )
    return workspace.spark.read.text(path).toDF("line")


def _extract_typed_field(path: str, data_type: str) -> Column:
    if data_type == "double":
        non_finite = string_at("document", f"{path}['$numberDouble']").try_cast(
            data_type
        )
        return F.coalesce(number_at("document", path), non_finite)
    return (
        integer_at("document", path).try_cast(data_type)
        if data_type == "int"
        else string_at("document", path)
    )


def _to_extended_json_number(column_name: str) -> Column:
    """Convert a double to a variant, using ``$numberDouble`` for NaN and infinities, which JSON cannot represent."""
    number = F.col(column_name)
    wrapped = F.to_variant_object(
        F.struct(number.cast("string").alias("$numberDouble"))
    )
    return F.when(F.abs(number) >= float("inf"), wrapped).otherwise(
        number.cast("variant")
    )


def _object_id() -> Column:
    """Build an order-preserving ObjectId from epoch seconds, microseconds and the low 44 bits of ``record_id``."""
    microsecond = F.pmod(F.unix_micros("stored_at"), F.lit(10**6))
    id_bits = F.pmod("record_id", F.lit(2**44))
    hex_id = F.format_string(
        "%08x%05x%011x", F.unix_seconds("stored_at"), microsecond, id_bits
    )
    return F.struct(hex_id.alias("$oid")).alias("_id")


def _to_single_line(json_text: Column) -> Column:
    """Replace line breaks with spaces. This is safe because valid JSON only allows them between tokens."""
    return F.regexp_replace(json_text, r"[\r\n]", " ")
