"""Maintenance jobs for the append-only listing store: compaction, current state, history and data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.columns import alias_columns
from offermill.functions.dates import month_of, start_of_day
from offermill.functions.offers import (
    is_priced,
    phone_key,
    places,
    publication_day,
    unit_price,
)
from offermill.functions.text import to_decimal
from offermill.operators.ordered import (
    next_row,
    with_window_columns,
    position,
    previous_row,
)
from offermill.operators.records import keep_last
from offermill.operators.skew import measure_keys
from offermill.operators.upsert import init_target, upsert_newer
from offermill.registry import job
from offermill.session import materialize
from offermill.sources.inputs import Data, read_table
from offermill.sources.schemas import LISTING_VERSION_KEY, STORE_ORDER
from offermill.sources.stores import listing_versions, with_copy_counts
from offermill.sources.workspace import Workspace


@job
def listing_store_compact(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Deduplicate the store, keeping the first record of each version and adding a typed date and unit price.

    The retained records (``records=kept``) and their duplicates (``records=removed``) are written
    in one pass, and committed together only if their row counts reconcile with the store's.
    """
    store = read_table(spark, data, "listing_store")
    flagged = with_copy_counts(store).withColumns(
        {
            "published_on": publication_day(),
            "price_per_m2_million": to_decimal("price_per_m2"),
            "records": F.when(F.col("copies").isNull(), "removed").otherwise("kept"),
        }
    )

    def validate_row_counts(df: DataFrame) -> None:
        expected_count, (row_count, copy_count) = (
            store.count(),
            df.agg(F.count("*"), F.sum("copies")).first(),
        )
        if row_count != expected_count or (copy_count or 0) != expected_count:
            raise ValueError(
                f"{expected_count} records became {row_count} rows that stand for {copy_count}"
            )

    table = Workspace(spark, out).snapshot("compacted_listings")
    written = table.replace(
        flagged, partition_by=["records", "real_estate_type"], check=validate_row_counts
    )
    # An empty string partition value is read back as null.
    return (
        written.filter(F.col("records") == "kept")
        .fillna({"real_estate_type": ""})
        .select(
            *LISTING_VERSION_KEY,
            "record_id",
            "real_estate_type",
            "published_on",
            "price",
            "area",
            "price_per_m2_million",
            "copies",
        )
    )


@job
def listing_current_upsert(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Upsert records stored on or after the UTC date ``since`` into a table of each listing's latest record.

    The first run initialises the table from the older records; by default, those before the store's last
    month. By default, later runs upsert all records, which is always safe: an older record never
    replaces a newer one.
    """
    store = read_table(spark, data, "listing_store")
    table = Workspace(spark, out).snapshot("current_listings")
    previous_value_columns = {"previous_price": "price"}
    if since is None and not table.exists():
        since = store.agg(month_of(F.max("stored_at"))).first()[0]
    is_new = F.col("stored_at") >= start_of_day(since) if since else F.lit(True)
    baseline, updates = (
        keep_last(store.filter(condition), ["url"], STORE_ORDER)
        for condition in (~is_new, is_new)
    )
    target = (
        table.read()
        if table.exists()
        else table.replace(init_target(baseline, previous_value_columns))
    )
    merged = table.replace(
        upsert_newer(target, updates, "url", STORE_ORDER, previous_value_columns)
    )
    return merged.select(
        "url",
        "record_id",
        "stored_at",
        "published_date",
        "price",
        "area",
        "action",
        *previous_value_columns,
    )


@job
def listing_version_history(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Write each listing's version history (SCD Type 2) in storage order, with validity periods and price changes."""
    store = read_table(spark, data, "listing_store")
    window_columns = {
        "version_no": position(),
        "before": previous_row("price"),
        "after": next_row("stored_at"),
    }
    versions = with_window_columns(
        listing_versions(store, "price"),
        ["url"],
        STORE_ORDER,
        window_columns,
        measure_keys(store, ["url"]),
    )
    history = versions.select(
        "url",
        F.col("version_no").cast("int"),
        "published_date",
        F.col("stored_at").alias("valid_from"),
        F.col("after.stored_at").alias("valid_to"),
        F.col("after").isNull().alias("is_current"),
        "price",
        (F.col("price") - F.col("before.price")).alias("price_change"),
    )
    return Workspace(spark, out).snapshot("listing_history").replace(history)


@job
def listing_store_quality(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Count violations of each data quality check by category and month, and write the failing record IDs."""
    store = read_table(spark, data, "listing_store")
    location = places()
    checks = {
        "repeated_version": F.col("copies").isNull(),
        "missing_date": F.col("published_date").isNull(),
        "bad_date": F.col("published_date").isNotNull() & publication_day().isNull(),
        "not_priced": ~is_priced(),
        "bad_unit_price": F.col("price_per_m2").isNotNull()
        & to_decimal("price_per_m2").isNull(),
        "no_district": location["district"].isNull() | location["province"].isNull(),
        "no_phone": phone_key("phone_number").isNull(),
    }
    group_keys = ["real_estate_type", "stored_month"]
    records = with_copy_counts(store).withColumn("stored_month", month_of("stored_at"))
    check_results = materialize(
        records.select("record_id", *group_keys, *alias_columns(checks))
    )

    check_names = list(checks)
    failed_checks = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in check_names))
    )
    failures = check_results.filter(F.greatest(*check_names)).select(
        "record_id", failed_checks.alias("failed_checks")
    )
    Workspace(spark, out).snapshot("failing_listings").replace(failures)
    violation_counts = (F.count_if(name).alias(name) for name in check_names)
    counts = check_results.groupBy(*group_keys).agg(
        F.count("*").alias("records"), *violation_counts
    )
    counts_by_check = counts.unpivot(
        [*group_keys, "records"], check_names, "check_name", "violations"
    )
    return counts_by_check.select(*group_keys, "check_name", "records", "violations")


@job
def price_consistency_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Find records whose computed price per square metre differs from the displayed one by more than 10%.

    A ratio of about 1000 means that an area such as '1.200' was parsed as 1.2, so a repaired area is returned.
    """
    records = read_table(spark, data, "listing_store").withColumn(
        "stated", to_decimal("price_per_m2")
    )
    ratio = F.col("ratio")
    with_ratio = records.filter(F.col("stated") > 0).withColumn(
        "ratio", F.try_divide(unit_price(), "stated")
    )
    is_separator_error = ratio.between(900, 1100)
    return with_ratio.filter((ratio < 0.9) | (ratio > 1.1)).select(
        "record_id",
        "url",
        "stated",
        "ratio",
        F.when(is_separator_error, "area_thousands").otherwise("other").alias("cause"),
        F.when(is_separator_error, 1000 * F.col("area")).alias("repaired_area"),
    )
