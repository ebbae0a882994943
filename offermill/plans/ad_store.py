"""Maintenance jobs for the schemaless ad store: flattening, upserts, schema profiling and version diffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_API, AdApi
from offermill.functions.columns import alias_columns
from offermill.functions.dates import from_epoch_millis
from offermill.functions.json import with_json
from offermill.functions.json_paths import changed_leaves, path_counts
from offermill.functions.offers import ad_fields
from offermill.operators.fanout import ensure_parallelism
from offermill.operators.ordered import with_window_columns, previous_row
from offermill.operators.records import keep_last
from offermill.operators.upsert import init_target, upsert_newer
from offermill.plans.api_crawl import api_ingest
from offermill.registry import job
from offermill.session import materialize
from offermill.sources.inputs import Data, Inputs, read_ad_store, read_table
from offermill.sources.schemas import AD_VERSION_KEY, STORE_ORDER
from offermill.sources.stores import with_documents
from offermill.sources.workspace import Workspace


@job
def ad_flatten(spark: SparkSession, data: Data, out: str | None = None) -> DataFrame:
    """Flatten the common fields of every stored ad document and write them as a typed table."""
    flat_ads = with_documents(
        ensure_parallelism(read_ad_store(spark, data), "record_id")
    ).select(
        "record_id",
        "list_id",
        from_epoch_millis(F.col("list_time")).alias("listed_at"),
        *alias_columns(ad_fields("document")),
    )
    return Workspace(spark, out).snapshot("flat_ads").replace(flat_ads)


@job
def ad_current_upsert(
    spark: SparkSession, data: Data, out: str | None = None, *, api: AdApi = DEFAULT_API
) -> DataFrame:
    """Crawl the API and upsert the results into a table of each ad's latest document by ``list_time``.

    The first run initializes the table from the ad store. Every run merges all records crawled since then,
    so a failure between the crawl and the upsert causes no data loss.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    store = workspace.ads(inputs)
    table = workspace.snapshot("current_ads")

    def get_latest_ads(records: DataFrame) -> DataFrame:
        return keep_last(
            records.drop("document"), ["list_id"], ["list_time", "record_id"]
        )

    target = (
        table.read()
        if table.exists()
        else table.replace(init_target(get_latest_ads(store.initial), {}))
    )
    api_ingest(spark, inputs, workspace.root, api=api)
    merged_ads = table.replace(
        upsert_newer(
            target, get_latest_ads(store.appended.read()), "list_id", ["list_time"], {}
        )
    )
    parsed_ads = with_json(merged_ads, "document", "doc").withColumns(
        ad_fields("document")
    )
    return parsed_ads.select(*AD_VERSION_KEY, "action", "subject", "price_vnd")


@job
def ad_schema_profile(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Profile every JSON path and type in the stored documents, with counts and first and last seen times.

    The IDs of unparseable documents are written to a quarantine table.
    """
    store = ensure_parallelism(read_table(spark, data, "ad_store"), "record_id")
    workspace = Workspace(spark, out)
    counts = materialize(
        path_counts(store.withColumn("time", F.unix_micros("stored_at")))
    )
    _quarantine(
        counts.select(F.col("unreadable_id").alias("record_id")).dropna(),
        workspace,
        "unprofiled_ads",
    )
    profile = (
        counts.dropna(subset="path")
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("records").alias("records"),
            F.timestamp_micros(F.min("first")).alias("first_stored_at"),
            F.timestamp_micros(F.max("last")).alias("last_stored_at"),
        )
    )
    return workspace.snapshot("ad_schema_profile").replace(profile)


@job
def ad_version_diff(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """List the JSON leaf fields that were added, removed or changed between consecutive documents of an ad.

    Key order, escaping, number formatting and ``list_time`` are ignored. Pairs in which either
    document is unparseable are written to a quarantine table.
    """
    store = read_table(spark, data, "ad_store")
    workspace = Workspace(spark, out)
    pairs = with_window_columns(
        store, ["list_id"], STORE_ORDER, {"before": previous_row("record_id", "doc")}
    )
    diffs = materialize(
        pairs.filter(F.col("doc") != F.col("before.doc")).select(
            "record_id",
            "list_id",
            F.col("before.record_id").alias("previous_record_id"),
            changed_leaves(F.col("before.doc"), F.col("doc")).alias("changes"),
        )
    )
    _quarantine(
        diffs.filter(F.col("changes").isNull()).drop("changes"),
        workspace,
        "uncompared_ads",
    )
    field_diffs = diffs.select("*", F.inline("changes")).filter(
        F.col("path") != "$.list_time"
    )
    changes = field_diffs.select(
        "record_id", "path", "list_id", "previous_record_id", "change"
    )
    return workspace.snapshot("ad_version_diff").replace(changes)


def _quarantine(records: DataFrame, workspace: Workspace, table_name: str) -> None:
    workspace.snapshot(table_name).replace(
        records.withColumn("reason", F.lit("bad_json"))
    )
