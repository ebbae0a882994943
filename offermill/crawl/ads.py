"""Crawl steps for the JSON API: read query totals, paginate the results and validate ad documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.config import AdApi
from offermill.crawl.responses import (
    NO_RESPONSE,
    attach_responses,
    latest,
    timeout_reason,
)
from offermill.crawl.tasks import BAD_TASK, ad_key, is_ad_task
from offermill.functions.columns import alias_columns
from offermill.functions.json import (
    array_at,
    integer_at,
    members,
    merge_json_objects,
    string_at,
    to_json_object,
    with_json_object,
    drop_json_keys,
)
from offermill.functions.text import fill_template
from offermill.operators.fanout import explode_range
from offermill.sources.schemas import AD_VERSION_KEY

QUERY_KEY = ("region_v2", "cg")


def list_url(page: Column, api: AdApi) -> Column:
    """Build the list URL for the row's query and a 1-based page number."""
    return fill_template(
        api.list_url,
        region_v2=F.col("region_v2"),
        cg=F.col("cg"),
        page=page,
        offset=page_offset(page, api),
        page_size=F.lit(api.page_size),
    )


def page_offset(page: Column, api: AdApi) -> Column:
    """Return the pagination offset for a 1-based page number."""
    return (page.cast("bigint") - 1) * api.page_size


def ad_url(api: AdApi) -> Column:
    """Build the ad document URL for the row's ``list_id``."""
    return fill_template(api.ad_url, list_id=F.col("list_id"))


def list_pages(captures: DataFrame) -> DataFrame:
    """Parse the latest capture per ``url`` into ``total``, ``entries`` (reduced to keys) and a failure ``reason``."""

    def parse_entry(ad: Column) -> Column:
        rejected_json = F.when(
            ~is_ad_task(ad), F.coalesce(F.to_json(ad), F.lit("null"))
        )
        return F.struct(*alias_columns(ad_key(ad)), rejected_json.alias("rejected"))

    ads = array_at("document", "$.ads")
    return latest(
        with_json_object(captures, "document", F.col("body")),
        integer_at("document", "$.total").alias("total"),
        F.transform(ads, parse_entry).alias("entries"),
        timeout_reason().when(ads.isNull(), "bad_json").alias("reason"),
    )


def parse_list_totals(captures: DataFrame) -> DataFrame:
    """Parse captures like ``list_pages``, but return the count ``n_ads`` instead of the entries."""
    ads = array_at("document", "$.ads")
    return latest(
        with_json_object(captures, "document", F.col("body")),
        integer_at("document", "$.total").alias("total"),
        F.array_size(ads).alias("n_ads"),
        timeout_reason().when(ads.isNull(), "bad_json").alias("reason"),
    )


def with_probe_url(queries: DataFrame, api: AdApi) -> DataFrame:
    """Return each query's key columns and the ``url`` of its first page."""
    return queries.select(*QUERY_KEY, list_url(F.lit(1), api).alias("url"))


def probe_queries(queries: DataFrame, pages: DataFrame, api: AdApi) -> DataFrame:
    """Join each distinct query to its first page to get its ``probe_url`` and its ``total`` or failure ``reason``."""
    probes = with_probe_url(queries, api).distinct()
    return validate_probes(
        attach_responses(probes, pages.select("url", "total", "reason")), api
    )


def validate_probes(probes: DataFrame, api: AdApi) -> DataFrame:
    """Derive each query's failure ``reason`` from its first page, and rename ``url`` to ``probe_url``."""
    reason = (
        F.when(F.col("reason") == NO_RESPONSE, NO_RESPONSE)
        .when(F.col("total").isNull(), "bad_json")
        .when(F.col("total") > F.lit(api.max_total), "bad_total")
    )
    return probes.withColumn("reason", reason).withColumnRenamed("url", "probe_url")


def has_pages() -> Column:
    """Return whether a probed query can be paginated."""
    return F.col("reason").isNull() & (F.col("total") >= 0)


def explode_query_pages(probed_queries: DataFrame, api: AdApi) -> DataFrame:
    """Explode each valid query into one row per ``page``, with its ``url``.

    A total that is an exact multiple of the page size produces one extra page.
    """
    valid_queries = probed_queries.filter(has_pages()).select(*QUERY_KEY, "total")
    pages = explode_range(
        valid_queries, "page", 1, F.expr(f"total div {api.page_size:d} + 1"), "bigint"
    )
    return pages.withColumn("url", list_url(F.col("page"), api))


def explode_entries(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per entry, with its ``pos`` and its key or a rejection ``reason``."""
    valid_pages = pages.filter(F.col("reason").isNull()).withColumnRenamed(
        "url", "page_url"
    )
    entries = valid_pages.select(
        "*", F.posexplode("entries").alias("pos", "entry")
    ).select("*", "entry.*")
    return entries.drop("entries", "entry").withColumn(
        "reason", F.when(F.col("rejected").isNotNull(), BAD_TASK)
    )


def validate_ads(captures: DataFrame) -> DataFrame:
    """Add the parsed ``document``, and a failure ``reason`` unless it is a JSON object with HTTP status 200."""
    reason = (
        timeout_reason()
        .when(~F.col("status").eqNullSafe(200), "http_status")
        .when(F.col("document").isNull(), "bad_json")
    )
    return with_json_object(captures, "document", F.col("body")).withColumn(
        "reason", reason
    )


def with_content(captures: DataFrame) -> DataFrame:
    """Add ``content`` for valid captures and a failure ``reason`` for invalid ones.

    The content is the raw response body with any top-level ``AD_VERSION_KEY`` fields removed.
    """
    content = F.when(
        F.col("reason").isNull(),
        drop_json_keys(F.col("document"), F.col("body"), AD_VERSION_KEY),
    )
    return validate_ads(captures).withColumn("content", content)


def ad_responses(captures: DataFrame) -> DataFrame:
    """Return the ``content`` or failure ``reason`` of the latest capture per ``url``."""
    return latest(with_content(captures), "content", "reason")


def embed_task_metadata(task_responses: DataFrame) -> DataFrame:
    """Replace ``content`` with ``doc``, merging the task's ``list_id`` and ``list_time`` into the JSON."""
    merged_doc = merge_json_objects(to_json_object(*AD_VERSION_KEY), F.col("content"))
    return task_responses.withColumn("doc", merged_doc).drop("content")


def extract_document_metadata(ads: DataFrame) -> DataFrame:
    """Return appended ads with the key, top-level field names and subject extracted from their documents."""
    return ads.select(
        *AD_VERSION_KEY,
        "doc",
        *(
            value.alias(f"doc_{name}")
            for name, value in ad_key(F.col("document")).items()
        ),
        F.array_join(F.sort_array(F.map_keys(members(F.col("document")))), ",").alias(
            "top_names"
        ),
        string_at("document", "$.ad.subject").alias("subject"),
    )
