"""Site-agnostic jobs over raw HTML archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.html import Profile, Selector, select_elements
from offermill.operators.fanout import ensure_parallelism
from offermill.operators.records import keep_last, labelled_union
from offermill.operators.skew import measure_keys, prune_by_keys
from offermill.registry import job
from offermill.session import limit_arrow_batches, materialize
from offermill.sources.inputs import Data, Inputs, read_table
from offermill.sources.schemas import FETCH_ORDER
from offermill.sources.workspace import Workspace

PAGE_KINDS = {"result": "result_captures", "detail": "detail_captures"}

LINK_PROFILE = {
    "links": Selector(
        "a",
        having="href",
        many=True,
        fields={"href": Selector(attribute="href"), "link_text": Selector()},
    ),
    "heading": Selector("h1"),
    "ad_text": Selector("div", "ad"),
}


@job
def html_snapshot_scan(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Deduplicate fetch attempts into a table of one response per page; return their metadata and body hashes.

    The latest attempt is kept even if it failed. Unreadable records are written to a quarantine table.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    unreadable_captures = {
        kind: inputs.unreadable_captures(name) for kind, name in PAGE_KINDS.items()
    }
    workspace.snapshot("unreadable_captures").replace(
        labelled_union("page_kind", unreadable_captures)
    )
    captures = labelled_union(
        "page_kind", {kind: inputs.table(name) for kind, name in PAGE_KINDS.items()}
    )
    # Most pages are fetched once. Find duplicates from the key columns, so that only their bodies are shuffled.
    page_key = ["page_kind", "url"]
    duplicates = materialize(
        captures.groupBy(*page_key).count().filter(F.col("count") > 1)
    )
    distribution = measure_keys(duplicates, page_key)
    unique_df = prune_by_keys(
        captures, duplicates, distribution, invert=True
    ).withColumn("attempts", F.lit(1))
    latest_df = keep_last(
        prune_by_keys(captures, duplicates, distribution),
        page_key,
        FETCH_ORDER,
        F.count("*").alias("attempts"),
    )
    responses = workspace.snapshot("responses").replace(
        latest_df.unionByName(unique_df), partition_by=["page_kind"]
    )
    return responses.select(
        "page_kind",
        "url",
        "capture_id",
        "fetched_at",
        "status",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
        "attempts",
    )


@job
def selector_extract(
    spark: SparkSession, data: Data, *, profile: Profile = LINK_PROFILE
) -> DataFrame:
    """Apply a selector profile to a table of pages; by default, extract their links, heading and ad text.

    The profile's single ``many`` selector is exploded into one row per match, indexed by ``pos``. A page
    without a match keeps one row, so that its other columns are not lost.
    """
    repeated_cols = [name for name, selector in profile.items() if selector.many]
    if len(repeated_cols) != 1:
        raise ValueError("the profile needs exactly one selector with many=True")
    (explode_col,) = repeated_cols
    pages = ensure_parallelism(read_table(spark, data, "pages"), "page_id")
    limit_arrow_batches(spark)
    parsed_pages = pages.select(
        "page_id", select_elements(F.col("html"), profile).alias("page")
    )
    matches = parsed_pages.select(
        "*", F.posexplode_outer(F.col("page")[explode_col]).alias("pos", explode_col)
    )
    page_cols = (
        F.col("page")[name].alias(name) for name in profile if name != explode_col
    )
    return matches.select(
        "page_id",
        "pos",
        f"{explode_col}.*" if profile[explode_col].fields else explode_col,
        *page_cols,
    )
