"""Fetcher audits: seed URL validation and retry success rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_SITE, ListingSite
from offermill.crawl.responses import ENDPOINTS, fetch_error_reason
from offermill.crawl.walks import probed_seeds
from offermill.functions.dates import DAY, HOUR, MICROS, MINUTE
from offermill.functions.text import WHITE_SPACE, strip
from offermill.operators.ordered import with_window_columns, previous_row
from offermill.operators.records import labelled_union
from offermill.operators.skew import measure_keys
from offermill.registry import job
from offermill.sources.inputs import Data, Inputs
from offermill.sources.schemas import FETCH_ORDER

# Retry delay buckets and their inclusive upper bounds in seconds.
RETRY_DELAYS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


@job
def seed_audit(
    spark: SparkSession, data: Data, *, site: ListingSite = DEFAULT_SITE
) -> DataFrame:
    """List the seed URLs that waste fetches or mislabel listings, with all findings for each.

    The crawler uses seeds verbatim. For an on-site seed with leading or trailing whitespace or slashes,
    ``corrected_url`` holds the replacement.
    """
    seed_url = F.col("seed_url")
    stripped_url = strip(seed_url, f"{WHITE_SPACE}/")
    is_on_site = stripped_url.startswith(f"{site.host}/")
    category_count = sum(
        seed_url.contains(slug).cast("int") for slug in site.category_slugs
    )
    findings = F.concat_ws(
        ",",
        F.when(~is_on_site, "not_on_site").when(stripped_url != seed_url, "untidy"),
        F.when(F.col("lines") > 1, "repeated"),
        F.when(category_count == 0, "unknown_category").when(
            category_count > 1, "several_categories"
        ),
        "reason",
    )
    corrected_url = F.when(is_on_site & (stripped_url != seed_url), stripped_url)
    seeds = probed_seeds(Inputs.of(spark, data), site)
    audited = seeds.select(
        seed_url,
        "lines",
        findings.alias("findings"),
        corrected_url.alias("corrected_url"),
    )
    return audited.filter(F.col("findings") != "")


@job
def retry_yield(spark: SparkSession, data: Data) -> DataFrame:
    """Compute how often a failed fetch succeeds on the next attempt, by endpoint, failure type and retry delay.

    This shows which failures are worth retrying, and after how long.
    """
    inputs = Inputs.of(spark, data)
    captures = labelled_union(
        "endpoint",
        {endpoint: inputs.table(name) for endpoint, name in ENDPOINTS.items()},
    )
    page_key = ["endpoint", "url"]
    attempts = with_window_columns(
        captures.select(*page_key, *FETCH_ORDER, fetch_error_reason().alias("fault")),
        page_key,
        FETCH_ORDER,
        {"before": previous_row("fetched_at", "fault")},
        measure_keys(captures, page_key),
    )
    delay_micros = F.unix_micros("fetched_at") - F.unix_micros("before.fetched_at")
    delay_bucket = F.coalesce(
        *(
            F.when(delay_micros <= seconds * MICROS, name)
            for name, seconds in RETRY_DELAYS.items()
        ),
        F.lit("longer"),
    )
    recovered_count = F.count_if(F.col("fault").isNull())
    return (
        attempts.filter(F.col("before.fault").isNotNull())
        .groupBy(
            "endpoint",
            F.col("before.fault").alias("failure"),
            delay_bucket.alias("waited_up_to"),
        )
        .agg(F.count("*").alias("retries"), recovered_count.alias("recovered"))
        .withColumn("recovery_rate", F.col("recovered") / F.col("retries"))
    )
