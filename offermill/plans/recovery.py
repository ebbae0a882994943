"""Recovery of a partially failed crawl by replaying the dead letters in its output directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_API, DEFAULT_SITE, AdApi, ListingSite
from offermill.crawl.ads import ad_url
from offermill.crawl.outcomes import AD, UNKNOWN, log_outcomes
from offermill.crawl.replay import (
    RESUMABLE_STAGES,
    ReplayResult,
    replay_ads,
    replay_listings,
)
from offermill.functions.offers import ad_fields, positive_or_null
from offermill.functions.text import strip
from offermill.operators.records import keep_first, labelled_union, union_all
from offermill.registry import job
from offermill.session import run_concurrently, materialize
from offermill.sources.inputs import Data, Inputs
from offermill.sources.schemas import AD_VERSION_KEY, LISTING_VERSION_KEY, STORE_ORDER
from offermill.sources.stores import OfferStore
from offermill.sources.tables import new_batch_name
from offermill.sources.workspace import DEAD_LETTER_KEY, Workspace

_REPLAY = "replay"


@job
def crawl_recovery(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    site: ListingSite = DEFAULT_SITE,
    api: AdApi = DEFAULT_API,
) -> DataFrame:
    """Replay the workspace's pending dead letters against the latest captures, resuming each at its failed stage.

    Dead letters may come from the crawls, producers, workers or router. Those that succeed are marked resolved;
    those that fail again stay pending with their current reason. Failures in downstream stages become new dead
    letters. Dead letters are resolved last, so an interrupted replay is safe to rerun, and a second replay adds
    no records or dead letters. Each run logs its outcomes as 'listing_recovery' and 'ad_recovery'.

    Return one row per version appended to the workspace's stores, with ``stored_by`` set to 'crawl' or 'replay'.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    batch = f"{new_batch_name()}-{_REPLAY}"
    listing_store = workspace.listings(inputs)
    ad_store = workspace.ads(inputs)
    dead_letters = materialize(
        workspace.pending_letters().filter(F.col("stage").isin(*RESUMABLE_STAGES))
    )
    listing_result, ad_result = run_concurrently(
        spark,
        partial(replay_listings, dead_letters, listing_store.read(), inputs, site),
        partial(replay_ads, dead_letters, ad_store.read(), inputs, api),
    )

    def write_result(
        store: OfferStore,
        result: ReplayResult,
        skipped: DataFrame,
        log_name: str,
        category: str,
    ) -> None:
        outcomes = {
            "failures": [result.failures],
            "skipped": skipped,
            "stored": result.records,
        }
        write_log = partial(
            log_outcomes, workspace, log_name, batch, category=category, **outcomes
        )
        store.append(result.records, batch, after=[write_log])

    failures = union_all(listing_result.failures, ad_result.failures)
    workspace.reject_once(batch, failures)
    write_result(
        listing_store,
        listing_result,
        listing_result.skipped,
        "listing_recovery",
        UNKNOWN,
    )
    write_result(
        ad_store,
        ad_result,
        ad_result.skipped.withColumn("url", ad_url(api)),
        "ad_recovery",
        AD,
    )
    workspace.settle(batch, dead_letters.join(failures, DEAD_LETTER_KEY, "left_anti"))
    return _appended_versions(listing_store, ad_store)


def _appended_versions(listing_store: OfferStore, ad_store: OfferStore) -> DataFrame:
    def read_appended(store: OfferStore) -> DataFrame:
        is_replayed = F.col("_metadata.file_path").rlike(f"-{_REPLAY}/[^/]+$")
        return store.appended.read().withColumn(
            "stored_by", F.when(is_replayed, _REPLAY).otherwise("crawl")
        )

    def to_offers(records: DataFrame, version_key: tuple[str, str]) -> DataFrame:
        offer_id, offer_version = (F.col(name).cast("string") for name in version_key)
        return records.select(
            offer_id.alias("offer_id"),
            offer_version.alias("offer_version"),
            *STORE_ORDER,
            "stored_by",
            strip("title", " \n").alias("title"),
            positive_or_null(F.col("price")).alias("price"),
        )

    fields = ad_fields("document")
    ads = read_appended(ad_store).withColumns(
        {"title": fields["subject"], "price": fields["price_vnd"] / 1e9}
    )
    dfs = {
        "listing": to_offers(read_appended(listing_store), LISTING_VERSION_KEY),
        "ad": to_offers(ads, AD_VERSION_KEY),
    }
    keys = ["site", "offer_id", "offer_version"]
    versions = keep_first(
        labelled_union("site", dfs), keys, STORE_ORDER, F.count("*").alias("records")
    )
    return versions.select(*keys, "stored_by", "records", "title", "price")
