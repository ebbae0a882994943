"""Replay dead letters for either site, from the stage that failed through all downstream stages."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.config import AdApi, ListingSite
from offermill.crawl import ads, sections
from offermill.crawl.listings import TASK_FIELDS
from offermill.crawl.responses import accepted, read_requested_captures
from offermill.crawl.tasks import ADS, LISTINGS, PAGES, decode_tasks
from offermill.crawl.versions import (
    fetch,
    fetch_ads,
    fetch_listings,
    attach_fetch_results,
    aggregate_versions,
    filter_unstored,
)
from offermill.crawl.walks import (
    LIST_PAGES,
    QUERIES,
    SEEDS,
    first_category,
    list_failures,
    section_failures,
)
from offermill.functions.json import to_json_object
from offermill.operators.records import union_all
from offermill.operators.skew import measure_keys
from offermill.session import materialize
from offermill.sources.inputs import Inputs
from offermill.sources.schemas import AD_VERSION_KEY, LISTING_VERSION_KEY, TABLE_SCHEMAS
from offermill.sources.workspace import to_dead_letters

# Excludes cards without a link and invalid entries, since they have no request to retry.
RESUMABLE_STAGES = (SEEDS, PAGES, LISTINGS, QUERIES, LIST_PAGES, ADS)


@dataclass(frozen=True)
class ReplayResult:
    """Output of a replay: ``records`` for new versions, versions ``skipped`` as already stored, and ``failures``."""

    records: DataFrame
    skipped: DataFrame
    failures: DataFrame


def replay_listings(
    letters: DataFrame, store: DataFrame, inputs: Inputs, site: ListingSite
) -> ReplayResult:
    """Replay failed seeds, result pages and listings. The dead letters must be deduplicated and materialized."""
    seeds = _select_payloads(letters, SEEDS, "seed_url")
    probes = seeds.select(sections.page_url(F.lit(0)).alias("url"))
    first_pages = sections.pagers(
        read_requested_captures(inputs, "result_captures", probes), site
    )
    seeds = materialize(sections.probe_seeds(seeds, first_pages))
    urls = (
        sections.explode_section_pages(seeds)
        .select("url")
        .union(_select_payloads(letters, PAGES, "url"))
        .distinct()
    )
    requests = sections.with_category(
        materialize(urls).withColumns(sections.split_page_url(F.col("url"))), site
    )
    pages = materialize(
        fetch(
            requests,
            inputs,
            "result_captures",
            partial(sections.result_pages, site=site),
        )
    )
    cards = sections.explode_cards(pages, site)
    offer_stage = _OfferStage(
        LISTINGS,
        LISTING_VERSION_KEY,
        TASK_FIELDS,
        partial(fetch_listings, inputs=inputs, site=site),
    )
    return offer_stage.replay(
        letters,
        accepted(cards),
        store,
        section_failures(seeds, pages, cards),
        first_category(),
    )


def replay_ads(
    letters: DataFrame, store: DataFrame, inputs: Inputs, api: AdApi
) -> ReplayResult:
    """Replay failed queries, list pages and ads. The dead letters must be deduplicated and materialized."""
    decoded = F.from_json("query", TABLE_SCHEMAS["api_queries"]).alias("query")
    queries = (
        _select_payloads(letters, QUERIES, "query").select(decoded).select("query.*")
    )
    totals = ads.parse_list_totals(
        read_requested_captures(
            inputs, "api_list_captures", ads.with_probe_url(queries, api)
        )
    )
    queries = materialize(ads.probe_queries(queries, totals, api))
    urls = (
        ads.explode_query_pages(queries, api)
        .select("url")
        .union(_select_payloads(letters, LIST_PAGES, "url"))
        .distinct()
    )
    pages = materialize(
        fetch(materialize(urls), inputs, "api_list_captures", ads.list_pages)
    )
    entries = ads.explode_entries(pages)
    offer_stage = _OfferStage(
        ADS, AD_VERSION_KEY, AD_VERSION_KEY, partial(fetch_ads, inputs=inputs, api=api)
    )
    return offer_stage.replay(
        letters, accepted(entries), store, list_failures(queries, pages, entries)
    )


@dataclass(frozen=True)
class _OfferStage:
    """A site's final crawl stage, which unions its own dead letters with the offers discovered upstream."""

    stage: str
    version: tuple[str, str]
    task_fields: tuple[str, ...]
    fetch: Callable[[DataFrame], DataFrame]

    def replay(
        self,
        letters: DataFrame,
        discovered: DataFrame,
        store: DataFrame,
        failures: list[DataFrame],
        *aggs: Column
    ) -> ReplayResult:
        messages = _select_payloads(letters, self.stage, "body").withColumn(
            "queue_name", F.lit(self.stage)
        )
        tasks = materialize(decode_tasks(messages))
        candidates = discovered.unionByName(accepted(tasks), allowMissingColumns=True)
        dead_letter_count = F.count("body").alias("letters")
        versions = materialize(
            aggregate_versions(
                candidates, store, self.version, dead_letter_count, *aggs
            )
        )
        fetched = materialize(self.fetch(filter_unstored(versions)))
        retried = attach_fetch_results(
            tasks, fetched, self.version, measure_keys(tasks, self.version[:1])
        )
        new_failures = to_dead_letters(
            fetched.filter(F.col("letters") == 0),
            self.stage,
            to_json_object(*self.task_fields),
        )
        all_failures = materialize(
            union_all(
                *failures,
                to_dead_letters(retried, self.stage, F.col("body")),
                new_failures
            )
        )
        return ReplayResult(
            accepted(fetched), versions.filter("is_stored"), all_failures
        )


def _select_payloads(letters: DataFrame, stage: str, output_col: str) -> DataFrame:
    return letters.filter(F.col("stage") == stage).select(
        F.col("payload").alias(output_col)
    )
