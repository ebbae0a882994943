"""Crawl from seeds and queries to tasks, retaining the failures from every stage.

A crawl reads first pages to get the page counts, then reads the remaining pages. Only the latest capture of
each page is parsed, and only once, so the cost does not grow with the age of the archive.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.config import AdApi, ListingSite
from offermill.crawl import ads, sections
from offermill.crawl.responses import accepted
from offermill.crawl.tasks import PAGES
from offermill.crawl.versions import fetch_once, aggregate_versions
from offermill.functions.columns import total_size
from offermill.functions.json import to_json_object
from offermill.operators.skew import measure_keys
from offermill.session import materialize, run_with_metrics
from offermill.sources.inputs import Inputs
from offermill.sources.schemas import AD_VERSION_KEY, LISTING_VERSION_KEY
from offermill.sources.workspace import to_dead_letters

# Dead-letter stage names, in addition to the queue names.
SEEDS, CARDS = "seeds", "cards"
QUERIES = "queries"
LIST_PAGES = "list_pages"
ENTRIES = "entries"


class SectionCrawl:
    """Crawls all result pages, exposing ``seeds``, ``pages`` and ``cards``, each with a ``reason`` column."""

    def __init__(self, inputs: Inputs, site: ListingSite):
        reader = partial(sections.result_pages, site=site)
        probes = materialize(
            fetch_once(_seed_probes(inputs), inputs, "result_captures", reader)
        )
        self.seeds = sections.judge_probes(probes.drop("is_empty", "cards"))
        first_pages = sections.with_category(
            probes.filter(F.col("max_page") >= 0).withColumn("page", F.lit(0)), site
        )
        remaining_pages = sections.with_category(
            sections.explode_section_pages(self.seeds).filter(F.col("page") > 0), site
        )
        pages = first_pages.unionByName(
            fetch_once(remaining_pages, inputs, "result_captures", reader)
        )
        self.pages, self.totals = run_with_metrics(
            pages, materialize, cards=total_size("cards")
        )
        self.cards = sections.explode_cards(self.pages, site)

    def versions(self, store: DataFrame) -> DataFrame:
        """Return one listing task per discovered version, with the category of its first page and ``is_stored``."""
        load = measure_keys(accepted(self.cards), ["url"], self.totals["cards"])
        return aggregate_versions(
            accepted(self.cards),
            store,
            LISTING_VERSION_KEY,
            first_category(),
            load=load,
        )

    def failures(self) -> list[DataFrame]:
        """Return the dead letters for seeds, pages and cards."""
        return section_failures(self.seeds, self.pages, self.cards)


class ListCrawl:
    """Crawls all API list pages, exposing ``queries``, ``pages`` and ``entries``, each with a ``reason`` column."""

    def __init__(self, inputs: Inputs, api: AdApi):
        urls = ads.with_probe_url(inputs.table("api_queries"), api).distinct()
        probes = materialize(
            fetch_once(urls, inputs, "api_list_captures", ads.list_pages)
        )
        page_struct = F.struct(
            "url", F.col("total").alias("page_total"), "entries", "reason"
        )
        validated = ads.validate_probes(
            probes.withColumn("first", page_struct).drop("entries"), api
        )
        self.queries = validated.drop("first")
        first_pages = validated.filter(ads.has_pages()).select(
            *ads.QUERY_KEY, "total", F.lit(1).alias("page"), "first.*"
        )
        remaining_pages = ads.explode_query_pages(self.queries, api).filter(
            F.col("page") > 1
        )

        def parse_list_pages(captures: DataFrame) -> DataFrame:
            return ads.list_pages(captures).withColumnRenamed("total", "page_total")

        pages = first_pages.unionByName(
            fetch_once(remaining_pages, inputs, "api_list_captures", parse_list_pages)
        )
        self.pages, self.totals = run_with_metrics(
            pages, materialize, entries=total_size("entries")
        )
        self.entries = ads.explode_entries(self.pages)

    def versions(self, store: DataFrame) -> DataFrame:
        """Return one ad task per discovered version, with ``is_stored``."""
        load = measure_keys(accepted(self.entries), ["list_id"], self.totals["entries"])
        return aggregate_versions(
            accepted(self.entries), store, AD_VERSION_KEY, load=load
        )

    def failures(self) -> list[DataFrame]:
        """Return the dead letters for queries, pages and entries."""
        return list_failures(self.queries, self.pages, self.entries)


def probed_seeds(inputs: Inputs, site: ListingSite) -> DataFrame:
    """Return each distinct seed with its ``max_page`` or a failure ``reason``. Only first pages are parsed."""
    reader = partial(sections.pagers, site=site)
    return sections.judge_probes(
        fetch_once(_seed_probes(inputs), inputs, "result_captures", reader)
    )


def first_category() -> Column:
    """Aggregate a version's cards to the first non-null ``real_estate_type``, ordered by seed URL and page."""
    sort_key = F.when(
        F.col("real_estate_type").isNotNull(),
        F.struct("seed_url", "page", "real_estate_type"),
    )
    return F.min(sort_key)["real_estate_type"].alias("real_estate_type")


def section_failures(
    seeds: DataFrame, pages: DataFrame, cards: DataFrame
) -> list[DataFrame]:
    """Build dead letters for each stage of a result page crawl."""
    return [
        to_dead_letters(seeds, SEEDS, F.col("seed_url")),
        to_dead_letters(pages, PAGES, F.col("url")),
        card_failures(cards),
    ]


def card_failures(cards: DataFrame) -> DataFrame:
    """Build dead letters for cards without a link, which can only be identified by page and position."""
    return to_dead_letters(
        cards, CARDS, to_json_object("page_url", "pos", "published_date")
    )


def list_failures(
    queries: DataFrame, pages: DataFrame, entries: DataFrame
) -> list[DataFrame]:
    """Build dead letters for each stage of a list page crawl."""
    return [
        query_failures(queries),
        to_dead_letters(pages, LIST_PAGES, F.col("url")),
        to_dead_letters(
            entries, ENTRIES, to_json_object("page_url", "pos", "rejected")
        ),
    ]


def query_failures(queries: DataFrame) -> DataFrame:
    """Build dead letters for failed queries. Each payload includes the query so that a replay can paginate it."""
    return to_dead_letters(
        queries, QUERIES, to_json_object(*ads.QUERY_KEY, "probe_url")
    )


def _seed_probes(inputs: Inputs) -> DataFrame:
    return sections.probes(sections.seeds(inputs.table("start_url_lines")))
