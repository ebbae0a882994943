"""Crawl steps for the HTML site: probe each seed's section, enumerate its pages and extract listing cards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.config import ListingSite
from offermill.crawl.responses import accepted, attach_responses, latest, parse_pages
from offermill.functions.listing_text import category
from offermill.functions.text import null_if_empty, strip, to_integer
from offermill.operators.fanout import explode_range

_PAGE_URL = r"(?s)^(.*)/p([0-9]{1,9})\z"


def seeds(lines: DataFrame) -> DataFrame:
    """Return each distinct ``seed_url`` with its occurrence count in ``lines``. Blank lines are dropped."""
    urls = lines.select(strip("line", " \n").alias("seed_url")).filter(
        F.col("seed_url") != ""
    )
    return urls.groupBy("seed_url").agg(F.count("*").alias("lines"))


def page_url(page: Column) -> Column:
    """Build a page URL from the row's ``seed_url`` and a page number."""
    return F.concat("seed_url", F.lit("/p"), page.cast("string"))


def split_page_url(url: Column) -> dict[str, Column]:
    """Split a page URL into ``seed_url`` and ``page``; ``page`` is null for any other URL."""
    return {
        "seed_url": F.regexp_extract(url, _PAGE_URL, 1),
        "page": null_if_empty(F.regexp_extract(url, _PAGE_URL, 2)).cast("int"),
    }


def result_pages(
    captures: DataFrame, site: ListingSite, extra: Sequence[Column] = ()
) -> DataFrame:
    """Return each captured ``url`` with its ``reason``, ``max_page``, ``is_empty``, ``cards`` and ``extra`` columns.

    Cards on a "no results" page are promotions and are excluded.
    """
    is_empty = F.col("no_results").isNotNull()
    return latest(
        parse_pages(captures, site.profile("pager", "no_results", "cards")),
        "reason",
        _max_page(),
        is_empty.alias("is_empty"),
        F.when(~is_empty, F.col("cards")).alias("cards"),
        *extra,
    )


def pagers(captures: DataFrame, site: ListingSite) -> DataFrame:
    """Parse only the pagination, returning each captured ``url`` with its ``reason`` and ``max_page``."""
    return latest(parse_pages(captures, site.profile("pager")), "reason", _max_page())


def filter_first_pages(pages: DataFrame) -> DataFrame:
    """Filter pages or captures to first pages (``/p0``), which are the ones probes request."""
    return pages.filter(F.col("url").endswith("/p0"))


def probe_seeds(distinct_seeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each seed's ``probe_url`` and either the ``max_page`` from its pagination or a failure ``reason``."""
    responses = filter_first_pages(pages).select("url", "max_page", "reason")
    return judge_probes(attach_responses(probes(distinct_seeds), responses))


def probes(distinct_seeds: DataFrame) -> DataFrame:
    """Add the ``url`` of each seed's first page."""
    return distinct_seeds.withColumn("url", page_url(F.lit(0)))


def judge_probes(probe_results: DataFrame) -> DataFrame:
    """Flag probes with invalid pagination, keeping any existing ``reason``, and rename ``url`` to ``probe_url``."""
    reason = F.coalesce("reason", F.when(F.col("max_page").isNull(), "bad_pagination"))
    return probe_results.withColumn("reason", reason).withColumnRenamed(
        "url", "probe_url"
    )


def explode_section_pages(probed_seeds: DataFrame) -> DataFrame:
    """Return one row per ``page`` from 0 to a seed's ``max_page``, with its ``url``. Failed seeds yield no rows."""
    pages = explode_range(
        probed_seeds.drop("probe_url", "reason"), "page", 0, F.col("max_page")
    )
    return pages.drop("max_page").withColumn("url", page_url(F.col("page")))


def with_category(pages: DataFrame, site: ListingSite) -> DataFrame:
    """Derive ``real_estate_type`` from each page's ``url``, or set a ``reason`` if no category matches."""
    categorised = pages.withColumn(
        "real_estate_type", category(F.col("url"), site.category_slugs)
    )
    return categorised.withColumn(
        "reason", F.when(F.col("real_estate_type").isNull(), "unknown_category")
    )


def explode_cards(pages: DataFrame, site: ListingSite) -> DataFrame:
    """Explode pages with a null ``reason`` into one row per card.

    The page's URL is renamed to ``page_url``. Each card has a ``pos``, ``href``, ``published_date``, and either
    the ``url`` of its listing or a failure ``reason``.
    """
    valid_pages = pages.filter(F.col("reason").isNull()).withColumnRenamed(
        "url", "page_url"
    )
    cards = valid_pages.select("*", F.posexplode("cards").alias("pos", "card")).select(
        "*", "card.*"
    )
    return cards.drop("cards", "card").withColumns(
        {
            "url": F.concat(F.lit(site.host), "href"),
            "reason": F.when(F.col("href").isNull(), "missing_href"),
        }
    )


def extract_cards(captures: DataFrame, site: ListingSite) -> DataFrame:
    """Extract cards from all captured result pages, including pages not reachable from a seed."""
    return explode_cards(result_pages(captures, site), site)


def extract_linked_cards(captures: DataFrame, site: ListingSite) -> DataFrame:
    """Return ``page_url``, ``pos``, ``url`` and ``published_date`` for every captured card that has a link."""
    return accepted(extract_cards(captures, site)).select(
        "page_url", "pos", "url", "published_date"
    )


def _max_page() -> Column:
    page_numbers = F.transform("pager", lambda link: to_integer(link))
    return F.when(
        F.forall(page_numbers, lambda page: page.isNotNull()), F.array_max(page_numbers)
    ).alias("max_page")
