"""Relearns the listing site's selectors from the store so that field extraction survives markup changes."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_SITE, ListingSite
from offermill.crawl.induction import (
    find_candidate_selectors,
    extract_fields,
    learn_selectors,
    build_selector,
)
from offermill.crawl.responses import (
    accepted,
    latest,
    timeout_reason,
    read_requested_captures,
)
from offermill.functions.html import Selector
from offermill.operators.skew import materialize_and_measure, prune_by_keys
from offermill.registry import job
from offermill.session import create_local_table
from offermill.sources.inputs import Data, Inputs
from offermill.sources.stores import current_listings
from offermill.sources.workspace import Workspace

PROFILE_SCHEMA = "field string, rank int, tag string, css_class string, attribute string, matched bigint, agreed bigint"

# Maps each learned field to the store column that holds its training labels.
EXAMPLE_COLUMNS = {
    "title": "title",
    "address": "detail_location",
    "description": "description",
    "published_by": "published_by",
    "phone": "phone_number",
}


@job
def selector_induction(
    spark: SparkSession, data: Data, out: str | None = None, *, min_share: float = 0.01
) -> DataFrame:
    """Learn selectors for five fields from stored listings' pages and extract the fields from every captured page.

    Makes no assumptions about the markup. A field may have several selectors, each of which must agree with the store
    on at least ``min_share`` of the training pages. Selectors are saved to the ``selector_profile`` table with their
    match and agreement counts. A page's ``role`` is 'train' if its URL is in the store, otherwise 'apply'.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    urls, url_stats = materialize_and_measure(
        inputs.table("detail_captures").select("url").distinct(), ["url"]
    )
    labels = (F.col(column).alias(field) for field, column in EXAMPLE_COLUMNS.items())
    stored, stored_stats = materialize_and_measure(
        current_listings(
            prune_by_keys(inputs.table("listing_store"), urls, url_stats), *labels
        ),
        ["url"],
    )

    captures = read_requested_captures(inputs, "detail_captures", stored, stored_stats)
    examples = latest(captures, "body").join(stored, "url")
    min_pages = max(math.ceil(min_share * stored_stats.rows), 1)
    learned = learn_selectors(
        examples,
        list(EXAMPLE_COLUMNS),
        find_candidate_selectors(captures, min_pages),
        min_pages,
    )
    profile_rows = [
        (
            field,
            rank,
            trial.selector.tag,
            trial.selector.css_class,
            trial.selector.attribute,
            trial.matched,
            trial.agreed,
        )
        for field, trials in learned.items()
        for rank, trial in enumerate(trials, 1)
    ]
    workspace.snapshot("selector_profile").replace(
        create_local_table(spark, profile_rows, PROFILE_SCHEMA).coalesce(1)
    )

    pages = extract_fields(
        read_requested_captures(inputs, "detail_captures", urls, url_stats),
        load_profile(workspace),
    )
    responses = accepted(
        latest(pages, timeout_reason().alias("reason"), *EXAMPLE_COLUMNS)
    )
    with_role = responses.join(
        stored.select("url", F.lit("train").alias("role")), "url", "left"
    )
    return with_role.fillna({"role": "apply"}).select("url", "role", *EXAMPLE_COLUMNS)


def load_profile(workspace: Workspace) -> dict[str, list[Selector]]:
    """Load each field's selectors in rank order, as last saved by ``selector_induction``."""
    profile = {field: [] for field in EXAMPLE_COLUMNS}
    for row in sorted(workspace.snapshot("selector_profile").read().collect()):
        profile[row.field].append(build_selector(row.tag, row.css_class, row.attribute))
    return profile


def load_learned_site(
    workspace: Workspace, site: ListingSite = DEFAULT_SITE
) -> ListingSite:
    """Return the site config with each field's top-ranked learned selector, for use by any crawl or worker."""
    overrides = {
        field.replace("published_by", "publisher"): selectors[0]
        for field, selectors in load_profile(workspace).items()
        if selectors
    }
    return replace(site, selectors={**site.selectors, **overrides})
