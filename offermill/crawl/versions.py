"""Deduplicate offer versions against the store and fetch only the new ones.

The store is the crawl's only state. A failed version is not stored, so it is retried the next time
it is queued.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.config import AdApi, ListingSite
from offermill.crawl.ads import ad_responses, ad_url, embed_task_metadata
from offermill.crawl.listings import parse_listing_records
from offermill.crawl.responses import (
    accepted,
    attach_responses,
    read_requested_captures,
)
from offermill.operators.skew import (
    KeyDistribution,
    lookup,
    measure_keys,
    prune_by_keys,
)
from offermill.session import materialize, run_with_metrics
from offermill.sources.inputs import Inputs

# Parses captures into one row per ``url``, with a ``reason``.
Reader = Callable[[DataFrame], DataFrame]


def aggregate_versions(
    candidates: DataFrame,
    store: DataFrame,
    version_key: tuple[str, str],
    *agg_exprs: Column,
    load: KeyDistribution | None = None
) -> DataFrame:
    """Return one row per candidate version, with ``is_stored`` and ``agg_exprs`` computed over its candidates.

    Candidates and stored keys are unioned and grouped once, which avoids a join and partially aggregates hot
    keys before the shuffle. ``load`` is the distribution of the first key column; if omitted, it is computed
    from ``candidates``.
    """
    load = load or measure_keys(candidates, version_key[:1])
    stored = prune_by_keys(store, candidates, load).select(
        *version_key, F.lit(True).alias("is_stored")
    )
    combined = candidates.withColumn("is_stored", F.lit(False)).unionByName(
        stored, allowMissingColumns=True
    )
    stored_flags = (
        F.max("is_stored").alias("is_stored"),
        F.min("is_stored").alias("_only_stored"),
    )
    return (
        combined.groupBy(*version_key)
        .agg(*stored_flags, *agg_exprs)
        .filter(~F.col("_only_stored"))
        .drop("_only_stored")
    )


def filter_unstored(versions: DataFrame) -> DataFrame:
    """Keep rows where ``is_stored`` is false and drop that column."""
    return versions.filter(~F.col("is_stored")).drop("is_stored")


def new_versions(
    candidates: DataFrame,
    store: DataFrame,
    version_key: tuple[str, str],
    *agg_exprs: Column,
    load: KeyDistribution | None = None
) -> DataFrame:
    """Return the rows of ``aggregate_versions`` that are not yet stored."""
    return filter_unstored(
        aggregate_versions(candidates, store, version_key, *agg_exprs, load=load)
    )


def mark_stored(
    candidates: DataFrame,
    store: DataFrame,
    version_key: tuple[str, str],
    load: KeyDistribution | None = None,
) -> DataFrame:
    """Add ``is_stored`` to every candidate, keeping duplicates. Dates and times use null-safe equality.

    For a small batch the store is only scanned, not shuffled. ``load`` is the distribution of the first
    key column; if omitted, it is computed from ``candidates``.
    """
    offer_col, posting_col = version_key
    load = load or measure_keys(candidates, [offer_col])
    # The struct makes the join key null-safe and lets the join reuse the shuffle from distinct().
    stored = (
        prune_by_keys(store, candidates, load)
        .select(offer_col, F.struct(posting_col).alias("_posting"))
        .distinct()
    )
    keyed = candidates.withColumn("_posting", F.struct(posting_col))
    joined = lookup(
        keyed,
        stored.withColumn("_found", F.lit(True)),
        [offer_col, "_posting"],
        "left",
        load,
    )
    return joined.select(
        *candidates.columns, F.col("_found").isNotNull().alias("is_stored")
    )


def unseen(
    candidates: DataFrame,
    store: DataFrame,
    version_key: tuple[str, str],
    load: KeyDistribution | None = None,
) -> DataFrame:
    """Return the candidates whose version is not yet stored, keeping duplicates."""
    return filter_unstored(mark_stored(candidates, store, version_key, load))


def fetch_listings(
    tasks: DataFrame, inputs: Inputs, site: ListingSite, most_tasks: int | None = None
) -> DataFrame:
    """Add the detail page fields or a failure ``reason`` to each materialized listing task."""
    return fetch(
        tasks,
        inputs,
        "detail_captures",
        lambda captures: parse_listing_records(captures, site),
        most_tasks,
    )


def fetch_ads(
    tasks: DataFrame, inputs: Inputs, api: AdApi, most_tasks: int | None = None
) -> DataFrame:
    """Add the ``url`` and either a ``doc`` with task metadata or a failure ``reason`` to each materialized ad task."""
    tasks_with_url = tasks.withColumn("url", ad_url(api))
    return embed_task_metadata(
        fetch(tasks_with_url, inputs, "api_ad_captures", ad_responses, most_tasks)
    )


def fetch(
    tasks: DataFrame,
    inputs: Inputs,
    archive: str,
    reader: Reader,
    most_tasks: int | None = None,
) -> DataFrame:
    """Join each task to its response as parsed by ``reader``. Parsing is expensive, so captures are pruned first.

    No capture is requested for a task that already has a ``reason``. ``tasks`` is read up to three times and
    should be materialized.

    most_tasks: an upper bound on the task count, if known.
    """
    load = measure_keys(tasks, ["url"], most_tasks)
    valid_tasks = accepted(tasks) if "reason" in tasks.columns else tasks
    return attach_responses(
        tasks, reader(read_requested_captures(inputs, archive, valid_tasks, load)), load
    )


def fetch_once(
    tasks: DataFrame, inputs: Inputs, archive: str, reader: Reader
) -> DataFrame:
    """Materialize ``tasks`` to avoid recomputation, then call ``fetch``."""
    tasks, metrics = run_with_metrics(tasks, materialize, tasks=F.count("*"))
    return fetch(tasks, inputs, archive, reader, metrics["tasks"])


def attach_fetch_results(
    tasks: DataFrame,
    fetched: DataFrame,
    version_key: tuple[str, str],
    load: KeyDistribution,
    *columns: str
) -> DataFrame:
    """Left-join ``columns`` and ``reason`` from ``fetched`` to decoded tasks by version, keeping existing reasons."""
    offer_col, posting_col = version_key
    results = fetched.select(
        offer_col,
        F.struct(posting_col).alias("_posting"),
        F.col("reason").alias("_verdict"),
        *columns
    )
    joined = lookup(
        tasks.withColumn("_posting", F.struct(posting_col)),
        results,
        [offer_col, "_posting"],
        "left",
        load,
    )
    return joined.withColumn("reason", F.coalesce("reason", "_verdict")).drop(
        "_posting", "_verdict"
    )
