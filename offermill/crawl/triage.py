"""Classify tasks from all three queues together as already stored, expected to fail, or valid."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.config import AdApi, ListingSite
from offermill.crawl.ads import ad_url, validate_ads
from offermill.crawl.listings import get_rejection_reasons
from offermill.crawl.responses import (
    NO_RESPONSE,
    latest,
    timeout_reason,
    read_requested_captures,
)
from offermill.crawl.tasks import ADS, LISTINGS, PAGES, decode_tasks
from offermill.functions.listing_text import category
from offermill.operators.records import labelled_union
from offermill.operators.skew import lookup, materialize_and_measure, prune_by_keys
from offermill.sources.inputs import Inputs
from offermill.sources.workspace import Workspace

CAPTURE_TABLES = {
    PAGES: "result_captures",
    LISTINGS: "detail_captures",
    ADS: "api_ad_captures",
}

# Join keys for a task's fetch target and for the version it would store.
TARGET_KEY = ["queue_name", "url"]
TASK_VERSION_KEY = [*TARGET_KEY, "posting"]


class Triage:
    """Decodes a set of messages once and checks the tasks against the stores and captures.

    ``tasks`` holds the messages with their task fields: ``url`` is the fetch target, ``posting`` is the
    posting date or time, and ``reason`` is any failure detectable without a fetch. If a ``workspace`` is
    given, versions appended by its jobs also count as stored.
    """

    def __init__(
        self,
        messages: DataFrame,
        inputs: Inputs,
        workspace: Workspace | None,
        site: ListingSite,
        api: AdApi,
    ):
        self.inputs = inputs
        self.workspace = workspace
        self.site = site
        self.api = api
        is_uncategorised = (F.col("queue_name") == PAGES) & category(
            F.col("url"), site.category_slugs
        ).isNull()
        derived_columns = {
            "url": F.coalesce("url", ad_url(api)),
            "posting": _posting("published_date", "list_time"),
            "reason": F.coalesce(
                "reason", F.when(is_uncategorised, "unknown_category")
            ),
        }
        self.tasks, self.load = materialize_and_measure(
            decode_tasks(messages).withColumns(derived_columns), ["url"]
        )

    def captures(self, queue: str) -> DataFrame:
        """Read a queue's captures, pruning most of those that match no task."""
        return self._wanted(self.inputs.captures(CAPTURE_TABLES[queue]))

    def latest_captures(self, queue: str) -> DataFrame:
        """Like ``captures``, but also prune most superseded captures."""
        return read_requested_captures(
            self.inputs, CAPTURE_TABLES[queue], self.tasks, self.load
        )

    def with_stored(self) -> DataFrame:
        """Return the tasks with an ``is_stored`` flag indicating whether their version exists in a store."""
        if self.workspace:
            listings, ads = (
                get_store(self.inputs).versions_around(
                    self.tasks.filter(F.col("queue_name") == queue)
                )
                for queue, get_store in (
                    (LISTINGS, self.workspace.listings),
                    (ADS, self.workspace.ads),
                )
            )
        else:
            listings = self.inputs.table("listing_store")
            ads = self.inputs.table("ad_store")
        versions = labelled_union(
            "queue_name",
            {
                LISTINGS: listings.select("url", _posting("published_date")),
                ADS: ads.select(ad_url(self.api).alias("url"), _posting("list_time")),
            },
        )
        stored = self._wanted(versions).distinct().withColumn("is_stored", F.lit(True))
        return lookup(self.tasks, stored, TASK_VERSION_KEY, "left", self.load).fillna(
            {"is_stored": False}
        )

    def judged(self, queues: tuple[str, ...] = (PAGES, LISTINGS, ADS)) -> DataFrame:
        """Return the tasks with ``is_stored`` and their final ``reason``. A stored version never fails.

        Only the captures for ``queues`` are read, so all messages must belong to those queues.
        """
        validators = {
            PAGES: lambda captures: latest(captures, timeout_reason().alias("reason")),
            LISTINGS: lambda captures: get_rejection_reasons(captures, self.site),
            ADS: lambda captures: latest(validate_ads(captures), "reason"),
        }
        results_by_queue = {
            queue: validators[queue](self.latest_captures(queue)) for queue in queues
        }
        return self.with_verdicts(self.with_stored(), results_by_queue)

    def with_verdicts(
        self, tasks: DataFrame, results_by_queue: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Set the final ``reason`` on the output of ``with_stored``, given one ``url`` and ``reason`` per response."""
        responses = labelled_union("queue_name", results_by_queue).select(
            *TARGET_KEY, F.struct("reason").alias("answer")
        )
        fetch_reason = F.when(F.col("answer").isNull(), NO_RESPONSE).otherwise(
            F.col("answer.reason")
        )
        joined = lookup(tasks, responses, TARGET_KEY, "left", self.load)
        return joined.withColumn(
            "reason", F.coalesce("reason", F.when(~F.col("is_stored"), fetch_reason))
        ).drop("answer")

    def _wanted(self, df: DataFrame) -> DataFrame:
        return prune_by_keys(df, self.tasks, self.load)


def _posting(*column_names: str) -> Column:
    """Return a version's date or time as a string, wrapped in an array for null-safe equality."""
    return F.array(
        F.coalesce(*(F.col(name).cast("string") for name in column_names))
    ).alias("posting")
