"""The layout of a job's output directory: stores, task queues, dead letters, logs, reports and checkpoints."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.text import to_decimal
from offermill.operators.records import keep_last, union_all
from offermill.session import new_scratch_path
from offermill.sources import schemas
from offermill.sources.folders import AtomicFolder
from offermill.sources.inputs import Inputs
from offermill.sources.stores import AdStore, OfferStore
from offermill.sources.tables import AppendTable, MergeOnReadTable, SnapshotTable

DEAD_LETTERS_SCHEMA = "message_id bigint, stage string, payload string, reason string, rejected_at timestamp"
RESOLVED_DEAD_LETTERS_SCHEMA = "stage string, payload string, settled_at timestamp"

# Columns that identify the failed work item behind a dead letter.
DEAD_LETTER_KEY = ["stage", "payload"]


class Workspace:
    """An output directory shared by successive jobs. Defaults to a new scratch directory if ``root`` is not set.

    Each store and snapshot table expects one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def snapshot(self, name: str) -> SnapshotTable:
        """Return a snapshot table, which each run overwrites."""
        return SnapshotTable(self.spark, f"{self.root}/{name}")

    def table(
        self, name: str, schema: str, file_format: str = "parquet"
    ) -> AppendTable:
        """Return a table that each run or micro-batch appends to."""
        return AppendTable(self.spark, f"{self.root}/{name}", schema, file_format)

    def revised(
        self, name: str, keys: Sequence[str], schema: str | None = None
    ) -> MergeOnReadTable:
        """Return a merge-on-read table that micro-batches upsert into. ``schema`` is only required for writing."""
        return MergeOnReadTable(self.spark, f"{self.root}/{name}", keys, schema)

    def queue(self, name: str) -> AppendTable:
        """Return a durable file-based task queue with one message ``body`` per line."""
        return self.table(f"queues/{name}", "body string", "text")

    def dead_letters(self) -> AppendTable:
        """Return the dead-letter table shared by all stages."""
        return self.table("dead_letters", DEAD_LETTERS_SCHEMA)

    def pending_letters(self) -> DataFrame:
        """Return the latest dead letter for each work item, excluding those since resolved by a replay."""
        resolved = (
            self.table("settled_letters", RESOLVED_DEAD_LETTERS_SCHEMA)
            .read()
            .withColumnRenamed("settled_at", "rejected_at")
        )
        events = (
            self.dead_letters()
            .read()
            .drop("message_id")
            .unionByName(resolved, allowMissingColumns=True)
        )
        return keep_last(events, DEAD_LETTER_KEY, ["rejected_at"]).filter(
            F.col("reason").isNotNull()
        )

    def log(self, name: str) -> AppendTable:
        """Return the outcome log of a worker or crawl."""
        return self.table(f"worker_logs/{name}", "line string", "text")

    def log_names(self) -> list[str]:
        """List the workers and crawls that have a log in this workspace."""
        return AtomicFolder(self.spark, f"{self.root}/worker_logs").children("")

    def listings(self, inputs: Inputs) -> OfferStore:
        """Return the listing store, seeded from the ``listing_store`` input."""
        initial = inputs.table("listing_store").withColumn(
            "price_per_m2_million", to_decimal("price_per_m2")
        )
        appended = self.table(
            "listings", f"{schemas.LISTING_STORE_SCHEMA}, price_per_m2_million double"
        )
        return OfferStore(
            initial,
            appended,
            schemas.LISTING_VERSION_KEY,
            partial(inputs.signature, "listing_store"),
        )

    def ads(self, inputs: Inputs) -> AdStore:
        """Return the ad store, seeded from the ``ad_store`` input."""
        appended = self.table("ads", schemas.PARSED_AD_STORE_SCHEMA)
        return AdStore(
            inputs.ad_store(),
            appended,
            schemas.AD_VERSION_KEY,
            partial(inputs.signature, "ad_store"),
        )

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/checkpoints/{name}"

    def reject(self, batch: str, *failures: DataFrame) -> None:
        """Append the results of ``to_dead_letters`` to the dead-letter table as a single batch."""
        failures_df = union_all(*failures).withColumn(
            "rejected_at", F.current_timestamp()
        )
        self.dead_letters().append(failures_df.hint("rebalance", "payload"), batch)

    def reject_once(self, batch: str, *failures: DataFrame) -> None:
        """Append dead letters like ``reject``, but skip those already recorded so that reruns are idempotent.

        Messages with an ID are recorded once per stage. Other failures are skipped while pending with the same reason.
        """
        failures_df = union_all(*failures)
        if self.dead_letters().batches():
            has_id = F.col("message_id").isNotNull()
            new_with_id = failures_df.filter(has_id).join(
                self.dead_letters().read(), ["message_id", "stage"], "left_anti"
            )
            new_without_id = failures_df.filter(~has_id).join(
                self.pending_letters(), [*DEAD_LETTER_KEY, "reason"], "left_anti"
            )
            failures_df = new_with_id.unionByName(new_without_id)
        self.reject(batch, failures_df)

    def settle(self, batch: str, dead_letters: DataFrame) -> None:
        """Mark the given dead letters as resolved."""
        resolved = dead_letters.withColumn("settled_at", F.current_timestamp())
        self.table("settled_letters", RESOLVED_DEAD_LETTERS_SCHEMA).append(
            resolved, batch
        )


def to_dead_letters(df: DataFrame, stage: Column | str, payload: Column) -> DataFrame:
    """Convert rows with a non-null ``reason`` to dead letters, including the columns needed for logging.

    A string ``stage`` is treated as a literal stage name, not a column name.
    """

    def col_or_null(name: str, data_type: str) -> Column:
        return (
            F.col(name) if name in df.columns else F.lit(None).cast(data_type)
        ).alias(name)

    return df.filter(F.col("reason").isNotNull()).select(
        col_or_null("message_id", "bigint"),
        F.lit(stage).alias("stage"),
        payload.alias("payload"),
        "reason",
        col_or_null("real_estate_type", "string"),
        F.coalesce(col_or_null("url", "string"), payload).alias("url"),
    )
