"""Output tables stored as plain directories of Parquet or text files.

Each write is committed with a single rename, so a job that fails midway leaves the table unchanged.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.operators.records import keep_last
from offermill.session import Action, run_concurrently, run_with_metrics
from offermill.sources.files import FOLDER_OPTIONS, read_file_stream
from offermill.sources.folders import AtomicFolder
from offermill.sources.schemas import column_names

_TOTALS_FILE = "_totals.json"

# Variant shredding would coerce each field's values to a single type, so 5 would be read back as 5.00.
_WRITE_OPTIONS = {"spark.sql.variant.inferShreddingSchema": "false"}


def new_batch_name() -> str:
    """Generate a unique, chronologically sortable name for the output of a batch job run."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class AppendTable:
    """An append-only table of named batches at ``<path>/batch=<name>/``. ``schema`` is optional for Parquet reads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self.folder = AtomicFolder(spark, path)
        self.folder.create()

    def append(
        self,
        df: DataFrame,
        batch_name: str,
        after: Sequence[Action] = (),
        totals: Mapping[str, Column] | None = None,
        on_totals: Callable[[dict], None] | None = None,
    ) -> None:
        """Append a batch idempotently, skipping the write if a batch with that name already exists.

        after: other writes to run concurrently. The batch is committed only after they all succeed.
        totals: aggregate metrics of ``df``, collected during the write and stored with the batch.
        on_totals: callback invoked with the metric values before the batch is committed.
        """

        def save(path: str, df: DataFrame = df) -> None:
            df.select(*column_names(self.schema)).write.save(
                path, self.file_format, **_WRITE_OPTIONS
            )

        def save_with_metrics(path: str) -> None:
            _, metrics = run_with_metrics(df, partial(save, path), **totals)
            AtomicFolder(self.spark, path).write_json(_TOTALS_FILE, metrics)
            if on_totals:
                on_totals(metrics)

        if not self.has(batch_name):
            write_fn = save_with_metrics if totals else save
            self.folder.publish(
                f"batch={batch_name}",
                lambda path: run_concurrently(
                    self.spark, partial(write_fn, path), *after
                ),
            )

    def totals(self, batch_name: str) -> dict:
        """Return the metrics stored with a batch, if any, without scanning its rows."""
        metrics_path = f"batch={batch_name}/{_TOTALS_FILE}"
        return (
            self.folder.read_json(metrics_path)
            if self.folder.exists(metrics_path)
            else {}
        )

    def read(self, *batch_names: str) -> DataFrame:
        """Read the given batches, or all currently committed batches if none are given."""
        paths = [
            f"{self.folder.path}/batch={batch_name}" for batch_name in batch_names
        ] or self.folder.path
        return self.spark.read.load(
            paths, self.file_format, self.schema, **FOLDER_OPTIONS
        )

    def has(self, batch_name: str) -> bool:
        """Return whether the batch has been committed."""
        return self.folder.exists(f"batch={batch_name}")

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        return [name.removeprefix("batch=") for name in self.folder.children("batch=")]

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream."""
        return read_file_stream(
            self.spark, self.folder.path, self.file_format, self.schema, files_per_batch
        )


class MergeOnReadTable:
    """A table with one row per key, updated by appending changed rows and merging them on read.

    Revisions are numbered from 0. Every ``full_every``-th revision is a full snapshot, so reads skip older ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None,
        full_every: int = 50,
    ):
        self.keys = keys
        self.full_every = full_every
        self.revisions = AppendTable(spark, path, schema and f"{schema}, revision int")

    def has(self, batch_name: str) -> bool:
        """Return whether the batch has already been committed as a revision."""
        return any(
            name.partition("-")[2] == batch_name for name in self.revisions.batches()
        )

    def revise(self, df: DataFrame, batch_name: str) -> None:
        """Upsert the rows of ``df``. Replaying a batch is a no-op."""
        if self.has(batch_name):
            return
        revision_number = len(self.revisions.batches())
        revision_df = df.withColumn("revision", F.lit(revision_number))
        if revision_number and revision_number % self.full_every == 0:
            existing_df = self._since_full()
            revision_df = keep_last(
                existing_df.unionByName(revision_df.select(*existing_df.columns)),
                self.keys,
                ["revision"],
            )
        self.revisions.append(revision_df, f"{revision_number:08d}-{batch_name}")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return keep_last(self._since_full(), self.keys, ["revision"]).drop("revision")

    def _since_full(self) -> DataFrame:
        revision_names = self.revisions.batches()
        return self.revisions.read(
            *revision_names[
                (len(revision_names) - 1) // self.full_every * self.full_every :
            ]
        )


class SnapshotTable:
    """A table that is fully replaced on each write. The highest-numbered ``<path>/snapshot=<number>/`` is current.

    Older snapshots remain readable until the table's owner expires them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = AtomicFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any snapshot has been committed."""
        return bool(self.folder.children("snapshot="))

    def current_path(self) -> str:
        """Return the path of the latest snapshot."""
        snapshots = self.folder.children("snapshot=")
        if not snapshots:
            raise FileNotFoundError(f"{self.folder.path} holds no snapshot")
        return f"{self.folder.path}/{snapshots[-1]}"

    def read(self) -> DataFrame:
        """Read the latest snapshot as Parquet."""
        return self.spark.read.parquet(self.current_path())

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next snapshot and read it back.

        ``check`` validates the staged rows and can raise to abort the commit.
        """

        def read_snapshot(path: str) -> DataFrame:
            return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

        def write_snapshot(path: str) -> None:
            df.write.partitionBy(*partition_by).parquet(path)
            if check:
                check(read_snapshot(path))

        return read_snapshot(self.replace_with(write_snapshot))

    def replace_with(self, write_fn: Callable[[str], None]) -> str:
        """Write the next snapshot with ``write_fn``, for custom content such as a model, and return its path."""
        snapshots = self.folder.children("snapshot=")
        snapshot_number = (
            int(snapshots[-1].removeprefix("snapshot=")) + 1 if snapshots else 1
        )
        return self.folder.publish(f"snapshot={snapshot_number:08d}", write_fn)
