"""Helpers for running streaming queries with idempotent writes, by default until all available input is processed."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.session import setting, shuffle_partitions
from offermill.sources.inputs import Pace
from offermill.sources.tables import AppendTable
from offermill.sources.workspace import Workspace

BatchHandler = Callable[[DataFrame, str], None]


def run_micro_batches(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    trigger_config: Pace,
    *,
    mode: str = "append",
    stop_before_commit: bool = False,
) -> None:
    """Call ``handler`` with each micro-batch and its name until the input is exhausted or, if polling, until stopped.

    A batch is committed only after ``handler`` returns. Until then, it is replayed on every restart
    with the same rows and name. The name includes the checkpoint's query ID, because batch IDs
    reset with a new checkpoint.

    ``stop_before_commit`` injects a failure for recovery testing. It stops the query at the worst-case
    point: after the first batch has been processed but before it is committed.
    """
    query_id, stopped = Future(), Event()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"{query_id.result()}-{batch_id:08d}")
        if stop_before_commit:
            stopped.set()
            raise InterruptedError("stopped on request, before the batch was committed")

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
    )
    trigger = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if trigger_config.poll_seconds
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start()
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not stopped.is_set():
            raise
    finally:
        query.stop()


def receive(
    inbox: AppendTable, rows: DataFrame, batch: str, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate ``rows`` against ``inbox`` on ``keys``, append the new rows as a batch, and return them.

    Redeliveries can arrive at any time, so a watermark cannot bound the deduplication state. A table is
    cheaper for this than the state store, and exact duplicates are dropped before the shuffle. The first
    key is a roughly increasing ID, so filtering on its range in the batch skips most of the table's files.
    """
    new_rows = rows.distinct()
    if inbox.batches():
        min_id, max_id = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
        existing_rows = inbox.read().filter(F.col(keys[0]).between(min_id, max_id))
        new_rows = new_rows.join(existing_rows, list(keys), "left_anti")
    inbox.append(new_rows, batch)
    return inbox.read(batch)


def maintain_aggregate(
    agg_df: DataFrame,
    keys: Sequence[str],
    workspace: Workspace,
    name: str,
    trigger_config: Pace,
    state_partitions: int,
) -> DataFrame:
    """Upsert a streaming aggregate into the table ``name`` and return the table's contents.

    There is no watermark, so arbitrarily late rows still update their group. The state has one row per
    group, not per input row. ``state_partitions`` is fixed on the first run, and each partition commits
    files in every batch; pass 0 to use the session's shuffle partition count.
    """
    table = workspace.revised(name, keys, agg_df.schema.toNullable().toDDL())

    def upsert_batch(rows: DataFrame, batch: str) -> None:
        if table.has(batch):
            # A replayed batch is already written, but its rows must be computed for the state store to advance.
            rows.write.format("noop").mode("append").save()
        else:
            table.revise(rows, batch)

    with setting(
        workspace.spark,
        "spark.sql.shuffle.partitions",
        state_partitions or shuffle_partitions(workspace.spark),
    ):
        run_micro_batches(
            agg_df,
            workspace.checkpoint(name),
            upsert_batch,
            trigger_config,
            mode="update",
        )
    return table.read()
