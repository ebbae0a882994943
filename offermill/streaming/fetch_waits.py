"""Incremental join of the listing task and capture streams.

Spark's stream-stream outer join requires a watermark, which would drop late rows and never emit the
last unmatched tasks. Instead, both sides are buffered in a table, and each micro-batch joins only its new rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.crawl.responses import accepted
from offermill.crawl.tasks import LISTINGS, decode_tasks
from offermill.functions.dates import HOUR, MICROS
from offermill.operators.records import labelled_union
from offermill.operators.skew import skew_join
from offermill.registry import job
from offermill.sources.inputs import Data, Inputs
from offermill.sources.workspace import Workspace
from offermill.streaming.runner import run_micro_batches, receive

EVENTS_SCHEMA = (
    "kind string, id bigint, url string, micros bigint, status int, arrival string"
)
RESPONSES_SCHEMA = (
    "message_id bigint, capture_id bigint, url string, status int, wait_seconds double"
)


@job
def stream_task_capture_join(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    max_wait_seconds: int = HOUR
) -> DataFrame:
    """Left-join each listing task to every capture of its URL within ``max_wait_seconds`` after it was enqueued.

    A task with no match yet has one row with null capture columns. Either side may arrive first.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    events = workspace.table("fetch_events", EVENTS_SCHEMA)
    responses = workspace.table("fetch_answers", RESPONSES_SCHEMA)
    max_wait_micros = max_wait_seconds * MICROS
    is_task = F.col("kind") == "task"

    def join_batch(batch_df: DataFrame, batch: str) -> None:
        new_events = receive(
            events, batch_df.withColumn("arrival", F.lit(batch)), batch, ["id", "kind"]
        )
        lower_bound, upper_bound = new_events.agg(
            F.min("micros") - max_wait_micros, F.max("micros") + max_wait_micros
        ).first()
        candidates = events.read().filter(
            F.col("micros").between(lower_bound, upper_bound)
        )
        earlier_tasks = candidates.filter(is_task & (F.col("arrival") != batch))
        new_task_matches = _join_tasks_to_captures(
            new_events.filter(is_task), candidates.filter(~is_task), max_wait_micros
        )
        responses.append(
            new_task_matches.union(
                _join_tasks_to_captures(
                    earlier_tasks, new_events.filter(~is_task), max_wait_micros
                )
            ),
            batch,
        )

    run_micro_batches(
        _read_events(inputs),
        workspace.checkpoint("fetch_answers"),
        join_batch,
        inputs.pace,
    )
    matches = responses.read()
    tasks = events.read().filter(is_task).select(F.col("id").alias("message_id"), "url")
    unmatched_tasks = tasks.join(
        matches.select("message_id").distinct(), "message_id", "left_anti"
    )
    return matches.unionByName(unmatched_tasks, allowMissingColumns=True)


def _read_events(inputs: Inputs) -> DataFrame:
    messages = inputs.stream("queue_messages").filter(F.col("queue_name") == LISTINGS)
    tasks = accepted(decode_tasks(messages)).withColumn(
        "status", F.lit(None).cast("int")
    )

    def to_events(df: DataFrame, id_col: str, time_col: str) -> DataFrame:
        return df.select(
            F.col(id_col).alias("id"),
            "url",
            F.unix_micros(time_col).alias("micros"),
            "status",
        )

    events_by_kind = {
        "task": to_events(tasks, "message_id", "enqueued_at"),
        "capture": to_events(
            inputs.stream("detail_captures"), "capture_id", "fetched_at"
        ),
    }
    return labelled_union("kind", events_by_kind)


def _join_tasks_to_captures(
    tasks: DataFrame, captures: DataFrame, max_wait_micros: int
) -> DataFrame:
    """Range-join on URL and time bucket. A task's matching captures fall in its own bucket or the next."""
    time_bucket = F.floor(F.col("micros") / max_wait_micros)
    bucketed_tasks = tasks.select(
        F.col("id").alias("message_id"),
        "url",
        F.col("micros").alias("queued"),
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("period"),
    )
    bucketed_captures = captures.select(
        F.col("id").alias("capture_id"),
        "url",
        "status",
        "micros",
        time_bucket.alias("period"),
    )
    wait_micros = F.col("micros") - F.col("queued")
    matches = skew_join(bucketed_tasks, bucketed_captures, ["url", "period"]).filter(
        wait_micros.between(0, max_wait_micros)
    )
    return matches.select(
        "message_id",
        "capture_id",
        "url",
        "status",
        (wait_micros / MICROS).alias("wait_seconds"),
    )
