"""An ad queue worker that retries transient failures with backoff instead of dead-lettering them immediately.

Each task has a timer for its next attempt. The current event time is the latest message timestamp across all queues.
Spark's own event-time timers would require a watermark, which drops late tasks and never fires the last timers.
Instead, tasks and timers are persisted in a journal. Each journal step holds the tasks that finished in it and all
pending tasks. A step is written ahead of its side effects, so a restart neither loses nor repeats an attempt.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.config import DEFAULT_API, AdApi
from offermill.crawl.ads import ad_url, embed_task_metadata, with_content
from offermill.crawl.outcomes import AD, log_outcomes
from offermill.crawl.responses import NO_RESPONSE, accepted
from offermill.crawl.tasks import ADS, decode_tasks
from offermill.crawl.versions import unseen
from offermill.functions.dates import HOUR, MICROS
from offermill.operators.as_of import as_of_join
from offermill.operators.records import keep_first
from offermill.operators.skew import lookup, materialize_and_measure, prune_by_keys
from offermill.registry import job
from offermill.session import materialize, create_local_table
from offermill.sources.inputs import Data, Inputs
from offermill.sources.schemas import AD_VERSION_KEY, TABLE_SCHEMAS, column_names
from offermill.sources.workspace import Workspace, to_dead_letters
from offermill.streaming.runner import run_micro_batches, receive

FETCHED = "fetched"
REJECTED = "rejected"
EXHAUSTED = "exhausted"

_TASK_SCHEMA = "message_id bigint, list_id bigint, list_time bigint, url string, body string, enqueued_at timestamp, tries int"
JOURNAL_SCHEMA = f"{_TASK_SCHEMA}, due_at timestamp, capture_id bigint, outcome string, reason string, doc string"

_MAX_TIMESTAMP = 2**63 - 1


@job
def stream_delayed_retry(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    *,
    api: AdApi = DEFAULT_API,
    delay_hours: Sequence[float] = (0, 1, 3, 7, 15, 31),
    finish_waiting: bool = True,
    stop_before_commit: bool = False,
) -> DataFrame:
    """Drain the ad queue, retrying on timeouts, throttling and server errors, and return all finished tasks.

    Attempts are scheduled ``delay_hours`` after a task was enqueued, and each uses the latest capture as of that time.
    The outcome is 'fetched', 'rejected' (permanent failure) or 'exhausted'. Fetched versions are stored once, and
    failed tasks are dead-lettered. Invalid tasks and versions already in the input store are skipped.

    Once the queue is empty, pending tasks run their remaining attempts immediately. If ``finish_waiting`` is false,
    they stay pending until the next run, which is useful while the fetcher is still running.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    worker = RetryWorker(inputs, workspace, api, delay_hours)
    messages = inputs.stream("queue_messages")
    checkpoint = workspace.checkpoint("ad_retries")
    run_micro_batches(
        messages,
        checkpoint,
        worker.take,
        inputs.pace,
        stop_before_commit=stop_before_commit,
    )
    if finish_waiting and not stop_before_commit:
        worker.finish_waiting()
    worker.carry_out()
    finished = (
        worker.journal.read()
        .filter(F.col("outcome").isNotNull())
        .withColumnRenamed("due_at", "finished_at")
    )
    return finished.select(
        "message_id",
        *AD_VERSION_KEY,
        "tries",
        "finished_at",
        "capture_id",
        "outcome",
        "reason",
    )


class RetryWorker:
    """Maintains the retry journal, where ``due_at`` is the time of a task's final attempt, or its next if pending."""

    def __init__(
        self,
        inputs: Inputs,
        workspace: Workspace,
        api: AdApi,
        delay_hours: Sequence[float],
    ):
        if (
            not delay_hours
            or list(delay_hours) != sorted(set(delay_hours))
            or delay_hours[0] < 0
        ):
            raise ValueError("give at least one delay, none negative, in rising order")
        self.inputs = inputs
        self.workspace = workspace
        self.api = api
        self.delays = F.lit(
            [round(hours * HOUR * MICROS) for hours in delay_hours]
        ).cast("array<bigint>")
        self.inbox = workspace.table(
            "inboxes/ad_retries", TABLE_SCHEMAS["queue_messages"]
        )
        self.journal = workspace.table("ad_retries", JOURNAL_SCHEMA)

    def take(self, messages: DataFrame, batch: str) -> None:
        """Schedule the new tasks of a micro-batch and run all attempts due by its latest message timestamp."""
        self.carry_out()
        if any(step.endswith(batch) for step in self.journal.batches()):
            return
        now_micros = messages.agg(F.max(F.unix_micros("enqueued_at"))).first()[0]
        new_messages = receive(
            self.inbox,
            messages.filter(F.col("queue_name") == ADS),
            batch,
            ["message_id"],
        )
        tasks, key_stats = materialize_and_measure(
            accepted(decode_tasks(new_messages)), ["list_id"]
        )
        new_tasks = unseen(
            tasks, self.inputs.table("ad_store"), AD_VERSION_KEY, key_stats
        )
        scheduled = new_tasks.withColumns(
            {"url": ad_url(self.api), "tries": F.lit(0)}
        ).select(*column_names(_TASK_SCHEMA))
        self._step(self.waiting().unionByName(scheduled), now_micros, batch)

    def finish_waiting(self) -> None:
        """Run all remaining attempts of the pending tasks."""
        self.carry_out()
        if (steps := self.journal.batches()) and self.journal.totals(steps[-1])[
            "waiting"
        ]:
            self._step(self.waiting(), _MAX_TIMESTAMP, "remaining")

    def waiting(self) -> DataFrame:
        """Return the tasks whose next attempt is not yet due, with their attempt count so far in ``tries``."""
        if not (steps := self.journal.batches()):
            return create_local_table(self.workspace.spark, [], _TASK_SCHEMA)
        return (
            self.journal.read(steps[-1])
            .filter(F.col("outcome").isNull())
            .select(*column_names(_TASK_SCHEMA))
        )

    def carry_out(self) -> None:
        """Store, dead-letter and log the tasks that finished in the latest journal step, unless already applied."""
        steps = self.journal.batches()
        store = self.workspace.ads(self.inputs)
        if not steps or store.appended.has(step := steps[-1]):
            return
        entries = self.journal.read(step)
        fetched = entries.filter(F.col("outcome") == FETCHED)
        failures = to_dead_letters(entries, ADS, F.col("body"))
        versions, key_stats = materialize_and_measure(
            keep_first(fetched, AD_VERSION_KEY, ["due_at", "message_id"]), ["list_id"]
        )
        new_versions = materialize(
            unseen(versions, store.versions_around(versions), AD_VERSION_KEY, key_stats)
        )
        skipped = fetched.join(new_versions, "message_id", "left_anti")
        outcomes = {"failures": [failures], "skipped": skipped, "stored": new_versions}
        write_log = partial(
            log_outcomes, self.workspace, "ad_retries", step, category=AD, **outcomes
        )
        store.append(
            new_versions,
            step,
            after=[partial(self.workspace.reject, step, failures), write_log],
        )

    def _step(self, tasks: DataFrame, now_micros: int | None, name: str) -> None:
        step = f"{len(self.journal.batches()):08d}-{name}"
        pending_count = F.count_if(F.col("outcome").isNull())
        self.journal.append(
            self._advance(tasks, now_micros), step, totals={"waiting": pending_count}
        )
        self.carry_out()

    def _advance(self, tasks: DataFrame, now_micros: int | None) -> DataFrame:
        """Return task state as of ``now_micros``. Due attempts are evaluated together; the first terminal one is kept."""
        tasks, key_stats = materialize_and_measure(tasks, ["url"])
        schedule = tasks.select(
            "*", F.posexplode(self.delays).alias("earlier", "delay")
        )
        due_attempts = schedule.withColumn(
            "time", F.unix_micros("enqueued_at") + F.col("delay")
        )
        due_attempts = due_attempts.filter(
            (F.col("earlier") >= F.col("tries")) & (F.col("time") <= F.lit(now_micros))
        )
        captures = prune_by_keys(self.inputs.table("api_ad_captures"), tasks, key_stats)
        capture_times = captures.select(
            "url", F.unix_micros("fetched_at").alias("time"), "capture_id"
        )
        results = self._judge(
            as_of_join(
                due_attempts.select("message_id", "url", "earlier", "time"),
                capture_times,
                ["url"],
                "time",
            )
        )

        result_struct = F.struct(
            "earlier", "capture_id", "outcome", "reason", "content"
        )
        progress = results.groupBy("message_id").agg(
            F.min(F.when(F.col("outcome").isNotNull(), result_struct)).alias("end"),
            F.max("earlier").alias("latest"),
        )
        updated_tasks = tasks.join(progress, "message_id", "left").select("*", "end.*")
        attempt_count = F.coalesce(F.col("earlier") + 1, F.col("latest") + 1, "tries")
        due_at = F.timestamp_micros(
            F.unix_micros("enqueued_at")
            + F.get(self.delays, F.coalesce("earlier", attempt_count))
        )
        return embed_task_metadata(
            updated_tasks.withColumns({"tries": attempt_count, "due_at": due_at})
        )

    def _judge(self, attempts: DataFrame) -> DataFrame:
        """Add each attempt's failure ``reason`` or ``content``, and its ``outcome`` if the attempt is terminal."""
        attempts, key_stats = materialize_and_measure(attempts, ["capture_id"])
        captures = with_content(
            prune_by_keys(self.inputs.captures("api_ad_captures"), attempts, key_stats)
        )
        responses = captures.select("capture_id", "status", "reason", "content")
        joined = lookup(attempts, responses, ["capture_id"], "left", key_stats)
        outcome = (
            F.when(F.col("reason").isNull(), FETCHED)
            .when(~_is_retryable(), REJECTED)
            .when(F.col("earlier") + 1 == F.size(self.delays), EXHAUSTED)
        )
        reason = F.when(F.col("capture_id").isNull(), NO_RESPONSE).otherwise(
            F.col("reason")
        )
        return joined.withColumn("reason", reason).withColumn("outcome", outcome)


def _is_retryable() -> Column:
    """Return whether a failure is a timeout, HTTP 429 (Too Many Requests) or a 5xx server error."""
    status = F.coalesce("status", F.lit(0))
    return (F.col("reason") == NO_RESPONSE) | (status == 429) | status.between(500, 599)
