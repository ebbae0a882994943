"""Spark session configuration, concurrent actions, and shared storage for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Broadcast based on runtime statistics only: size estimates are far too low after parsing and exploding pages.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming queries keep every window open for late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Checkpoints are written with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid recompilation: a micro-batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config key and default: the maximum size of an Arrow batch sent to a Python worker.
ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

Action = Callable[[], object]
Result = TypeVar("Result")

# Guards changes to the session config and checkpoint directory, which are shared across threads.
_SESSION_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended (performance-only) settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("offermill").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size for the rest of the session, unless a limit is already configured.

    A Python worker holds several copies of each batch, and by default batches of long strings can grow to 64 MB.
    """
    key, max_bytes = ARROW_BATCH_BYTES
    with _SESSION_LOCK:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, max_bytes)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="offermill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/offermill-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss.

    Its shuffle files are cleaned up immediately. Spark would otherwise keep them until the next garbage collection.
    """
    with _SESSION_LOCK, setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        shared_folder(df.sparkSession)
        cleanup_enabled_df = df.select("*")
    sc = df.sparkSession.sparkContext
    job_tag = f"offermill-{uuid.uuid4().hex}"
    sc.addJobTag(job_tag)
    try:
        return cleanup_enabled_df.checkpoint()
    finally:
        sc.removeJobTag(job_tag)
        # If one side of a join is empty, Spark completes the query but leaves the other side running. Its tasks
        # would try to fetch the deleted shuffle data and block their cores for minutes.
        sc.cancelJobsWithTag(job_tag)


def run_with_metrics(
    df: DataFrame, action: Callable[[DataFrame], Result], **totals: Column
) -> tuple[Result, dict]:
    """Run an action that reads all of ``df``, collecting ``totals`` as observed metrics to avoid a second pass.

    The metrics are collected in the action's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    result = action(
        df.observe(
            observation, *(metric.alias(name) for name, metric in totals.items())
        )
    )
    return result, observation.get


def run_concurrently(
    spark: SparkSession, first_action: Action, *other_actions: Action
) -> list:
    """Run independent Spark actions concurrently, so that small jobs share the cluster, and return their results.

    The actions inherit the caller's job group and are cancelled with it. Errors are raised only after all finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation. A plain list would be parallelized into a Python task per core."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
