"""File readers for line-numbered text and streaming file sources."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offermill.operators.skew import lookup_small
from offermill.session import materialize
from offermill.sources.folders import AtomicFolder

# Subdirectories are batches, not partitions, and a carriage return inside a queued task is not a line separator.
FOLDER_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into ``file_name``, ``line_no`` (1-based) and ``line`` columns.

    Large files are read in splits. Each split's line numbers are offset by the line counts of the preceding splits.
    """
    split_keys = ["file_name", "file_path", "split_start"]
    lines = spark.read.text(path).select(
        _file_name(),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    # A second scan could produce different splits if executors have been added or removed.
    lines = materialize(lines)
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("read_order").alias("last_read")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("file_path", "split_start")
    )
    lines_with_offsets = lookup_small(
        lines,
        split_stats.select(
            *split_keys, (last_line_no - F.col("last_read")).alias("shift")
        ),
        split_keys,
    )
    return lines_with_offsets.select(
        "file_name", (F.col("read_order") + F.col("shift")).alias("line_no"), "line"
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream fully written files with the schema of ``read_lines``. ``line_no`` is null, as no stream needs it."""
    lines = read_file_stream(spark, path, "text", "line string", files_per_batch)
    line_without_cr = F.regexp_replace("line", r"\r\z", "").alias("line")
    return lines.select(
        _file_name(), F.lit(None).cast("bigint").alias("line_no"), line_without_cr
    )


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or all files arriving under a directory, regardless of file age."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**FOLDER_OPTIONS, maxFileAge="36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not AtomicFolder(spark, path).exists():
        raise FileNotFoundError(path)
    # The file source requires a directory or a glob, so convert the path to a glob to support single files.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.load(f"{parent}{separator}{{{name}}}")


def _file_name() -> Column:
    # Spark percent-encodes file names but leaves plus signs unescaped.
    return F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    ).alias("file_name")
