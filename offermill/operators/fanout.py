"""Increases parallelism where a small number of rows or files would otherwise limit work to a few tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK_SIZE = 10_000


def explode_range(
    df: DataFrame, output_col: str, first: int, last: Column, data_type: str = "int"
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, or no rows if ``last`` is smaller or null.

    Long ranges are split into chunks and repartitioned, so no single task generates a huge range.
    """
    end = last.cast("bigint")
    chunks = df.filter(end >= first).withColumn(
        "_start", F.explode(F.sequence(F.lit(first), end, F.lit(_CHUNK_SIZE)))
    )
    numbers = F.sequence(
        "_start", F.least(F.col("_start") + (_CHUNK_SIZE - 1), end)
    ).cast(f"array<{data_type}>")
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    return repartitioned.withColumn(output_col, F.explode(numbers)).drop("_start")


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if at least half the cores would be idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, unique_key)
        if 2 * df.rdd.getNumPartitions() <= cores
        else df
    )


def file_count(df: DataFrame) -> int:
    """Count the input files. Avoids ``DataFrame.inputFiles``, which fetches each file name from the JVM."""
    return len(df._jdf.inputFiles())


def file_names(df: DataFrame) -> list[str]:
    """Return the input file paths, fetched from the JVM in one call."""
    return df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n\n", df._jdf.inputFiles()
    ).split()
