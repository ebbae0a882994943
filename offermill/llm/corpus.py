"""Corpus table readers, and row key helpers that tolerate unreliable ids and column name collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.operators.fanout import file_count

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Non-null join key, equal only for rows with the same id and text. Duplicate texts with different ids
# get different keys, so they do not skew joins.
ROW_KEY = ["id_hash", "text_hash"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _repartition_if_needed(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return _repartition_if_needed(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled embeddings: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest all input columns in a ``row`` struct to avoid name collisions in joins."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not already exist in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def hash_fraction(*columns: str | Column) -> Column:
    """Hash the columns to a number from 0 to 1, so sampling is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def _repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if the table has so few row groups that most cores would be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * file_count(df) > parallelism
        or 2 * df.select(F.spark_partition_id()).distinct().count() > parallelism
    ):
        return df
    return df.repartition(parallelism, key)
