"""Upserts rows into a table that holds the latest row for each key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def init_target(df: DataFrame, previous_cols: Mapping[str, str]) -> DataFrame:
    """Initialize a target table by adding the metadata columns of ``upsert_newer`` to ``df``."""
    null_cols = {
        name: F.lit(None).cast(df.schema[field].dataType)
        for name, field in previous_cols.items()
    }
    return df.withColumns({"action": F.lit("kept"), **null_cols})


def upsert_newer(
    target: DataFrame,
    source: DataFrame,
    key: str,
    order_by: Sequence[str],
    previous_cols: Mapping[str, str],
) -> DataFrame:
    """Insert the source's new keys, and replace whole rows where the source is greater by ``order_by``.

    Both sides must have one row per key; nulls sort first. ``action`` records how a row was last written.
    ``previous_cols`` maps output columns to the fields whose values they retain from the replaced row.
    All other rows are unchanged, so the upsert is idempotent.
    """
    value_cols = [name for name in source.columns if name != key]
    old, new = F.col("old"), F.col("new")
    joined_df = target.select(
        key, F.struct(*value_cols, "action", *previous_cols).alias("old")
    ).join(source.select(key, F.struct(*value_cols).alias("new")), key, "full")
    incoming_row = F.struct(
        "new.*",
        F.when(old.isNull(), "inserted").otherwise("updated").alias("action"),
        *(old[field].alias(name) for name, field in previous_cols.items()),
    )
    is_newer = F.struct(*(new[name] for name in order_by)) > F.struct(
        *(old[name] for name in order_by)
    )
    latest_row = F.when(
        old.isNull() | (new.isNotNull() & is_newer), incoming_row
    ).otherwise(old)
    return joined_df.select(key, latest_row.alias("row")).select(key, "row.*")
