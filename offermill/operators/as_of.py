"""An as-of join that avoids row explosion by unioning requests and events into one timeline per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.operators.ordered import with_window_columns, running_max
from offermill.operators.skew import materialize_and_measure


def as_of_join(
    requests: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left join each request to the latest event with the same key at or before its ``time_col``.

    Ties go to the event with the greatest values in its remaining columns. A key may have any number of rows on
    both sides.
    """
    value_cols = [name for name in events.columns if name not in (*keys, time_col)]
    timeline = requests.withColumn("_asks", F.lit(True)).unionByName(
        events.select(
            *keys,
            time_col,
            F.struct(time_col, *value_cols).alias("_event"),
            F.lit(False).alias("_asks"),
        ),
        allowMissingColumns=True,
    )
    timeline, key_stats = materialize_and_measure(timeline, keys)
    filled = with_window_columns(
        timeline,
        keys,
        [time_col, "_asks"],
        {"_latest": running_max(F.col("_event"))},
        key_stats,
    )
    return filled.filter("_asks").select(
        *requests.columns, *(f"_latest.{name}" for name in value_cols)
    )
