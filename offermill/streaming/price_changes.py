"""An incrementally maintained table of price changes, corrected when late records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.offers import is_positive
from offermill.operators.ordered import preceding_min, with_window_columns, previous_row
from offermill.operators.skew import lookup, measure_keys, prune_by_keys
from offermill.registry import job
from offermill.session import materialize
from offermill.sources.inputs import Data, Inputs
from offermill.sources.schemas import STORE_ORDER
from offermill.sources.workspace import Workspace
from offermill.streaming.runner import run_micro_batches

PRICES_SCHEMA = "record_id bigint, url string, stored_at timestamp, price double, arrival string, bucket int"
CHANGES_SCHEMA = (
    "record_id bigint, url string, stored_at timestamp, old_price double, new_price double, "
    "direction string, is_new_low boolean"
)

# Number of URL hash buckets. The history is sorted by bucket, so a small batch can skip most Parquet pages.
NUM_BUCKETS = 4096


@job
def stream_price_changes(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Maintain a table of the records whose price differs from the listing's previous price.

    Each micro-batch appends its prices to a history table and recomputes only the affected listings.
    Rows from a listing's earliest new record onward are upserted, or retracted by a tombstone with
    a null ``direction``.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)
    history = workspace.table("price_history", PRICES_SCHEMA)
    changes = workspace.revised("price_changes", ["record_id"], CHANGES_SCHEMA)

    def upsert_price_changes(batch_df: DataFrame, batch: str) -> None:
        bucketed = batch_df.withColumns(
            {
                "arrival": F.lit(batch),
                "bucket": F.pmod(F.hash("url"), F.lit(NUM_BUCKETS)),
            }
        )
        history.append(bucketed.sortWithinPartitions("bucket"), batch)
        new_prices = history.read(batch)
        bucket_ids = new_prices.agg(
            F.concat_ws(",", F.lit("-1"), F.collect_set(F.col("bucket").cast("string")))
        ).first()[0]
        candidates = history.read().filter(f"bucket IN ({bucket_ids})")
        affected_history = materialize(
            prune_by_keys(candidates, new_prices, measure_keys(new_prices, ["url"]))
        )
        key_stats = measure_keys(affected_history, ["url"])
        affected_urls = new_prices.groupBy("url").agg(
            F.min("stored_at").alias("revised_from")
        )
        windowed = with_window_columns(
            lookup(affected_history, affected_urls, ["url"], load=key_stats),
            ["url"],
            STORE_ORDER,
            {"before": previous_row("price"), "lowest": preceding_min(F.col("price"))},
            key_stats,
        )
        old_price = F.col("before.price")
        new_price = F.col("price")
        recomputed = windowed.filter(
            F.col("stored_at") >= F.col("revised_from")
        ).withColumns(
            {
                "old_price": old_price,
                "new_price": new_price,
                "direction": F.when(new_price < old_price, "cut").when(
                    new_price > old_price, "rise"
                ),
                "is_new_low": new_price < F.col("lowest"),
            }
        )
        changes.revise(
            recomputed.filter(
                F.col("direction").isNotNull() | (F.col("arrival") != batch)
            ),
            batch,
        )

    records = inputs.stream("listing_store").filter(is_positive("price"))
    run_micro_batches(
        records.select("url", *STORE_ORDER, "price"),
        workspace.checkpoint("price_changes"),
        upsert_price_changes,
        inputs.pace,
    )
    return changes.read().filter(F.col("direction").isNotNull())
