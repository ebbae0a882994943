"""Index the listing and ad stores for workers that process tasks in small batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.operators.records import labelled_union
from offermill.registry import job
from offermill.sources.inputs import Data, Inputs
from offermill.sources.stores import OfferStore
from offermill.sources.workspace import Workspace


@job
def store_index(spark: SparkSession, data: Data, out: str | None = None) -> DataFrame:
    """Index the version keys of both stores by hash bucket and return the index entries.

    A worker in the same workspace then reads only the buckets for its tasks instead of scanning every stored
    key. Workers also create an index themselves after a few batches and keep it up to date. Running this first
    avoids full scans in those batches. Later runs are incremental and index only newly stored records.
    """
    inputs = Inputs.of(spark, data)
    workspace = Workspace(spark, out)

    def update_and_read_index(store: OfferStore) -> DataFrame:
        versions = store.index.read(store.update_index().segments)
        offer_id, offer_version = (F.col(name).cast("string") for name in store.version)
        return versions.select(
            offer_id.alias("offer_id"), offer_version.alias("offer_version")
        )

    stores = {"listing": workspace.listings(inputs), "ad": workspace.ads(inputs)}
    return labelled_union(
        "site", {site: update_and_read_index(store) for site, store in stores.items()}
    )
