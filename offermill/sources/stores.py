"""The append-only listing and ad stores, and their views deduplicated by offer or by version."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offermill.functions.dates import day_of, from_epoch_millis
from offermill.functions.json import with_json
from offermill.functions.offers import (
    ad_fields,
    positive_or_null,
    phone_key,
    places,
    publication_day,
)
from offermill.functions.text import strip
from offermill.operators.records import keep_first, keep_last, labelled_union, union_all
from offermill.operators.skew import lookup_small
from offermill.session import Action, shuffle_partitions
from offermill.sources.folders import AtomicFolder
from offermill.sources.schemas import LISTING_VERSION_KEY, STORE_ORDER
from offermill.sources.tables import AppendTable
from offermill.sources.version_index import IndexManifest, VersionIndex

# Both sites serve Vietnam, which is on UTC+7.
LOCAL_UTC_OFFSET = 7

# Config key and default: the number of unindexed batches that triggers an index build or update.
INDEX_EVERY_BATCHES = ("spark.offermill.indexEveryBatches", "8")

# Column metadata key set by ``mark_as_current``.
_CURRENT_METADATA_KEY = "offermill.current"


class OfferStore:
    """An append-only store made up of initial records, which are read in place, and appended batches.

    version_key: the two columns that identify a version.
    signature_fn: returns a fingerprint of the initial records. If it returns None, the store cannot be indexed.
    """

    def __init__(
        self,
        initial: DataFrame,
        appended: AppendTable,
        version_key: tuple[str, str],
        signature_fn: Callable[[], str | None],
    ):
        self.initial = initial
        self.appended = appended
        self.version = version_key
        self._signature = cache(signature_fn)
        spark = appended.spark
        path = appended.folder.path
        schema = StructType.fromDDL(appended.schema)
        self.index = VersionIndex(
            spark, f"{path}_index", StructType([schema[name] for name in version_key])
        )
        self._id_marks = AtomicFolder(spark, f"{path}/_record_ids")

    def read(self) -> DataFrame:
        """Read all initial and appended records."""
        return self.initial.unionByName(self.appended.read())

    def versions_around(self, candidates: DataFrame) -> DataFrame:
        """Return a superset of the stored version keys that match ``candidates``, which must be materialized.

        With an index, this reads only the candidates' buckets and the unindexed batches. Otherwise it is a full scan.
        """
        if not (manifest := self._coverage()):
            return self.read().select(*self.version)
        return union_all(
            self.index.read_around(manifest.segments, candidates),
            *self._versions_of(self._unindexed(manifest)),
        )

    def append(
        self, df: DataFrame, batch_name: str, after: Sequence[Action] = ()
    ) -> None:
        """Append materialized records with the current timestamp and new IDs greater than all existing ones.

        after: other writes to run concurrently. The batch is committed only after they all succeed.
        """
        spark = df.sparkSession
        num_partitions = shuffle_partitions(spark)
        first_id = self._next_id()

        def reserve_ids(metrics: dict) -> None:
            AtomicFolder(
                spark,
                f"{self._id_marks.path}/below-{metrics['next_id'] or first_id:019d}",
            ).create()

        # Spark's generated IDs are 2^33 apart between partitions, so frequent appends would exhaust the ID range.
        id_offset = (
            F.monotonically_increasing_id() % 2**33 * num_partitions
            + F.spark_partition_id()
        )
        audit_columns = {
            "record_id": first_id + id_offset,
            "stored_at": F.current_timestamp(),
        }
        output_df = (
            self._completed(df).coalesce(num_partitions).withColumns(audit_columns)
        )
        self.appended.append(
            output_df,
            batch_name,
            after,
            {"next_id": F.max("record_id") + 1},
            reserve_ids,
        )
        if (
            len(self._unindexed(self._coverage()))
            >= int(spark.conf.get(*INDEX_EVERY_BATCHES))
            and self._signature()
        ):
            self.update_index()

    def update_index(self) -> IndexManifest:
        """Update the index to cover all records, rebuilding it if the initial records have changed."""
        if self._signature() is None:
            raise ValueError(
                "only a store that starts from files, or from nothing, can be indexed"
            )
        manifest = self._coverage()
        batch_names = self._unindexed(manifest)
        unindexed_dfs = self._versions_of(batch_names) + (
            [] if manifest else [self.initial.select(*self.version)]
        )
        return (
            self.index.extend(
                manifest or IndexManifest(self._signature()),
                union_all(*unindexed_dfs),
                batch_names,
            )
            if unindexed_dfs
            else manifest
        )

    def _completed(self, df: DataFrame) -> DataFrame:
        return df

    def _coverage(self) -> IndexManifest | None:
        manifest = self.index.coverage()
        return (
            manifest if manifest and manifest.signature == self._signature() else None
        )

    def _unindexed(self, manifest: IndexManifest | None) -> list[str]:
        return sorted(
            set(self.appended.batches()).difference(
                manifest.batches if manifest else ()
            )
        )

    def _versions_of(self, batch_names: Sequence[str]) -> list[DataFrame]:
        return (
            [self.appended.read(*batch_names).select(*self.version)]
            if batch_names
            else []
        )

    def _next_id(self) -> int:
        """Return the next unused ID. Marker directories track the high-water mark, so only the first append scans."""
        if id_markers := self._id_marks.children("below-"):
            return int(id_markers[-1].removeprefix("below-"))
        return max(self.read().agg(F.max("record_id")).first()[0] or 0, 0) + 1


class AdStore(OfferStore):
    """A store that parses each ad once, on append, and saves the parsed ``document`` alongside the raw JSON.

    Initial records may have no ``document``; ``with_documents`` fills it in.
    """

    def _completed(self, df: DataFrame) -> DataFrame:
        return with_json(df, "document", "doc")


def with_documents(ads: DataFrame) -> DataFrame:
    """Populate ``document`` for every ad, parsing the raw JSON only where it is missing."""
    return with_json(
        ads, "document", "doc", F.col("document") if "document" in ads.columns else None
    )


def mark_as_current(df: DataFrame) -> DataFrame:
    """Mark a store as having one record per offer, so that its current views can skip deduplication.

    The flag persists in the ``record_id`` metadata, so the result must not be combined with other records afterwards.
    """
    return df.withMetadata("record_id", {_CURRENT_METADATA_KEY: True})


def current_listings(store: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record for each ``url``, with ``stored_at``, ``record_id`` and ``columns``."""
    records = store.select("url", *STORE_ORDER, *columns)
    return records if _is_current(store) else keep_last(records, ["url"], STORE_ORDER)


def listing_versions(store: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each version's first record, with ``stored_at``, ``record_id``, ``columns`` and a count of ``copies``."""
    records = store.select(*LISTING_VERSION_KEY, *STORE_ORDER, *columns)
    return keep_first(
        records, LISTING_VERSION_KEY, STORE_ORDER, F.count("*").alias("copies")
    )


def with_copy_counts(store: DataFrame) -> DataFrame:
    """Add a ``copies`` column: the version's record count on its first record, and null on later duplicates."""
    records = store.withColumn("_version", F.struct(*LISTING_VERSION_KEY))
    duplicated_versions = listing_versions(store).filter(F.col("copies") > 1)
    first_records = duplicated_versions.select(
        F.struct(*LISTING_VERSION_KEY).alias("_version"),
        F.col("record_id").alias("_first"),
        "copies",
    )
    copy_count = F.when(F.col("_first").isNull(), 1).when(
        F.col("_first") == F.col("record_id"), F.col("copies")
    )
    return lookup_small(records, first_records, ["_version"], "left").select(
        *store.columns, copy_count.alias("copies")
    )


def current_ads(store: DataFrame) -> DataFrame:
    """Return the latest record for each ad, with the parsed ``document`` in place of the raw JSON."""
    if _is_current(store):
        return with_documents(store).drop("doc")
    if "document" in store.columns:
        store = store.withColumn(
            "doc", F.when(F.col("document").isNull(), F.col("doc"))
        )
    latest_records = store.groupBy("list_id").agg(
        F.max_by(F.struct("*"), F.struct(*STORE_ORDER)).alias("record")
    )
    return with_documents(latest_records.select("record.*")).drop("doc")


def current_offers(listing_store: DataFrame, ad_store: DataFrame) -> DataFrame:
    """Return the latest record per offer from both sites in a common schema (price in billion VND, area in m^2)."""
    listing_columns = (
        "published_date",
        "title",
        "detail_location",
        "price",
        "area",
        "no_bedroom",
        "phone_number",
    )
    listings = current_listings(listing_store, *listing_columns).withColumns(
        {
            "offer_id": F.col("url"),
            "published_on": publication_day(),
            "bedrooms": F.col("no_bedroom"),
            **places(),
        }
    )
    ads = (
        current_ads(ad_store)
        .withColumns(ad_fields("document"))
        .withColumns(
            {
                "offer_id": F.col("list_id").cast("string"),
                "published_on": day_of(
                    from_epoch_millis(F.col("list_time")), LOCAL_UTC_OFFSET
                ),
                "title": F.col("subject"),
                "price": F.col("price_vnd") / 1e9,
                "area": F.col("size_m2"),
                "bedrooms": F.col("rooms"),
                "phone_number": F.col("seller_phone"),
            }
        )
    )
    common_columns = (
        "offer_id",
        "published_on",
        strip("title", " \n").alias("title"),
        "province",
        "district",
        "ward",
        positive_or_null(F.col("price")).alias("price"),
        positive_or_null(F.col("area")).alias("area"),
        F.col("bedrooms").cast("bigint"),
        phone_key("phone_number").alias("phone_key"),
    )
    return labelled_union(
        "site",
        {
            "listing": listings.select(*common_columns),
            "ad": ads.select(*common_columns),
        },
    )


def _is_current(store: DataFrame) -> bool:
    return _CURRENT_METADATA_KEY in store.schema["record_id"].metadata
