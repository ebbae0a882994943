"""A hash-bucketed index of a store's version keys, so that small lookups avoid a full scan.

An index consists of a few *segments*, stored at ``<path>/segment=<number>/bucket=<number>/``. The bucket count scales
with segment size, so buckets stay small as the store grows. Each new segment is compacted with earlier ones that are
not much larger, which keeps the segment count logarithmic. The latest segment's manifest lists all active segments.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offermill.operators.records import union_all
from offermill.session import create_local_table
from offermill.sources.folders import AtomicFolder

# Config key and default: the approximate maximum number of version keys per bucket.
BUCKET_ROWS = ("spark.offermill.bucketRows", "1000000")

_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class Segment:
    """An index segment directory. ``rows`` is an upper bound on its row count, and ``buckets`` is a power of two."""

    name: str
    rows: int
    buckets: int


@dataclass(frozen=True)
class IndexManifest:
    """Index metadata: the ``signature`` of the initial records, the indexed ``batches`` and the active ``segments``."""

    signature: str
    batches: Sequence[str] = ()
    segments: Sequence[Segment] = ()


class VersionIndex:
    """An index on the ``key`` columns. All are hashed, so an offer with many versions does not cause bucket skew."""

    def __init__(self, spark: SparkSession, path: str, key: StructType):
        self.spark = spark
        self.key = key
        self.folder = AtomicFolder(spark, path)

    def coverage(self) -> IndexManifest | None:
        """Return the current manifest, or None if the index does not exist."""
        if not (segment_names := self.folder.children("segment=")):
            return None
        manifest = self.folder.read_json(f"{segment_names[-1]}/{_MANIFEST_FILE}")
        return IndexManifest(
            manifest["signature"],
            manifest["batches"],
            [Segment(**entry) for entry in manifest["segments"]],
        )

    def extend(
        self, manifest: IndexManifest, df: DataFrame, batch_names: Sequence[str]
    ) -> IndexManifest:
        """Atomically add the version keys in ``df`` and record its source batches, ``batch_names``, as indexed."""
        new_versions = df.select(*self.key.names)
        retained_segments = list(manifest.segments)
        merged_segments = []
        row_count = new_versions.count()
        while retained_segments and retained_segments[-1].rows <= 2 * row_count:
            merged_segments.append(retained_segments.pop())
            row_count += merged_segments[-1].rows
        min_buckets = max(
            math.ceil(row_count / int(self.spark.conf.get(*BUCKET_ROWS))), 1
        )
        segment_numbers = [
            int(name.removeprefix("segment="))
            for name in self.folder.children("segment=")
        ]
        segment = Segment(
            f"segment={max(segment_numbers, default=0) + 1:08d}",
            row_count,
            2 ** (min_buckets - 1).bit_length(),
        )
        new_manifest = IndexManifest(
            manifest.signature,
            [*manifest.batches, *batch_names],
            [*retained_segments, segment],
        )

        def write_segment(path: str) -> None:
            versions = union_all(new_versions, self.read(merged_segments)).distinct()
            bucketed_df = versions.withColumn(
                "bucket", self._bucket(segment.buckets)
            ).repartition("bucket")
            bucketed_df.sortWithinPartitions(
                "bucket", *self.key.names
            ).write.partitionBy("bucket").parquet(path)
            AtomicFolder(self.spark, path).write_json(
                _MANIFEST_FILE, asdict(new_manifest)
            )

        self.folder.publish(segment.name, write_segment)
        return new_manifest

    def read(self, segments: Sequence[Segment]) -> DataFrame:
        """Read all version keys in the given segments."""
        return self._load([segment.name for segment in segments])

    def read_around(
        self, segments: Sequence[Segment], candidates: DataFrame
    ) -> DataFrame:
        """Read only the buckets that the keys of ``candidates`` hash to. The rest are pruned before file listing."""
        max_buckets = max(segment.buckets for segment in segments)
        bucket_ids = (
            [
                row[0]
                for row in candidates.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            if max_buckets > 1
            else [0]
        )
        relative_paths = []
        for segment in segments:
            bucket_paths = {
                f"{segment.name}/bucket={bucket_id % segment.buckets}"
                for bucket_id in bucket_ids
            }
            relative_paths += (
                [segment.name]
                if len(bucket_paths) == segment.buckets
                else filter(self.folder.exists, sorted(bucket_paths))
            )
        return self._load(relative_paths)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(*(F.col(field.name).cast(field.dataType) for field in self.key)),
            F.lit(num_buckets),
        )

    def _load(self, relative_paths: Sequence[str]) -> DataFrame:
        if not relative_paths:
            return create_local_table(self.spark, [], self.key.toDDL())
        paths = (
            f"{self.folder.path}/{relative_path}" for relative_path in relative_paths
        )
        return self.spark.read.schema(self.key).parquet(
            *paths, recursiveFileLookup=True
        )
