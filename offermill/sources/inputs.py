"""Source configuration and readers for a job's input tables."""

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.json import to_json_object
from offermill.operators.fanout import file_names, ensure_parallelism
from offermill.session import create_local_table
from offermill.sources import schemas
from offermill.sources.files import read_file_stream, read_line_stream, read_lines
from offermill.sources.folders import AtomicFolder

FORMATS = ("parquet", "orc", "json", "text", "table")


@dataclass(frozen=True)
class Source:
    """A file or directory and its format: 'parquet', 'orc', 'json' (JSON Lines), or 'text' for seeds, logs and dumps.

    With the format 'table', the path is a table name in the session catalog.
    """

    path: str
    format: str = "parquet"


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit options for a streaming job. By default, it processes all available input and stops.

    files_per_batch: maximum number of new files per micro-batch.
    poll_seconds: trigger interval. If set, the job keeps running and polls for new input.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


Location = Source | DataFrame


class Inputs:
    """A job's input tables, read from ``<folder>/<table>.parquet`` unless overridden by a keyword argument.

    An override is a Source, a DataFrame (a streaming one if the table is read as a stream), or a
    list of these, which are unioned. An empty list gives an empty table, such as the store for an
    initial crawl.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        pace: Pace = Pace(),
        **tables: Location | list[Location],
    ):
        unknown_tables = sorted(set(tables) - set(schemas.INPUT_SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self.pace = pace
        self._tables = tables

    @classmethod
    def of(cls, spark: SparkSession, data: "Data") -> "Inputs":
        """Return ``data`` if it is already an Inputs instance; otherwise treat it as the input directory."""
        return data if isinstance(data, Inputs) else cls(spark, str(data))

    def paced(self, pace: Pace) -> "Inputs":
        """Return a copy with different trigger and rate limit options."""
        return Inputs(self.spark, self.folder, pace=pace, **self._tables)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Corrupt records are dropped from capture tables."""
        return _drop_corrupt_records(self._read(name, as_stream=False))

    def ad_store(self) -> DataFrame:
        """Read the ad store with its parsed ``document`` column, which is null for records stored without one."""

        def load_ads(location: Location) -> DataFrame:
            may_have_document = (
                location.format == "parquet"
                if isinstance(location, Source)
                else "document" in location.columns
            )
            df = self._load(
                location,
                (
                    schemas.PARSED_AD_STORE_SCHEMA
                    if may_have_document
                    else schemas.AD_STORE_SCHEMA
                ),
                as_stream=False,
            )
            return (
                df
                if may_have_document
                else df.withColumn("document", F.lit(None).cast("variant"))
            )

        return reduce(DataFrame.unionByName, map(load_ads, self._locations("ad_store")))

    def signature(self, name: str) -> str | None:
        """Return a fingerprint that changes whenever the table's files do, or None if it is not file-based."""
        sources = [] if self._tables.get(name) == [] else self._locations(name)
        if not all(
            isinstance(source, Source) and source.format != "table"
            for source in sources
        ):
            return None
        file_metadata = sorted(file_names(self.table(name))), [
            AtomicFolder(self.spark, source.path).stamps() for source in sources
        ]
        return sha256(repr(file_metadata).encode()).hexdigest()

    def stream(self, name: str) -> DataFrame:
        """Read the same rows as ``table``, as a stream of the files arriving in the table's directories."""
        return _drop_corrupt_records(self._read(name, as_stream=True))

    def captures(self, name: str) -> DataFrame:
        """Read a capture table, repartitioned as needed for parallel parsing."""
        return ensure_parallelism(self.table(name), "capture_id")

    def captures_by_file(self, name: str) -> DataFrame | None:
        """Read a capture table with each row's source ``file``. Return None unless all sources are Parquet or ORC."""
        sources = self._locations(name)
        if not all(
            isinstance(source, Source) and source.format in ("parquet", "orc")
            for source in sources
        ):
            return None
        columns = [
            *schemas.column_names(schemas.CAPTURES_SCHEMA),
            F.col("_metadata.file_path").alias("file"),
        ]
        scans = (
            self.spark.read.load(
                source.path, source.format, schemas.CAPTURES_SCHEMA
            ).select(*columns)
            for source in sources
        )
        return reduce(DataFrame.unionByName, scans).filter(~_has_null_key())

    def unreadable_captures(self, name: str) -> DataFrame:
        """Return the ``payload`` of each record that fails to parse or has a null ID, URL or fetch timestamp."""
        return self._read(name, as_stream=False).filter("is_damaged").select("payload")

    def _locations(self, name: str) -> list[Location]:
        if name in self._tables:
            configured = self._tables[name]
        elif self.folder is not None:
            configured = Source(f"{self.folder.rstrip('/')}/{name}.parquet")
        else:
            raise ValueError(
                f"this job reads {name}: give its location or a data folder"
            )
        return (
            (
                configured
                or [create_local_table(self.spark, [], schemas.INPUT_SCHEMAS[name])]
            )
            if isinstance(configured, list)
            else [configured]
        )

    def _read(self, name: str, as_stream: bool) -> DataFrame:
        locations = self._locations(name)
        schema = schemas.INPUT_SCHEMAS[name]
        load_fn = (
            self._load_captures if schema == schemas.CAPTURES_SCHEMA else self._load
        )
        return reduce(
            DataFrame.unionByName,
            (load_fn(location, schema, as_stream) for location in locations),
        )

    def _load(self, location: Location, schema: str, as_stream: bool) -> DataFrame:
        spark = self.spark
        columns = schemas.column_names(schema)
        files_per_batch = self.pace.files_per_batch
        if isinstance(location, DataFrame):
            return location.select(*columns)
        if location.format == "table":
            return (
                (spark.readStream if as_stream else spark.read)
                .table(location.path)
                .select(*columns)
            )
        if location.format == "text" and "line_no" in columns:
            lines = (
                read_line_stream(spark, location.path, files_per_batch)
                if as_stream
                else read_lines(spark, location.path)
            )
            return lines.toDF(*columns)
        if as_stream:
            return read_file_stream(
                spark, location.path, location.format, schema, files_per_batch
            ).select(*columns)
        return spark.read.load(location.path, location.format, schema).select(*columns)

    def _load_captures(
        self, location: Location, schema: str, as_stream: bool
    ) -> DataFrame:
        """Load captures with an ``is_damaged`` flag and a text ``payload``, as fetcher output may be corrupt."""
        columns = schemas.column_names(schema)
        is_corrupt = _has_null_key()
        payload = to_json_object(*columns)
        if isinstance(location, Source) and location.format == "json":
            corrupt_record_col = self.spark.conf.get(
                "spark.sql.columnNameOfCorruptRecord"
            )
            schema = f"{schema}, {corrupt_record_col} string"
            payload = F.coalesce(corrupt_record_col, payload)
            is_corrupt |= F.col(corrupt_record_col).isNotNull()
        df = self._load(location, schema, as_stream)
        return df.select(
            *columns, is_corrupt.alias("is_damaged"), payload.alias("payload")
        )


Data = str | Inputs


def read_table(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Read one input table. A shortcut for single-input jobs."""
    return Inputs.of(spark, data).table(name)


def read_ad_store(spark: SparkSession, data: Data) -> DataFrame:
    """Read the ad store, including its parsed ``document`` column."""
    return Inputs.of(spark, data).ad_store()


def read_captures(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Read one capture table. A shortcut for single-input jobs."""
    return Inputs.of(spark, data).captures(name)


def _has_null_key() -> Column:
    return (
        F.col("capture_id").isNull()
        | F.col("url").isNull()
        | F.col("fetched_at").isNull()
    )


def _drop_corrupt_records(df: DataFrame) -> DataFrame:
    if "is_damaged" not in df.columns:
        return df
    return df.filter(~F.col("is_damaged")).drop("is_damaged", "payload")
