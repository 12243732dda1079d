"""Open the landed feeds of one folder as DataFrames with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from caregap.sources import readers
from caregap.sources.schemas import COUNTY_SPENDING_CODED, FEED_SCHEMAS

FEED_NAMES = tuple(FEED_SCHEMAS)

# Feeds whose absence is normal (a publisher skipped a release): they read as
# empty tables with their declared columns, which every later step accepts.
OPTIONAL_FEEDS = ("provider_lines", "county_spending")


class MissingFeedError(FileNotFoundError):
    """A required feed has no file in the landing folder."""


def read_feed(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one feed saved as Parquet under ``folder`` (``<name>.parquet``).

    The declared schema, or the one given for a table that is not a feed, binds columns by name, so a file whose column order
    differs still reads correctly, and Parquet column pruning and filter
    pushdown apply to every later projection.  A missing optional feed reads
    as an empty typed table; a missing required feed raises
    ``MissingFeedError`` naming it.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.schema(schema or FEED_SCHEMAS[name]).parquet(path)
    except Exception as exc:
        if not readers.is_missing(exc):
            raise
        if name in OPTIONAL_FEEDS:
            return spark.createDataFrame([], FEED_SCHEMAS[name])
        raise MissingFeedError(f"required feed {name} not found at {path}") from exc


class Feeds:
    """The five feeds and two code tables of one landing folder.

    Each table is opened on first use, so a job that needs two tables never
    lists or resolves the other five.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(spark, folder)

    def _open(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def provider_lines(self) -> DataFrame:
        return self._open("provider_lines")

    @cached_property
    def facility_features(self) -> DataFrame:
        return self._open("facility_features")

    @cached_property
    def ruca_zips(self) -> DataFrame:
        return self._open("ruca_zips")

    @cached_property
    def county_population(self) -> DataFrame:
        return self._open("county_population")

    @cached_property
    def county_spending(self) -> DataFrame:
        return self._open("county_spending")

    @cached_property
    def county_spending_coded(self) -> DataFrame:
        """County spending with the code of each record's county, null where it is not known."""
        try:
            if self.folder:
                return read_feed(self.spark, self.folder, "county_spending_coded", COUNTY_SPENDING_CODED)
        except MissingFeedError:
            pass
        return self.county_spending.withColumn("county_fips", F.lit(None).cast("string"))

    @cached_property
    def state_dim(self) -> DataFrame:
        return self._open("state_dim")

    @cached_property
    def zip_geo(self) -> DataFrame:
        return self._open("zip_geo")


class LandedFeeds(Feeds):
    """The five feeds as published files, beside the two code tables.

    ``files`` maps a feed to the path or glob of its files: JSON result pages for
    ``facility_features``, workbooks or comma-separated text for ``ruca_zips``,
    Latin-1 text for ``county_population`` and UTF-8 text for the other two.
    Every row also carries ``source``, the path of its file.  A missing optional
    feed reads as an empty table, a missing required one raises
    ``MissingFeedError``.
    """

    def __init__(self, spark: SparkSession, files: dict[str, str], state_dim: DataFrame, zip_geo: DataFrame):
        super().__init__(spark, folder="")
        self.files, self.state_dim, self.zip_geo = files, state_dim, zip_geo

    def _open(self, name: str) -> DataFrame:
        schema = FEED_SCHEMAS[name]
        path = self.files.get(name)
        try:
            if path is None:
                raise FileNotFoundError(f"{name} does not exist")
            if name == "facility_features":
                return readers.read_feature_pages(self.spark, path)
            if name == "ruca_zips":
                return readers.read_workbooks_or_text(self.spark, path, schema)
            if name == "provider_lines":
                return readers.read_utilization_csv(self.spark, path, line_breaks=True, source=True)
            return readers.read_csv_text(self.spark, path, schema, readers.FEED_ENCODINGS.get(name, "UTF-8"),
                                         line_breaks=True, source=True)
        except Exception as exc:
            if not readers.is_missing(exc):
                raise
            if name in OPTIONAL_FEEDS:
                return readers.empty_feed(self.spark, schema)
            raise MissingFeedError(f"required feed {name} not found at {path}") from exc
