"""The three layers of the warehouse: raw, staging and analytics marts.

``stage_all`` and ``build_marts`` compose the staging and mart operators
lazily, so a report can be planned straight from the feeds.  The
``*_layer`` functions and ``refresh_layers`` write each layer as Parquet
tables under a warehouse folder, replacing the previous tables, and report
row counts.  Each layer is read back from its written files, so the next
layer starts from stored data.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregap.operators import marts as M
from caregap.operators import staging as S
from caregap.sources.feeds import FEED_NAMES, Feeds
from caregap.sources.readers import flatten_facility_features, is_missing, stamp_load
from caregap.sources.schemas import ROW_COUNTS
from caregap.sources.writers import replace_table


class Staged:
    """The five conformed staging tables, each planned from the feeds on first use."""

    def __init__(self, feeds: Feeds | None = None, as_of=None, **tables: DataFrame):
        self._feeds, self._as_of = feeds, as_of
        for name, df in tables.items():
            self.__dict__[name] = df

    @cached_property
    def facilities(self) -> DataFrame:
        return S.stage_facilities(self._feeds.facility_features, self._as_of)

    @cached_property
    def ruca(self) -> DataFrame:
        return S.stage_ruca(self._feeds.ruca_zips, self._as_of)

    @cached_property
    def population(self) -> DataFrame:
        return S.stage_population(self._feeds.county_population, self._as_of)

    @cached_property
    def utilization(self) -> DataFrame:
        return S.stage_utilization(self._feeds.provider_lines, self._as_of)

    @cached_property
    def spending(self) -> DataFrame:
        return S.stage_spending(self._feeds.county_spending, self._feeds.state_dim, self._as_of)

    @cached_property
    def spending_coded(self) -> DataFrame:
        """The spending records with the code of their county."""
        return S.stage_spending(self._feeds.county_spending_coded, self._feeds.state_dim, self._as_of)


class Marts:
    """The four marts, each planned from the staging tables on first use."""

    def __init__(self, staged: Staged | None, zip_geo=None, as_of=None, **tables: DataFrame):
        self._staged, self._zip_geo, self._as_of = staged, zip_geo, as_of
        for name, df in tables.items():
            self.__dict__[name] = df

    @cached_property
    def county(self) -> DataFrame:
        s = self._staged
        return M.provider_network_summary(s.population, s.facilities, self._geo(), self._as_of)

    @cached_property
    def zip(self) -> DataFrame:
        return M.rural_access_gaps(self._staged.ruca, self._staged.utilization, self._as_of)

    @cached_property
    def provider(self) -> DataFrame:
        return M.provider_service_patterns(self._staged.utilization, self._staged.ruca, self._as_of)

    @cached_property
    def state(self) -> DataFrame:
        return M.spending_by_region(self._staged.population, self._staged.spending, self._as_of)

    def _geo(self) -> DataFrame:
        return self._zip_geo() if callable(self._zip_geo) else self._zip_geo


def stage_all(feeds: Feeds, as_of=None) -> Staged:
    """The five staging tables, conformed, planned lazily from the feeds."""
    return Staged(feeds, as_of)


def build_marts(staged: Staged, zip_geo, as_of=None) -> Marts:
    """The four marts planned lazily from the staging tables.

    ``zip_geo`` is the ZIP-to-county table, or a function returning it.
    """
    return Marts(staged, zip_geo, as_of)


RAW_TABLES = ("va_facilities", "medicare_providers", "ruca_codes", "census_population",
              "va_expenditures")
STAGING_TABLES = ("facilities", "rural_urban_codes", "population", "medicare_utilization",
                  "va_spending")
MART_TABLES = ("provider_network_summary", "rural_access_gaps", "provider_service_patterns",
               "spending_by_region")
LAYERS = {"raw": RAW_TABLES, "staging": STAGING_TABLES, "analytics": MART_TABLES}


def table_path(warehouse: str, layer: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{layer}/{name}"


# Tables laid out in folders by a column, for partition pruning.
PARTITIONED_BY = {"medicare_utilization": ("year",), "fact_utilization": ("year",)}


def write_layer(tables: dict[str, DataFrame], warehouse: str, layer: str) -> dict[str, DataFrame]:
    """Write a layer's tables as concurrent Spark jobs and return them read back.

    The tables of one layer do not depend on each other, so their writes are
    submitted together from a thread pool; Spark runs the jobs side by side
    and small tables no longer wait for the largest one.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {
            name: pool.submit(replace_table, df, table_path(warehouse, layer, name),
                              PARTITIONED_BY.get(name, ()))
            for name, df in tables.items()
        }
        return {name: f.result() for name, f in futures.items()}


def _count_rows(spark: SparkSession, tables: dict[str, DataFrame], layer: str | None) -> DataFrame:
    """Row counts of several tables in one job: one count per table, then a union."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            *([F.lit(layer).alias("layer")] if layer else []),
            F.lit(name).alias("table_name"), "row_count",
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_raw_layer(feeds: Feeds, warehouse: str, as_of=None) -> dict[str, DataFrame]:
    """Write the five feeds unchanged (facilities flattened) as raw tables."""
    sources = {
        "va_facilities": flatten_facility_features(feeds.facility_features, as_of),
        "medicare_providers": stamp_load(feeds.provider_lines, as_of),
        "ruca_codes": stamp_load(feeds.ruca_zips, as_of),
        "census_population": stamp_load(feeds.county_population, as_of),
        "va_expenditures": stamp_load(feeds.county_spending, as_of),
    }
    return write_layer(sources, warehouse, "raw")


def build_staging_layer(raw: dict[str, DataFrame], state_dim: DataFrame, warehouse: str,
                        as_of=None) -> dict[str, DataFrame]:
    """Write the five staging tables from the raw layer."""
    facilities = raw["va_facilities"]
    features = facilities.select(
        F.struct(*[F.col(c) for c in ("StationID", "StationName", "StationType", "address1",
                                       "City", "State", "Zip", "Phone")]).alias("attributes"),
        F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y")).alias("geometry"),
    )
    tables = {
        "facilities": S.stage_facilities(features, as_of),
        "rural_urban_codes": S.stage_ruca(raw["ruca_codes"], as_of),
        "population": S.stage_population(raw["census_population"], as_of),
        "medicare_utilization": S.stage_utilization(raw["medicare_providers"], as_of),
        "va_spending": S.stage_spending(raw["va_expenditures"], state_dim, as_of),
    }
    return write_layer(tables, warehouse, "staging")


def build_marts_layer(staging: dict[str, DataFrame], zip_geo: DataFrame, warehouse: str,
                      as_of=None) -> dict[str, DataFrame]:
    """Write the four marts from the staging layer."""
    staged = Staged(
        facilities=staging["facilities"], ruca=staging["rural_urban_codes"],
        population=staging["population"], utilization=staging["medicare_utilization"],
        spending=staging["va_spending"],
    )
    m = build_marts(staged, zip_geo, as_of)
    tables = {
        "provider_network_summary": m.county, "rural_access_gaps": m.zip,
        "provider_service_patterns": m.provider, "spending_by_region": m.state,
    }
    return write_layer(tables, warehouse, "analytics")


def stored_marts(spark: SparkSession, warehouse: str) -> Marts:
    """The four marts as written by ``refresh_layers`` under ``warehouse``.

    Reports run on these exactly as on planned marts, reading the small mart
    tables instead of recomputing them from the feeds.
    """
    def table(name: str) -> DataFrame:
        return spark.read.parquet(table_path(warehouse, "analytics", name))

    return Marts(
        None,
        county=table("provider_network_summary"), zip=table("rural_access_gaps"),
        provider=table("provider_service_patterns"), state=table("spending_by_region"),
    )


def row_counts(spark: SparkSession, tables: dict[str, DataFrame], layer: str | None = None) -> DataFrame:
    """(layer?, table_name, row_count) for each written table."""
    return _count_rows(spark, tables, layer)


def refresh_layers(spark: SparkSession, feeds: Feeds, warehouse: str, as_of=None) -> DataFrame:
    """Rebuild raw, staging and analytics layers in order; report row counts.

    Every table is opened first, so a missing one stops the refresh before
    anything is written.
    """
    for name in FEED_NAMES:
        feeds.table(name)
    raw = load_raw_layer(feeds, warehouse, as_of)
    staging = build_staging_layer(raw, feeds.state_dim, warehouse, as_of)
    analytics = build_marts_layer(staging, feeds.zip_geo, warehouse, as_of)
    return (
        row_counts(spark, raw, "raw")
        .unionByName(row_counts(spark, staging, "staging"))
        .unionByName(row_counts(spark, analytics, "analytics"))
    )


def table_row_counts(spark: SparkSession, folder: str, names: tuple[str, ...]) -> DataFrame:
    """Row count of each named Parquet table under ``folder``; null if missing.

    Missing tables are detected by the reader's own error and reported as a
    null count, and the census carries on with the other names.
    """
    present: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        try:
            present[name] = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
        except Exception as exc:
            if not is_missing(exc):
                raise
            missing.append(name)
    out = row_counts(spark, present) if present else None
    if missing:
        absent = spark.createDataFrame([(n, None) for n in missing], ROW_COUNTS)
        out = absent if out is None else out.unionByName(absent)
    return out
