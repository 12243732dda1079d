"""Provider network reports over the county mart and the provider mart.

The provider mart grows with the utilization feed; every report here reduces
it with one grouped aggregation (partial aggregation on the map side, then one
shuffle on the group key) before any sort.  Distinct provider counts are exact
because tiers and thresholds depend on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.functions.numeric import mean, ratio, round_half_up

PROVIDER_GRAIN = ("npi", "provider_name", "state", "zip_code", "ruca_classification")
COUNTY_GRAIN = ("state_name", "county_name", "county_fips")


def _asc(cols) -> list[F.Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def facility_density(county_mart: DataFrame, min_elderly: int = 50_000,
                     limit: int = 20) -> DataFrame:
    """Counties with many elderly residents, by facilities per 100,000 elderly."""
    rate = round_half_up(
        ratio(F.col("va_facilities_count") * 100_000, F.col("population_65plus")), 2
    )
    return (
        county_mart.filter(F.col("population_65plus") > min_elderly)
        .withColumn("va_facilities_per_100k_elderly", rate)
        .orderBy(F.col("va_facilities_per_100k_elderly").desc_nulls_last(), *_asc(COUNTY_GRAIN))
        .limit(limit)
        .select("state_name", "population_total", "population_65plus", "va_facilities_count",
                "pct_elderly", "va_facilities_per_100k_elderly")
    )


def largest_elderly_counties(county_mart: DataFrame, limit: int = 50) -> DataFrame:
    """The counties with the largest population aged 65 and over."""
    return (
        county_mart.orderBy(F.col("population_65plus").desc_nulls_last(), *_asc(COUNTY_GRAIN))
        .limit(limit)
        .select(
            "state_name", "county_name", "population_total", "population_65plus",
            round_half_up(F.col("pct_elderly").cast("double"), 1).alias("pct_elderly"),
            "va_facilities_count",
        )
    )


def service_mix_by_area(provider_mart: DataFrame) -> DataFrame:
    """Per state and class: providers and their mean procedures, patients, services."""
    return (
        provider_mart.groupBy("state", "ruca_classification")
        .agg(
            F.count_distinct("npi").alias("provider_count"),
            mean("unique_procedures").alias("avg_procedures_per_provider"),
            mean("unique_beneficiaries").alias("avg_patients_per_provider"),
            mean("total_services").alias("avg_services_per_provider"),
        )
        .orderBy(F.col("state").asc_nulls_last(), F.col("ruca_classification").asc_nulls_last())
    )


def high_volume_providers(provider_mart: DataFrame, limit: int = 100) -> DataFrame:
    """Provider rows with the most services."""
    return (
        provider_mart.filter(F.col("total_services") > 0)
        .orderBy(F.col("total_services").desc(), *_asc(PROVIDER_GRAIN))
        .limit(limit)
        .select(
            "npi", "provider_name", "state", "ruca_classification", "total_services",
            "unique_beneficiaries", "unique_procedures",
            round_half_up(ratio("total_services", "unique_beneficiaries"), 1)
            .alias("services_per_patient"),
            F.col("avg_charge_per_service").alias("avg_charge"),
        )
    )


def rural_providers_by_state(provider_mart: DataFrame, min_providers: int = 100) -> DataFrame:
    """States with more than ``min_providers`` rural providers."""
    return (
        provider_mart.filter(F.col("ruca_classification") == "Rural")
        .groupBy("state")
        .agg(
            F.count_distinct("npi").alias("rural_providers"),
            F.sum("unique_beneficiaries").alias("total_rural_beneficiaries"),
            mean("unique_procedures").alias("avg_procedure_diversity"),
            round_half_up(mean("avg_charge_per_service"), 2).alias("avg_charge"),
        )
        .filter(F.col("rural_providers") > min_providers)
        .orderBy(F.col("rural_providers").desc(), F.col("state").asc_nulls_last())
    )


def provider_concentration(provider_mart: DataFrame, limit: int = 20) -> DataFrame:
    """How unevenly providers spread over ZIPs, for the states with most providers."""
    per_zip = provider_mart.groupBy("state", "zip_code").agg(
        F.count_distinct("npi").alias("n")
    )
    return (
        per_zip.groupBy("state")
        .agg(
            F.count("zip_code").alias("zip_codes_with_providers"),
            F.sum("n").alias("total_providers"),
            round_half_up(F.avg("n"), 1).alias("avg_providers_per_zip"),
            F.max("n").alias("max_providers_in_zip"),
            round_half_up(F.stddev_samp("n"), 1).alias("stddev_providers"),
        )
        .orderBy(F.col("total_providers").desc(), F.col("state").asc_nulls_last())
        .limit(limit)
    )


GAP_COUNTY = ("state_name", "county_name", "population_65plus")


def _gap_report(groups: DataFrame, counts: DataFrame, max_rate: float) -> DataFrame:
    """Counties with fewer than ``max_rate`` providers per 1,000 elderly residents.

    ``groups`` has one row per county and ``counts`` the providers (``_n``) of
    those that have any; a county without providers counts 0.
    """
    counted = groups.select(*GAP_COUNTY).distinct().join(counts, list(GAP_COUNTY), "left").select(
        *GAP_COUNTY, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("provider_count")
    )
    rate = ratio(F.col("provider_count") * 1000, F.col("population_65plus"))
    return (
        counted.withColumn("_rate", rate)
        .filter(F.col("_rate") < max_rate)
        .select(
            *GAP_COUNTY, "provider_count",
            round_half_up("_rate", 2).alias("providers_per_1000_elderly"),
            F.when(F.col("_rate") < max_rate / 2, "Critical Gap")
            .otherwise("Moderate Gap").alias("coverage_status"),
        )
        .orderBy(F.col("providers_per_1000_elderly").asc_nulls_last(), *_asc(list(GAP_COUNTY)))
    )


def county_provider_gaps(county_mart: DataFrame, utilization: DataFrame, zip_geo: DataFrame,
                         min_elderly: int = 10_000, max_rate: float = 10.0) -> DataFrame:
    """Counties with many elderly and fewer than ``max_rate`` providers per 1,000.

    Providers are placed in counties by their ZIP through the ZIP-to-county
    table; repeated (county, provider) pairs are removed by the distinct count.
    """
    groups = county_mart.filter(F.col("population_65plus") > min_elderly).select(*GAP_COUNTY, "county_fips")
    counts = (
        utilization.select("zip_code", "npi")
        .join(zip_geo.select("zip_code", "county_fips"), "zip_code")
        .join(groups, "county_fips")
        .groupBy(*GAP_COUNTY).agg(F.count_distinct("npi").alias("_n"))
    )
    return _gap_report(groups, counts, max_rate)


def county_provider_gaps_literal(county_mart: DataFrame, utilization_literal: DataFrame,
                                 min_elderly: int = 10_000,
                                 max_rate: float = 10.0) -> DataFrame:
    """County gaps matching the county's state code to the provider's state text.

    Providers are counted once per state text, before any county meets them.
    """
    groups = county_mart.filter(F.col("population_65plus") > min_elderly).select(*GAP_COUNTY, "state_fips")
    per_state = utilization_literal.groupBy("state").agg(F.count_distinct("npi").alias("_n"))
    counts = groups.distinct().join(per_state, F.col("state_fips") == F.col("state")).groupBy(
        *GAP_COUNTY).agg(F.sum("_n").alias("_n"))
    return _gap_report(groups, counts, max_rate)


def market_saturation(provider_mart: DataFrame) -> DataFrame:
    """Beneficiaries per provider for each class, with a supply status."""
    ratio_col = ratio("beneficiaries", "providers")
    return (
        provider_mart.groupBy("ruca_classification")
        .agg(
            F.count_distinct("npi").alias("providers"),
            F.sum("unique_beneficiaries").alias("beneficiaries"),
        )
        .select(
            "ruca_classification", "providers", "beneficiaries",
            round_half_up(ratio_col, 1).alias("beneficiaries_per_provider"),
            F.when(ratio_col > 100, "Undersupplied").when(ratio_col > 50, "Moderate")
            .otherwise("Well-supplied").alias("market_status"),
        )
        .orderBy(F.col("beneficiaries_per_provider").desc_nulls_last(),
                 F.col("ruca_classification").asc_nulls_last())
    )


def provider_clustering(provider_mart: DataFrame, limit: int = 20) -> DataFrame:
    """The states with the most providers, with ZIPs served and density ratios."""
    return (
        provider_mart.groupBy("state")
        .agg(
            F.count_distinct("npi").alias("providers"),
            F.count_distinct("zip_code").alias("zip_codes"),
            F.sum("unique_beneficiaries").alias("beneficiaries"),
        )
        .orderBy(F.col("providers").desc(), F.col("state").asc_nulls_last())
        .limit(limit)
        .select(
            "state", "providers", "zip_codes", "beneficiaries",
            round_half_up(ratio("providers", "zip_codes"), 1).alias("providers_per_zip"),
            round_half_up(ratio("beneficiaries", "providers"), 1)
            .alias("beneficiaries_per_provider"),
        )
    )


def facility_coverage_by_state(county_mart: DataFrame) -> DataFrame:
    """States with facilities, by facilities per 100,000 elderly residents."""
    return (
        county_mart.groupBy("state_name")
        .agg(
            F.sum("va_facilities_count").alias("total_va_facilities"),
            F.sum("population_65plus").cast("long").alias("elderly_population"),
        )
        .filter(F.col("total_va_facilities") > 0)
        .select(
            "state_name", "total_va_facilities", "elderly_population",
            round_half_up(
                ratio(F.col("total_va_facilities") * 100_000, F.col("elderly_population")), 2
            ).alias("va_per_100k_elderly"),
        )
        .orderBy(F.col("va_per_100k_elderly").desc_nulls_last(),
                 F.col("state_name").asc_nulls_last())
    )


def multi_state_providers(provider_mart: DataFrame, limit: int = 50) -> DataFrame:
    """Providers appearing under more than one state, widest spread first."""
    return (
        provider_mart.groupBy("npi", "provider_name")
        .agg(
            F.count_distinct("state").alias("states_served"),
            F.sum("unique_beneficiaries").alias("total_beneficiaries"),
            F.sum("total_services").alias("total_services"),
        )
        .filter(F.col("states_served") > 1)
        .orderBy(F.col("states_served").desc(), F.col("total_services").desc_nulls_last(),
                 *_asc(["npi", "provider_name"]))
        .limit(limit)
    )


def county_network(county_mart: DataFrame, min_elderly: int = 5_000) -> DataFrame:
    """Counties with more than ``min_elderly`` elderly, by state and county."""
    return (
        county_mart.filter(F.col("population_65plus") > min_elderly)
        .orderBy(*_asc(COUNTY_GRAIN))
        .select("state_name", "county_name", "population_total", "population_65plus",
                "va_facilities_count", "pct_elderly")
    )


def state_population_rollup(county_mart: DataFrame, limit: int = 10) -> DataFrame:
    """The most populous states: counties, population, seniors and facilities."""
    return (
        county_mart.groupBy("state_name")
        .agg(
            F.count(F.lit(1)).alias("total_counties"),
            F.sum("population_total").cast("long").alias("total_population"),
            F.sum("population_65plus").cast("long").alias("total_seniors"),
            F.sum("va_facilities_count").alias("va_facilities"),
            round_half_up(mean("pct_elderly"), 2).alias("avg_pct_elderly"),
        )
        .orderBy(F.col("total_population").desc_nulls_last(), F.col("state_name").asc_nulls_last())
        .limit(limit)
    )


def patients_by_rurality(provider_mart: DataFrame) -> DataFrame:
    """Providers and mean patients per provider row for each class."""
    return provider_mart.groupBy("ruca_classification").agg(
        F.count_distinct("npi").alias("providers"),
        mean("unique_beneficiaries").alias("avg_patients_per_provider"),
    )


def rurality_overview(provider_mart: DataFrame) -> DataFrame:
    """Dashboard table of providers, beneficiaries and mean charge per class."""
    return (
        provider_mart.groupBy("ruca_classification")
        .agg(
            F.count_distinct("npi").alias("provider_count"),
            F.sum("unique_beneficiaries").alias("total_beneficiaries"),
            mean("avg_charge_per_service").alias("avg_charge"),
        )
        .orderBy(F.col("provider_count").desc(), F.col("ruca_classification").asc_nulls_last())
    )
