"""Analytics marts built from the staging tables.

Every mart aggregates its large input before joining, so only one row per
group crosses a shuffle.  The dimension sides (ZIP rurality, ZIP-to-county,
county population) are bounded by geography, tens of thousands of rows at
most; Spark's size-checked broadcast threshold and adaptive execution turn
those joins into broadcast joins at runtime and fall back to sort-merge joins
if a side is ever larger than the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.config import as_date
from caregap.functions.numeric import ratio, round_half_up, to_money

NON_METRO_CLASSES = ("Rural", "Small Town", "Micropolitan")


def _pct_elderly() -> F.Column:
    pct = ratio(F.col("population_65plus").cast("double") * 100, F.col("population_total"))
    return round_half_up(pct, 2).cast("decimal(5,2)").alias("pct_elderly")


def _county_columns(count: F.Column, as_of) -> list[F.Column]:
    return [
        "state_fips", "county_fips", "county_name", "state_name",
        "population_total", "population_65plus",
        F.coalesce(count, F.lit(0)).cast("long").alias("va_facilities_count"),
        _pct_elderly(),
        F.lit(as_date(as_of)).alias("load_date"),
    ]


def facilities_per_county(facilities: DataFrame, zip_geo: DataFrame) -> DataFrame:
    """Facility rows per county, placing each facility by its ZIP."""
    return (
        facilities.filter(F.col("zip_code").isNotNull())
        .select("zip_code")
        .join(zip_geo.select("zip_code", "county_fips"), "zip_code")
        .groupBy("county_fips")
        .agg(F.count(F.lit(1)).alias("_facilities"))
    )


def provider_network_summary(population: DataFrame, facilities: DataFrame,
                             zip_geo: DataFrame, as_of=None) -> DataFrame:
    """County mart: population, elderly share and facilities in each county."""
    counts = facilities_per_county(facilities, zip_geo)
    return population.join(counts, "county_fips", "left").select(
        *_county_columns(F.col("_facilities"), as_of)
    )


def provider_network_summary_literal(population: DataFrame, facilities: DataFrame,
                                     as_of=None) -> DataFrame:
    """County mart whose facility count matches state name to facility state.

    Every county carries its state's whole count when the two match exactly.
    """
    counts = facilities.groupBy(F.col("state").alias("_state")).agg(
        F.count(F.lit(1)).alias("_facilities")
    )
    return population.join(
        counts, population["state_name"] == counts["_state"], "left"
    ).select(*_county_columns(F.col("_facilities"), as_of))


def utilization_by_zip(utilization: DataFrame) -> DataFrame:
    """Providers, beneficiaries and mean charge per (ZIP, state) of service."""
    return utilization.groupBy("zip_code", "state").agg(
        F.count_distinct("npi").alias("_providers"),
        F.sum("beneficiary_count").alias("_beneficiaries"),
        F.avg("submitted_charge").alias("_charge"),
    )


def priority_tier(classification: F.Column, providers: F.Column) -> F.Column:
    """Access priority from the rurality class and the provider count."""
    rural = classification == "Rural"
    other = classification.isin("Small Town", "Micropolitan")
    return (
        F.when(rural & (providers < 5), "High Priority")
        .when((rural & (providers < 10)) | (other & (providers < 20)), "Medium Priority")
        .otherwise("Low Priority")
    )


def rural_access_gaps(ruca: DataFrame, utilization: DataFrame, as_of=None,
                      classes: tuple[str, ...] = NON_METRO_CLASSES) -> DataFrame:
    """ZIP mart: non-metropolitan ZIPs with provider supply and a priority tier.

    A ZIP seen under two utilization states yields a row for each.
    """
    return zip_mart(ruca, utilization_by_zip(utilization), as_of, classes)


def zip_mart(ruca: DataFrame, by_zip: DataFrame, as_of=None,
             classes: tuple[str, ...] = NON_METRO_CLASSES) -> DataFrame:
    """The ZIP mart from totals per (ZIP, state) such as ``utilization_by_zip`` gives."""
    by_zip = by_zip.withColumnRenamed("state", "_util_state")
    zips = ruca.filter(F.col("classification").isin(*classes))
    providers = F.coalesce(F.col("_providers"), F.lit(0)).cast("long")
    return zips.join(by_zip, "zip_code", "left").select(
        "zip_code", "state", "classification", "ruca_primary",
        providers.alias("medicare_provider_count"),
        F.coalesce(F.col("_beneficiaries"), F.lit(0)).cast("long").alias("beneficiary_count"),
        F.coalesce(F.col("_charge"), F.lit(0.0)).alias("avg_charge_per_service"),
        priority_tier(F.col("classification"), providers).alias("priority_tier"),
        F.lit(as_date(as_of)).alias("load_date"),
    )


def provider_totals(utilization: DataFrame) -> DataFrame:
    """Services, beneficiaries, procedures and mean charge per provider place."""
    return utilization.groupBy("npi", "provider_name", "state", "zip_code").agg(
        F.sum("service_count").cast("long").alias("total_services"),
        F.sum("beneficiary_count").cast("long").alias("unique_beneficiaries"),
        F.count_distinct("hcpcs_code").cast("long").alias("unique_procedures"),
        F.avg("submitted_charge").alias("_mean_charge"),
    )


def provider_service_patterns(utilization: DataFrame, ruca: DataFrame,
                              as_of=None) -> DataFrame:
    """Provider mart: per provider, name, state and ZIP, volumes and class.

    Each provider group takes the class of every rurality row of its ZIP;
    without one (or without a ZIP) the class is Unknown.
    """
    classes = ruca.select(
        F.col("zip_code").alias("_zip"), F.col("classification").alias("_class")
    ).filter(F.col("_zip").isNotNull())
    totals = provider_totals(utilization)
    joined = totals.join(classes, totals["zip_code"] == classes["_zip"], "left")
    return joined.select(
        "npi", "provider_name", "state", "zip_code",
        F.coalesce(F.col("_class"), F.lit("Unknown")).alias("ruca_classification"),
        "total_services", "unique_beneficiaries", "unique_procedures",
        to_money(F.col("_mean_charge")).alias("avg_charge_per_service"),
        F.lit(as_date(as_of)).alias("load_date"),
    )


def spending_per_state(spending: DataFrame) -> DataFrame:
    """Spending total and record count per state over all fiscal years."""
    return spending.groupBy(F.col("state").alias("_state")).agg(
        F.sum("expenditure_amount").alias("_spending"),
        F.count(F.lit(1)).alias("_records"),
    )


def spending_by_region(population: DataFrame, spending: DataFrame, as_of=None) -> DataFrame:
    """State mart: population, elderly population and spending per state."""
    states = population.groupBy("state_name", "state_fips").agg(
        F.sum("population_total").cast("long").alias("total_population"),
        F.sum("population_65plus").cast("long").alias("elderly_population"),
    )
    per_state = spending_per_state(spending)
    va = F.coalesce(F.col("_spending"), F.lit(0.0))
    return states.join(per_state, states["state_name"] == per_state["_state"], "left").select(
        "state_name", "state_fips", "total_population", "elderly_population",
        va.alias("va_spending"),
        F.coalesce(F.col("_records"), F.lit(0)).cast("long").alias("counties_with_spending"),
        to_money(ratio(va, F.col("elderly_population"))).alias("va_spending_per_elderly"),
        F.lit(as_date(as_of)).alias("load_date"),
    )
