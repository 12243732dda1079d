"""Staging: turn each raw feed into one typed, standardised table.

Each function is a projection with at most a filter and, for spending, a join
to the 56-row state code table, so Spark runs it as one scan stage with the
filter pushed into the Parquet reader.  The ``*_literal`` variants keep the
raw codes unchanged for callers that need the uncleaned form.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.config import as_date
from caregap.functions.codes import (
    clean_state_code,
    has_digit,
    normalize_npi,
    normalize_zip,
    ruca_class_by_range,
    strip_space,
    zero_pad,
)

ELDERLY_SHARE = Decimal("0.17")
POPULATION_YEAR = 2023
LITERAL_UTILIZATION_YEAR = 2022
SPENDING_PROGRAM = "Community Care"


def _load_date(as_of: _dt.date | str | None):
    return F.lit(as_date(as_of)).alias("load_date")


def stage_facilities(features: DataFrame, as_of=None) -> DataFrame:
    """One typed row per facility feature that has a StationID.

    Repeated features stay repeated; state is upper-cased and trimmed, ZIP
    normalised, and coordinates taken from the geometry (null when absent).
    """
    a = "attributes."
    return features.filter(F.col(a + "StationID").isNotNull()).select(
        F.col(a + "StationID").alias("facility_id"),
        F.col(a + "StationName").alias("facility_name"),
        F.col(a + "StationType").alias("facility_type"),
        F.col(a + "address1").alias("address"),
        F.col(a + "City").alias("city"),
        clean_state_code(a + "State").alias("state"),
        normalize_zip(a + "Zip").alias("zip_code"),
        F.col("geometry.y").cast("double").alias("latitude"),
        F.col("geometry.x").cast("double").alias("longitude"),
        F.col(a + "Phone").alias("phone"),
        _load_date(as_of),
    )


def stage_ruca(ruca: DataFrame, as_of=None) -> DataFrame:
    """Rurality code per ZIP with its class by closed code ranges.

    Rows with a null ZIP are dropped; repeats and ZIPs filed under two states
    are kept as delivered.
    """
    return ruca.filter(F.col("ZIP_CODE").isNotNull()).select(
        normalize_zip("ZIP_CODE").alias("zip_code"),
        clean_state_code("STATE").alias("state"),
        F.col("RUCA1").cast("double").alias("ruca_primary"),
        F.col("RUCA2").cast("double").alias("ruca_secondary"),
        ruca_class_by_range("RUCA1").alias("classification"),
        _load_date(as_of),
    )


def _elderly(pop: F.Column, share: Decimal) -> F.Column:
    # Exact decimal product rounded half up, as counts of people are whole.
    product = pop.cast("decimal(18,0)") * F.lit(share)
    return F.round(product, 0).cast("int")


def _is_state_total(county: F.Column) -> F.Column:
    """A county code whose digits read as the number 0 (``000``, ``0``)."""
    return F.regexp_replace(county, "[^0-9]", "").rlike("^0+$")


def stage_population(population: DataFrame, as_of=None, elderly_share=ELDERLY_SHARE,
                     year: int = POPULATION_YEAR) -> DataFrame:
    """County rows with a five-digit county code and an estimated 65+ count.

    State totals (county code reading as 0) and rows without a county code are
    dropped.  ``population_65plus`` is the population times ``elderly_share``.
    """
    share = Decimal(str(elderly_share))
    state_fips = zero_pad("STATE", 2)
    pop = F.col("POPESTIMATE2023").cast("int")
    return population.filter(
        F.col("COUNTY").isNotNull() & ~_is_state_total(F.col("COUNTY"))
    ).select(
        state_fips.alias("state_fips"),
        F.concat(state_fips, zero_pad("COUNTY", 3)).alias("county_fips"),
        F.col("STNAME").alias("state_name"),
        F.col("CTYNAME").alias("county_name"),
        pop.alias("population_total"),
        _elderly(pop, share).alias("population_65plus"),
        F.lit(year).cast("int").alias("year"),
        _load_date(as_of),
    )


def stage_population_literal(population: DataFrame, as_of=None,
                             elderly_share=ELDERLY_SHARE,
                             year: int = POPULATION_YEAR) -> DataFrame:
    """County rows with the raw state and county codes left as delivered.

    Only the exact code ``000`` marks a state total.
    """
    share = Decimal(str(elderly_share))
    pop = F.col("POPESTIMATE2023").cast("int")
    return population.filter(
        F.col("COUNTY").isNotNull() & (F.col("COUNTY") != "000")
    ).select(
        F.col("STATE").alias("state_fips"),
        F.col("COUNTY").alias("county_fips"),
        F.col("STNAME").alias("state_name"),
        F.col("CTYNAME").alias("county_name"),
        pop.alias("population_total"),
        _elderly(pop, share).alias("population_65plus"),
        F.lit(year).cast("int").alias("year"),
        _load_date(as_of),
    )


def _provider_name() -> F.Column:
    return F.concat(
        F.coalesce(F.col("Rndrng_Prvdr_First_Name"), F.lit("")),
        F.lit(" "),
        F.coalesce(F.col("Rndrng_Prvdr_Last_Org_Name"), F.lit("")),
    )


def _utilization_measures() -> list[F.Column]:
    return [
        F.col("Rndrng_Prvdr_Crdntls").alias("credentials"),
        F.col("Rndrng_Prvdr_Gndr").alias("gender"),
        F.col("Rndrng_Prvdr_St1").alias("address"),
        F.col("Rndrng_Prvdr_City").alias("city"),
    ]


def _utilization_tail(year: F.Column, as_of) -> list[F.Column]:
    return [
        F.col("HCPCS_Cd").alias("hcpcs_code"),
        F.col("HCPCS_Desc").alias("hcpcs_description"),
        # Service counts are rounded half to even before becoming whole.
        F.bround(F.col("Tot_Srvcs").cast("double"), 0).cast("int").alias("service_count"),
        F.col("Tot_Benes").cast("int").alias("beneficiary_count"),
        F.col("Avg_Sbmtd_Chrg").cast("double").alias("submitted_charge"),
        F.col("Avg_Mdcr_Alowd_Amt").cast("double").alias("allowed_amount"),
        year.alias("year"),
        _load_date(as_of),
    ]


def data_year(source_file: F.Column) -> F.Column:
    """The four-digit data year in a delivered file name such as util_2021.csv."""
    return F.nullif(F.regexp_extract(source_file, r"(\d{4})", 1), F.lit("")).cast("int")


def stage_utilization(lines: DataFrame, as_of=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Provider utilization lines with clean ids, names, states and ZIPs.

    Lines whose provider id has no digit are dropped; repeated and restated
    lines are all kept.  ``keep`` carries extra raw columns (such as
    ``landed_at``) through for later de-duplication.
    """
    return lines.filter(has_digit("Rndrng_NPI")).select(
        normalize_npi("Rndrng_NPI").alias("npi"),
        strip_space(_provider_name()).alias("provider_name"),
        *_utilization_measures(),
        clean_state_code("Rndrng_Prvdr_State_Abrvtn").alias("state"),
        normalize_zip("Rndrng_Prvdr_Zip5").alias("zip_code"),
        *_utilization_tail(data_year(F.col("source_file")), as_of),
        *[F.col(c) for c in keep],
    )


def stage_utilization_literal(lines: DataFrame, as_of=None,
                              year: int = LITERAL_UTILIZATION_YEAR) -> DataFrame:
    """Utilization lines with identifiers as delivered and a constant year."""
    return lines.filter(F.col("Rndrng_NPI").isNotNull()).select(
        F.col("Rndrng_NPI").alias("npi"),
        _provider_name().alias("provider_name"),
        *_utilization_measures(),
        F.col("Rndrng_Prvdr_State_Abrvtn").alias("state"),
        F.col("Rndrng_Prvdr_Zip5").alias("zip_code"),
        *_utilization_tail(F.lit(year).cast("int"), as_of),
    )


def stage_spending(spending: DataFrame, state_dim: DataFrame, as_of=None) -> DataFrame:
    """Spending records with canonical state names and a programme label.

    The state name is matched to the state code table ignoring case and
    surrounding space; unmatched names stay as trimmed.  The code table has
    one row per state, so it is broadcast and the join never shuffles.  County
    codes are kept where the feed has them, with their leading zero restored.
    """
    code = F.lpad(strip_space("county_fips"), 5, "0") if "county_fips" in spending.columns else F.lit(None)
    names = state_dim.select(
        F.lower(F.col("state_name")).alias("_state_key"),
        F.col("state_name").alias("_canonical"),
    )
    trimmed = strip_space("state")
    return (
        spending.withColumn("_state_key", F.lower(trimmed))
        .join(F.broadcast(names), "_state_key", "left")
        .select(
            F.coalesce(F.col("_canonical"), trimmed).alias("state"),
            code.cast("string").alias("county_fips"),
            F.col("county").alias("county_name"),
            F.col("fiscal_year").cast("int").alias("fiscal_year"),
            F.lit(SPENDING_PROGRAM).alias("program_type"),
            F.col("expenditure_amount").cast("double").alias("expenditure_amount"),
            _load_date(as_of),
        )
    )
