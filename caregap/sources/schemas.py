"""Declared schemas of the landed feeds and of the staging and mart tables.

Feeds are read with these schemas rather than inferred, so identifiers such
as ZIP codes and provider ids always stay text with their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACILITY_ATTRIBUTES = _struct(
    ("StationID", S), ("StationName", S), ("StationType", S), ("address1", S),
    ("City", S), ("State", S), ("Zip", S), ("Phone", S),
)

FACILITY_FEATURES = _struct(
    ("attributes", FACILITY_ATTRIBUTES),
    ("geometry", _struct(("x", D), ("y", D))),
)

# Columns of the utilization feed without its delivery bookkeeping.
UTILIZATION_CORE = _struct(
    ("Rndrng_NPI", S), ("Rndrng_Prvdr_Last_Org_Name", S), ("Rndrng_Prvdr_First_Name", S),
    ("Rndrng_Prvdr_MI", S), ("Rndrng_Prvdr_Crdntls", S), ("Rndrng_Prvdr_Gndr", S),
    ("Rndrng_Prvdr_Ent_Cd", S), ("Rndrng_Prvdr_St1", S), ("Rndrng_Prvdr_City", S),
    ("Rndrng_Prvdr_State_Abrvtn", S), ("Rndrng_Prvdr_Zip5", S), ("HCPCS_Cd", S),
    ("HCPCS_Desc", S), ("Tot_Srvcs", D), ("Tot_Benes", L), ("Avg_Sbmtd_Chrg", D),
    ("Avg_Mdcr_Alowd_Amt", D), ("Avg_Mdcr_Pymt_Amt", D),
)

PROVIDER_LINES = T.StructType(
    UTILIZATION_CORE.fields
    + [T.StructField("source_file", S, True), T.StructField("landed_at", T.TimestampType(), True)]
)

RUCA_ZIPS = _struct(("ZIP_CODE", S), ("STATE", S), ("RUCA1", D), ("RUCA2", D))

COUNTY_POPULATION = _struct(
    ("SUMLEV", S), ("STATE", S), ("COUNTY", S), ("STNAME", S), ("CTYNAME", S),
    ("POPESTIMATE2023", I),
)

COUNTY_SPENDING = _struct(
    ("state", S), ("county", S), ("expenditure_amount", D), ("fiscal_year", I),
)

# The same records as published later, each with the code of its county.
COUNTY_SPENDING_CODED = T.StructType([*COUNTY_SPENDING.fields, T.StructField("county_fips", S, True)])

STATE_DIM = _struct(("state_fips", S), ("state_abbr", S), ("state_name", S))

ZIP_GEO = _struct(("zip_code", S), ("county_fips", S), ("latitude", D), ("longitude", D))

FEED_SCHEMAS: dict[str, T.StructType] = {
    "provider_lines": PROVIDER_LINES,
    "facility_features": FACILITY_FEATURES,
    "ruca_zips": RUCA_ZIPS,
    "county_population": COUNTY_POPULATION,
    "county_spending": COUNTY_SPENDING,
    "state_dim": STATE_DIM,
    "zip_geo": ZIP_GEO,
}

# Staging tables.
STAGE_FACILITIES = _struct(
    ("facility_id", S), ("facility_name", S), ("facility_type", S), ("address", S),
    ("city", S), ("state", S), ("zip_code", S), ("latitude", D), ("longitude", D),
    ("phone", S), ("load_date", T.DateType()),
)

STAGE_UTILIZATION = _struct(
    ("npi", S), ("provider_name", S), ("credentials", S), ("gender", S), ("address", S),
    ("city", S), ("state", S), ("zip_code", S), ("hcpcs_code", S), ("hcpcs_description", S),
    ("service_count", I), ("beneficiary_count", I), ("submitted_charge", D),
    ("allowed_amount", D), ("year", I), ("load_date", T.DateType()),
)

STAGE_SPENDING = _struct(
    ("state", S), ("county_fips", S), ("county_name", S), ("fiscal_year", I),
    ("program_type", S), ("expenditure_amount", D), ("load_date", T.DateType()),
)

ROW_COUNTS = T.StructType([
    T.StructField("table_name", S, True), T.StructField("row_count", L, True),
])
