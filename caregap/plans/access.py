"""Rural access reports over the ZIP mart (``rural_access_gaps``).

The ZIP mart is bounded by geography (one row per non-metropolitan ZIP and
state of service), so these reports are small aggregations and top-k sorts;
Spark turns each ``orderBy().limit()`` into a single ``TakeOrderedAndProject``
that keeps only the top rows per partition before merging.
Ties at a limit are broken by the mart's grain, so reruns return the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregap.functions.numeric import ratio, round_half_up

HIGH, MEDIUM = "High Priority", "Medium Priority"
ZIP_GRAIN = ("zip_code", "state", "classification", "ruca_primary")


def _grain(*extra: str) -> list[F.Column]:
    return [F.col(c).asc_nulls_last() for c in (*extra, *ZIP_GRAIN)]


def patients_per_provider(min_providers: int = 1) -> F.Column:
    """Beneficiaries per provider to one place; null below ``min_providers``."""
    prov = F.col("medicare_provider_count")
    value = round_half_up(ratio(F.col("beneficiary_count"), prov), 1)
    return F.when(prov >= min_providers, value).alias("patients_per_provider")


def high_priority_zips(zip_mart: DataFrame, limit: int = 50) -> DataFrame:
    """High-priority ZIPs with the most beneficiaries."""
    return (
        zip_mart.filter(F.col("priority_tier") == HIGH)
        .orderBy(F.col("beneficiary_count").desc(), *_grain())
        .limit(limit)
        .select(
            "state", "zip_code", F.col("classification").alias("rural_classification"),
            "medicare_provider_count", "beneficiary_count", "priority_tier",
            patients_per_provider(),
        )
    )


def rural_access_by_state(zip_mart: DataFrame) -> DataFrame:
    """Per state, rural and small-town ZIP rows, high-priority areas and ratios."""
    return (
        zip_mart.filter(F.col("classification").isin("Rural", "Small Town"))
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("rural_zip_codes"),
            F.count_if(F.col("priority_tier") == HIGH).cast("long").alias("high_priority_areas"),
            F.sum("beneficiary_count").alias("total_rural_beneficiaries"),
            F.avg("medicare_provider_count").alias("avg_providers_per_zip"),
            F.sum("medicare_provider_count").alias("_providers"),
        )
        .select(
            "state", "rural_zip_codes", "high_priority_areas", "total_rural_beneficiaries",
            "avg_providers_per_zip",
            round_half_up(ratio("total_rural_beneficiaries", "_providers"), 1)
            .alias("beneficiaries_per_provider"),
        )
        .orderBy(F.col("high_priority_areas").desc(), F.col("state").asc_nulls_last())
    )


RURALITY_ORDER = ("Rural", "Small Town", "Micropolitan", "Metropolitan")


def _class_order(c: F.Column) -> F.Column:
    expr = F.when(c == RURALITY_ORDER[0], 0)
    for i, name in enumerate(RURALITY_ORDER[1:], start=1):
        expr = expr.when(c == name, i)
    return expr.otherwise(len(RURALITY_ORDER))


def access_by_rurality(zip_mart: DataFrame) -> DataFrame:
    """ZIPs, providers, beneficiaries and ratios per class, most rural first."""
    return (
        zip_mart.groupBy("classification")
        .agg(
            F.count_distinct("zip_code").alias("zip_codes"),
            F.sum("medicare_provider_count").alias("total_providers"),
            F.sum("beneficiary_count").alias("total_beneficiaries"),
            F.avg("medicare_provider_count").alias("_avg"),
        )
        .select(
            "classification", "zip_codes", "total_providers", "total_beneficiaries",
            round_half_up("_avg", 1).alias("avg_providers"),
            round_half_up(ratio("total_beneficiaries", "total_providers"), 1)
            .alias("beneficiaries_per_provider"),
        )
        .orderBy(_class_order(F.col("classification")), F.col("classification"))
    )


def zero_provider_zips(zip_mart: DataFrame, min_beneficiaries: int = 1,
                       limit: int = 100) -> DataFrame:
    """ZIPs with beneficiaries but no provider, most beneficiaries first."""
    return (
        zip_mart.filter(
            (F.col("medicare_provider_count") == 0)
            & (F.col("beneficiary_count") >= min_beneficiaries)
        )
        .orderBy(F.col("beneficiary_count").desc(), *_grain())
        .limit(limit)
        .select("state", "zip_code", "classification", "beneficiary_count", "priority_tier")
    )


def _area_type(c: F.Column) -> F.Column:
    return (
        F.when(c.isin("Rural", "Small Town"), "Rural/Small Town")
        .when(c == "Micropolitan", "Micropolitan")
        .otherwise("Metropolitan")
    )


def rural_urban_disparity(zip_mart: DataFrame) -> DataFrame:
    """Provider supply for rural/small-town, micropolitan and metropolitan ZIPs."""
    return (
        zip_mart.groupBy(_area_type(F.col("classification")).alias("area_type"))
        .agg(
            F.count_distinct("zip_code").alias("zip_codes"),
            F.sum("medicare_provider_count").alias("providers"),
            F.sum("beneficiary_count").alias("beneficiaries"),
        )
        .select(
            "area_type", "zip_codes", "providers", "beneficiaries",
            round_half_up(ratio("beneficiaries", "providers"), 1)
            .alias("beneficiaries_per_provider"),
            round_half_up(ratio(F.col("providers") * 1000, F.col("beneficiaries")), 2)
            .alias("providers_per_1000_beneficiaries"),
        )
        .orderBy("area_type")
    )


def _underserved(rural_counties: DataFrame, max_providers: int, limit: int) -> DataFrame:
    return (
        rural_counties.groupBy("state_name", "county_name", "population_65plus")
        .agg(
            F.count_distinct("zip_code").alias("rural_zip_codes"),
            F.sum("medicare_provider_count").alias("total_providers"),
        )
        .filter(F.col("total_providers") < max_providers)
        .orderBy(
            F.col("population_65plus").desc_nulls_last(),
            F.col("state_name").asc_nulls_last(), F.col("county_name").asc_nulls_last(),
        )
        .limit(limit)
        .select(
            "state_name", "county_name", "population_65plus", "rural_zip_codes",
            "total_providers",
            round_half_up(ratio(F.col("total_providers") * 1000, F.col("population_65plus")), 2)
            .alias("providers_per_1000_elderly"),
        )
    )


def underserved_counties(zip_mart: DataFrame, population: DataFrame, zip_geo: DataFrame,
                         max_providers: int = 10, limit: int = 30) -> DataFrame:
    """Counties with the most elderly whose rural ZIPs have few providers.

    Each rural ZIP is placed in its county through the ZIP-to-county table.
    """
    rural = zip_mart.filter(F.col("classification") == "Rural").select(
        "zip_code", "medicare_provider_count"
    )
    placed = rural.join(zip_geo.select("zip_code", "county_fips"), "zip_code")
    counties = population.select("county_fips", "state_name", "county_name", "population_65plus")
    return _underserved(placed.join(counties, "county_fips"), max_providers, limit)


def underserved_counties_literal(zip_mart: DataFrame, population_literal: DataFrame,
                                 max_providers: int = 10, limit: int = 30) -> DataFrame:
    """Underserved counties matching the ZIP text's first five characters to
    the raw county code."""
    rural = zip_mart.filter(F.col("classification") == "Rural").select(
        "zip_code", "medicare_provider_count",
        F.substring("zip_code", 1, 5).alias("_zip5"),
    )
    counties = population_literal.select(
        "county_fips", "state_name", "county_name", "population_65plus"
    )
    joined = rural.join(counties, rural["_zip5"] == counties["county_fips"])
    return _underserved(joined, max_providers, limit)


SNAPSHOT_NOTE = "Single snapshot; see access_trend for change over data years"


def rural_snapshot(zip_mart: DataFrame, note: str = SNAPSHOT_NOTE) -> DataFrame:
    """Per state, rural ZIP rows and their mean provider count."""
    return (
        zip_mart.filter(F.col("classification") == "Rural")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("rural_areas"),
            F.avg("medicare_provider_count").alias("avg_providers"),
        )
        .select(
            "state", F.lit("Rural").alias("classification"), "rural_areas", "avg_providers",
            F.lit(note).alias("note"),
        )
        .orderBy(F.col("state").asc_nulls_last())
    )


def underserved_zips(zip_mart: DataFrame, limit: int = 100,
                     min_providers_for_ratio: int = 1) -> DataFrame:
    """High then medium priority ZIPs by beneficiaries, first ``limit``.

    ``min_providers_for_ratio=2`` blanks the ratio for one-provider ZIPs, the
    literal export form's divisor guard.
    """
    tier_rank = F.when(F.col("priority_tier") == HIGH, 0).otherwise(1)
    return (
        zip_mart.filter(F.col("priority_tier").isin(HIGH, MEDIUM))
        .orderBy(tier_rank, F.col("beneficiary_count").desc(), *_grain())
        .limit(limit)
        .select(
            "zip_code", "state", "classification", "medicare_provider_count",
            "beneficiary_count", "priority_tier",
            patients_per_provider(min_providers_for_ratio),
        )
    )


def rural_kpis(zip_mart: DataFrame) -> DataFrame:
    """Four headline rural figures as (metric, value) rows, from one scan."""
    rural = F.col("classification") == "Rural"
    figures = zip_mart.agg(
        F.count_distinct(F.when(rural, F.col("zip_code"))).cast("long").alias("k1"),
        F.count_if(F.col("priority_tier") == HIGH).cast("long").alias("k2"),
        F.sum(F.when(rural, F.col("beneficiary_count"))).cast("long").alias("k3"),
        F.count_if(rural & (F.col("medicare_provider_count") == 0)).cast("long").alias("k4"),
    )
    return figures.select(
        F.explode(F.array(
            F.struct(F.lit("Total Rural ZIP Codes").alias("metric"), F.col("k1").alias("value")),
            F.struct(F.lit("High Priority Areas").alias("metric"), F.col("k2").alias("value")),
            F.struct(F.lit("Total Rural Beneficiaries").alias("metric"), F.col("k3").alias("value")),
            F.struct(F.lit("Rural Areas with Zero Providers").alias("metric"),
                     F.col("k4").alias("value")),
        )).alias("kpi")
    ).select("kpi.metric", "kpi.value")


def underserved_by_state(zip_mart: DataFrame, limit: int = 10) -> DataFrame:
    """States with the most beneficiaries in high-priority ZIPs."""
    return (
        zip_mart.filter(F.col("priority_tier") == HIGH)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("underserved_zip_codes"),
            F.sum("beneficiary_count").alias("affected_beneficiaries"),
        )
        .orderBy(F.col("affected_beneficiaries").desc(), F.col("state").asc_nulls_last())
        .limit(limit)
    )


def high_need_zips(zip_mart: DataFrame, limit: int = 20) -> DataFrame:
    """Dashboard list of high-priority ZIPs with the most beneficiaries."""
    return (
        zip_mart.filter(F.col("priority_tier") == HIGH)
        .orderBy(F.col("beneficiary_count").desc(), *_grain())
        .limit(limit)
        .select("state", "zip_code", "classification", "medicare_provider_count",
                "beneficiary_count", "priority_tier")
    )


def tier_counts_by_state(zip_mart: DataFrame) -> DataFrame:
    """ZIP rows per state and priority tier, for a stacked bar chart."""
    return zip_mart.groupBy("state", "priority_tier").agg(
        F.count(F.lit(1)).alias("zip_count")
    )


def far_from_care_zips(zip_mart: DataFrame, nearest: DataFrame, min_miles: float = 50.0) -> DataFrame:
    """Non-metropolitan ZIP rows whose nearest facility is more than ``min_miles`` away.

    Each ZIP-mart row is joined to its ZIP's nearest facility (one row per
    ZIP, so the join keeps the mart's grain); the farthest come first.
    """
    return (
        zip_mart.join(nearest, "zip_code")
        .filter(F.col("distance_miles") > min_miles)
        .select(
            "zip_code", "state", "classification", "medicare_provider_count",
            "beneficiary_count", "priority_tier",
            F.col("facility_id").alias("nearest_facility_id"),
            round_half_up("distance_miles", 1).alias("distance_miles"),
        )
        .orderBy(F.col("distance_miles").desc(), *_grain())
    )
