"""Access to care measured across ZIP borders.

People use providers in nearby ZIPs, so these reports look at each ZIP together
with those around it.  The ZIPs are bounded by geography and meet through a radius join;
the utilization lines, which grow, are only summed per ZIP or region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caregap.operators.components import connected_components
from caregap.operators.geo import pairs_within


def floating_catchment_access(
    zip_geo: DataFrame, population: DataFrame, utilization: DataFrame, miles: float = 50.0
) -> DataFrame:
    """Providers per 1,000 elderly residents of every ZIP with coordinates, shared with the ZIPs around it.

    First each ZIP divides its providers among all elderly residents within
    ``miles``; then each ZIP adds up what one resident receives from every ZIP
    in reach.  A county's elderly are spread evenly over its ZIPs.  Providers
    without any elderly resident in reach serve nobody.
    """
    located = zip_geo.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    elderly = population.groupBy("county_fips").agg(F.sum("population_65plus").alias("elderly"))
    shares = located.groupBy("county_fips").agg(F.count("*").alias("zips")).join(elderly, "county_fips").select(
        "county_fips", (F.col("elderly") / F.col("zips")).cast("double").alias("elderly_population"))
    supply = utilization.groupBy("zip_code").agg(F.count_distinct("npi").alias("providers"))
    zips = located.join(shares, "county_fips", "left").join(supply, "zip_code", "left").select(
        "zip_code", "latitude", "longitude", "elderly_population", "providers"
    ).fillna(0, ["elderly_population", "providers"])

    residents = zips.where("elderly_population > 0")
    offered = pairs_within(zips.where("providers > 0"), residents, miles).groupBy("a").agg(
        F.sum("b.elderly_population").alias("sharing")
    ).select("a.latitude", "a.longitude", (F.col("a.providers") / F.col("sharing")).alias("per_resident"))
    received = pairs_within(zips.select("zip_code", "latitude", "longitude"), offered, miles).groupBy(
        F.col("a.zip_code").alias("zip_code")).agg((1000 * F.sum("b.per_resident")).alias("providers_per_1000_elderly"))
    return zips.join(received, "zip_code", "left").select(
        "zip_code", "elderly_population", "providers",
        F.coalesce("providers_per_1000_elderly", F.lit(0.0)).alias("providers_per_1000_elderly"))


def care_desert_zips(zip_mart: DataFrame, zip_geo: DataFrame, miles: float = 15.0) -> DataFrame:
    """``region_id`` and ``zip_code`` of every high-priority ZIP with coordinates.

    ZIPs at most ``miles`` apart belong to one region, and so do all that chains
    of such neighbours link.  A region is named after its smallest ZIP.
    """
    wanted = zip_mart.where("priority_tier = 'High Priority'").select("zip_code").distinct()
    zips = zip_geo.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "zip_code", "latitude", "longitude").join(wanted, "zip_code", "left_semi")
    links = pairs_within(zips, zips, miles).select(
        F.col("a.zip_code").alias("a"), F.col("b.zip_code").alias("b")).where("a < b")
    regions = connected_components(links).withColumnRenamed("node", "zip_code")
    return zips.join(regions, "zip_code", "left").select(
        F.coalesce("component", "zip_code").alias("region_id"), "zip_code")


def care_desert_regions(regions: DataFrame, utilization: DataFrame, nearest: DataFrame) -> DataFrame:
    """Size, providers, beneficiaries and distance to care of each region of ``care_desert_zips``."""
    places = regions.join(nearest, "zip_code", "left").groupBy("region_id").agg(
        F.count("*").alias("zip_codes"), F.min("distance_miles").alias("nearest_facility_miles"))
    care = utilization.join(regions, "zip_code").groupBy("region_id").agg(
        F.count_distinct("npi").alias("providers"), F.sum("beneficiary_count").alias("beneficiaries"))
    return places.join(care, "region_id", "left").fillna(0, ["providers", "beneficiaries"]).select(
        "region_id", "zip_codes", "providers", "beneficiaries", "nearest_facility_miles")
