"""Which ZIPs facilities cover, and where new ones would help most.

A ZIP is in reach of a facility at most ``miles`` away.  All tables here are
bounded by geography; only the beneficiaries per ZIP are first summed from the
utilization lines, which grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caregap.config import shared_work_root
from caregap.operators.geo import haversine_miles, pairs_within

SITE_COLUMNS = ("site_rank int, zip_code string, gained_zips bigint, gained_beneficiaries bigint, "
                "remaining_beneficiaries bigint")


def located_zips(zip_geo: DataFrame, utilization: DataFrame) -> DataFrame:
    """ZIPs with both coordinates and their ``beneficiaries``, 0 where no line has any."""
    weights = utilization.groupBy("zip_code").agg(F.sum("beneficiary_count").cast("long").alias("beneficiaries"))
    return zip_geo.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "zip_code", "latitude", "longitude").join(weights, "zip_code", "left").fillna(0, "beneficiaries")


def facility_service_areas(facilities: DataFrame, zips: DataFrame, miles: float = 50.0) -> DataFrame:
    """Per facility, the ZIPs and beneficiaries in reach, and those that no other facility reaches.

    ``zips`` comes from ``located_zips``.  Rows that repeat a facility add its
    other places, if any.  Without ZIPs in reach the share of shared ones is null.
    """
    places = facilities.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "facility_id", "latitude", "longitude").distinct()
    reached = pairs_within(places, zips, miles).select("a.facility_id", "b.zip_code", "b.beneficiaries").distinct()
    shared = reached.groupBy("zip_code").agg((F.count("*") > 1).alias("shared"))
    areas = reached.join(shared, "zip_code").groupBy("facility_id").agg(
        F.count("*").alias("zip_codes"), F.count_if("shared").alias("shared_zip_codes"),
        F.sum("beneficiaries").alias("beneficiaries"),
        F.sum(F.when(~F.col("shared"), F.col("beneficiaries"))).alias("sole_beneficiaries"))
    filled = places.select("facility_id").distinct().join(areas, "facility_id", "left").fillna(0)
    return filled.select(
        "facility_id", "zip_codes", "shared_zip_codes",
        F.when(F.col("zip_codes") > 0, F.col("shared_zip_codes") / F.col("zip_codes")).alias("overlap_share"),
        "beneficiaries", "sole_beneficiaries")


def plan_new_facilities(
    facilities: DataFrame, zips: DataFrame, sites: int = 20, miles: float = 50.0
) -> DataFrame:
    """Up to ``sites`` ZIPs for new facilities, each bringing the most beneficiaries into reach.

    Every site is chosen given those before it; equal gains go to the smaller
    ZIP.  A choice changes the gains of sites within twice the radius only, so
    only those are summed again.  Choosing stops when nobody is left to gain.
    """
    spark = zips.sparkSession
    shared_work_root(spark)
    reached = pairs_within(facilities.select("latitude", "longitude").distinct(), zips, miles).select("b.zip_code")
    unreached = zips.join(reached.distinct(), "zip_code", "left_anti").checkpoint()
    remaining = unreached.agg(F.sum("beneficiaries")).first()[0] or 0
    near = pairs_within(zips.drop("beneficiaries"), unreached, miles).checkpoint()

    def gains(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(F.col("a").alias("site")).agg(
            F.sum("b.beneficiaries").alias("gained"), F.count("*").alias("zips"))

    chosen, still_open, best_sites = [], F.lit(True), gains(near).checkpoint()
    while len(chosen) < sites:
        best = best_sites.where("gained > 0").orderBy(F.desc("gained"), "site.zip_code").first()
        if best is None:
            break
        remaining -= best["gained"]
        chosen.append((len(chosen) + 1, best["site"]["zip_code"], best["zips"], best["gained"], remaining))
        at = F.lit(best["site"]["latitude"]), F.lit(best["site"]["longitude"])
        still_open &= haversine_miles(F.col("b.latitude"), F.col("b.longitude"), *at) > miles
        # A mile more than twice the radius, so that rounding leaves no site out.
        changed = near.where(haversine_miles(F.col("a.latitude"), F.col("a.longitude"), *at) <= 2 * miles + 1)
        unchanged = haversine_miles(F.col("site.latitude"), F.col("site.longitude"), *at) > 2 * miles + 1
        # One row per site at most; as one part, so that parts do not add up from site to site.
        best_sites = best_sites.where(unchanged).union(gains(changed.where(still_open))).coalesce(1).checkpoint()
    return spark.createDataFrame(chosen, SITE_COLUMNS)
