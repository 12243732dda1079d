"""Nearest facility for each ZIP, by great-circle distance, without all pairs.

A ZIP looks for facilities in the 3 x 3 block of grid cells around its own
cell.  The nearest facility found there is certain when it is no farther
than the shortest distance from the ZIP to anything outside the block (a
lower bound computed from the block's edges).  ZIPs left uncertain, or with
no facility in their block, search again on a coarser grid, and facilities
at the same point are collapsed to the smallest id.
Each round is one equi-join on the cell id plus a minimum per ZIP, so a ZIP
only ever meets the facilities of nine cells; after the last level (whose
block spans the globe) every ZIP is settled.  The pending ZIPs of each round
are checkpointed, so the plan of a round never repeats earlier rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregap.config import shared_work_root

EARTH_RADIUS_MILES = 3958.8


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def _outside_bound(lat: Column, lon: Column, size: float) -> Column:
    """Miles from (lat, lon) to the nearest point outside its 3 x 3 block.

    A point outside the block either differs in latitude by at least the
    distance to a latitude edge, or lies inside the latitude band and differs
    in longitude by at least the distance to a longitude edge; the bound is
    the smaller of the two cases.
    """
    lat_lo = (_cell(lat, size) - 1) * size
    lat_hi = (_cell(lat, size) + 2) * size
    lon_lo = (_cell(lon, size) - 1) * size
    lon_hi = (_cell(lon, size) + 2) * size
    big = F.lit(float("inf"))
    # Crossing a latitude edge: at least the meridian arc to that edge.
    to_lat_edge = F.least(
        F.when(lat_lo > -90, F.radians(lat - lat_lo) * EARTH_RADIUS_MILES).otherwise(big),
        F.when(lat_hi < 90, F.radians(lat_hi - lat) * EARTH_RADIUS_MILES).otherwise(big),
    )
    # Crossing a longitude edge while inside the latitude band.
    band_lo = F.greatest(lat_lo, F.lit(-90.0))
    band_hi = F.least(lat_hi, F.lit(90.0))
    cos_band = F.least(F.cos(F.radians(band_lo)), F.cos(F.radians(band_hi)))
    dlon = F.least(lon - lon_lo, lon_hi - lon)
    spans_globe = (lon_hi - lon_lo) >= 360
    arc = F.sqrt(F.greatest(F.cos(F.radians(lat)) * cos_band, F.lit(0.0))) * F.sin(
        F.radians(F.least(dlon, F.lit(180.0))) / 2
    )
    to_lon_edge = F.when(spans_globe, big).otherwise(
        2 * EARTH_RADIUS_MILES * F.asin(F.least(arc, F.lit(1.0)))
    )
    return F.least(to_lat_edge, to_lon_edge)


# Grid cell sizes in degrees, finest first.  Each divides 360 evenly, so
# longitude cells wrap cleanly at the antimeridian, and the last one's 3 x 3
# block spans the globe.
GRID_LEVELS = (0.5, 1.5, 4.5, 15.0, 45.0, 120.0)


def _check_levels(levels: tuple[float, ...]) -> None:
    for size in levels:
        turns = 360 / size
        if abs(turns - round(turns)) > 1e-9:
            raise ValueError(f"grid cell size {size} does not divide 360 degrees")
    if levels[-1] * 3 < 360:
        raise ValueError("the coarsest grid level must have a block spanning the globe")


def nearest_facility(zip_geo: DataFrame, facilities: DataFrame,
                     levels: tuple[float, ...] = GRID_LEVELS) -> DataFrame:
    """(zip_code, facility_id, distance_miles) of the closest facility to each ZIP.

    ZIPs need both coordinates and facilities need both coordinates; equal
    distances go to the smallest facility id.  Repeated facility rows do not
    change the result.
    """
    spark = zip_geo.sparkSession
    shared_work_root(spark)
    # Facilities at the same point tie on every distance, so only the
    # smallest id of each point can win.
    sites = (
        facilities.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(F.col("latitude").alias("f_lat"), F.col("longitude").alias("f_lon"))
        .agg(F.min("facility_id").alias("facility_id"))
    )
    pending = zip_geo.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "zip_code", F.col("latitude").alias("z_lat"), F.col("longitude").alias("z_lon")
    )
    settled: list[DataFrame] = []
    _check_levels(levels)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    for depth, size in enumerate(levels):
        last = depth == len(levels) - 1
        cells = sites.select(
            "facility_id", "f_lat", "f_lon",
            _cell(F.col("f_lat"), size).alias("ci"), _cell(F.col("f_lon"), size).alias("cj"),
        )
        # Longitude cells wrap around the antimeridian.
        wrap = int(round(360 / size))
        probes = (
            pending.select("zip_code", "z_lat", "z_lon", F.explode(offsets).alias("_di"))
            .select("*", F.explode(offsets).alias("_dj"))
            .select(
                "zip_code", "z_lat", "z_lon",
                (_cell(F.col("z_lat"), size) + F.col("_di")).alias("ci"),
                (F.pmod(_cell(F.col("z_lon"), size) + F.col("_dj") + F.lit(wrap // 2), F.lit(wrap))
                 - F.lit(wrap // 2)).alias("cj"),
            )
        )
        cells = cells.select(
            "facility_id", "f_lat", "f_lon", "ci",
            (F.pmod(F.col("cj") + F.lit(wrap // 2), F.lit(wrap)) - F.lit(wrap // 2)).alias("cj"),
        )
        found = (
            probes.join(cells, ["ci", "cj"])
            .select("zip_code", F.struct(
                haversine_miles(F.col("z_lat"), F.col("z_lon"), F.col("f_lat"), F.col("f_lon"))
                .alias("distance_miles"),
                F.col("facility_id"),
            ).alias("c"))
            .groupBy("zip_code")
            .agg(F.min("c").alias("best"))
        )
        judged = pending.join(found, "zip_code", "left").select(
            "zip_code", "z_lat", "z_lon", "best",
            (F.col("best").isNotNull()
             & (F.col("best.distance_miles") <= _outside_bound(F.col("z_lat"), F.col("z_lon"), size))
             ).alias("sure"),
        )
        if not last:
            judged = judged.checkpoint()
        done = judged.filter(F.col("sure") | F.lit(last)).filter(F.col("best").isNotNull())
        settled.append(done.select(
            "zip_code", F.col("best.facility_id").alias("facility_id"),
            F.col("best.distance_miles").alias("distance_miles"),
        ))
        if last:
            break
        pending = judged.filter(~F.col("sure")).select("zip_code", "z_lat", "z_lon")
        if pending.isEmpty():
            break
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def pairs_within(a: DataFrame, b: DataFrame, miles: float) -> DataFrame:
    """Every row of ``a`` with every row of ``b`` at most ``miles`` away, as the structs ``a`` and ``b``.

    Both tables have ``latitude`` and ``longitude``; rows without them are left
    out.  The globe is cut into bands of latitude as high as the radius, and each
    band into cells at least as wide.  A row of ``a`` looks into the cells that
    its circle can touch, so distant rows never meet.
    """
    radius = miles / EARTH_RADIUS_MILES
    height = math.degrees(radius)
    known = "latitude IS NOT NULL AND longitude IS NOT NULL"

    def reach(latitude: Column) -> Column:
        """Degrees of longitude that a circle around this latitude can span to either side."""
        share = F.lit(math.sin(radius)) / F.cos(F.radians(latitude))
        return F.when((F.abs(latitude) + height < 90) & (share < 1), F.degrees(F.asin(share))).otherwise(180.0)

    def cells(band: Column) -> Column:
        """How many cells a band has: its end nearer to a pole sets their width."""
        end = F.greatest(F.abs(band * height), F.abs((band + 1) * height))
        return F.greatest(F.lit(1), F.floor(360 / reach(F.least(end, F.lit(90.0))))).cast("long")

    def cell(longitude: Column, count: Column) -> Column:
        return F.floor((longitude + 180) / 360 * count)

    band = F.floor(F.col("latitude") / height)
    left = a.where(known).select(F.struct("*").alias("a"), "latitude", "longitude", F.explode(
        F.sequence(band - 1, band + 1)).alias("band")).withColumn("n", cells(F.col("band")))
    side = reach(F.col("latitude")) + 1e-9
    touched = F.sequence(cell(F.col("longitude") - side, F.col("n")), cell(F.col("longitude") + side, F.col("n")))
    left = left.select("a", "band", F.explode(F.array_distinct(
        F.transform(touched, lambda c: F.pmod(c, F.col("n"))))).alias("cell"))
    right = b.where(known).select(F.struct("*").alias("b"), band.alias("band"), "longitude").select(
        "b", "band", F.pmod(cell(F.col("longitude"), cells(F.col("band"))), cells(F.col("band"))).alias("cell"))
    return left.join(right, ["band", "cell"]).select("a", "b").where(haversine_miles(
        F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")) <= miles)
