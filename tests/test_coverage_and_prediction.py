"""Radius joins, service areas, planned sites and predictions against plain versions."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from caregap import jobs
from caregap.operators.geo import EARTH_RADIUS_MILES, pairs_within
from caregap.plans import coverage, prediction
from sample_tables import data_root

POINT = "latitude double, longitude double"


def miles(a, b) -> float:
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(b[1]) - math.radians(a[1])) / 2) ** 2)
    return 2 * EARTH_RADIUS_MILES * math.asin(math.sqrt(h))


@pytest.mark.parametrize("radius", [50.0, 700.0, 9_000.0])
def test_pairs_within_a_radius(spark, radius):
    rnd = random.Random(7)
    points = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(150)]
    points += [(89.9, 0.0), (89.9, 180.0), (90.0, 5.0), (-90.0, 1.0), (0.0, 179.9), (0.0, -179.9), (0.0, 180.0)]
    points += [(lat + rnd.uniform(-1, 1) * 0.7, lon + rnd.uniform(-1, 1)) for lat, lon in points[:100] if abs(lat) < 89]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)] + [(-1, None, 1.0)], "i int, " + POINT)
    found = sorted(tuple(r) for r in pairs_within(table, table, radius).select("a.i", "b.i").collect())
    assert found == [(i, j) for i, a in enumerate(points) for j, b in enumerate(points) if miles(a, b) <= radius]


def _map(spark, seed: int):
    rnd = random.Random(seed)
    zips = [(f"{i:05d}", 40 + rnd.uniform(0, 5), -100 + rnd.uniform(0, 6), rnd.choice([0, 0, 11, 20, 500])) for i in range(120)]
    facilities = [(f"F{i % 4}", 40 + rnd.uniform(0, 5), -100 + rnd.uniform(0, 6)) for i in range(6)]
    facilities += [facilities[0], ("F9", None, None), ("F8", -40.0, 10.0)]
    return zips, facilities, (
        spark.createDataFrame(facilities, "facility_id string, " + POINT),
        spark.createDataFrame(zips, f"zip_code string, {POINT}, beneficiaries bigint"))


@pytest.mark.parametrize("seed, sites", [(1, 5), (2, 200)])
def test_sites_equal_a_plain_greedy_choice(spark, seed, sites):
    zips, facilities, tables = _map(spark, seed)
    unreached = [z for z in zips if not any(f[1] and miles(f[1:], z[1:3]) <= 50 for f in facilities)]
    expected = []
    while len(expected) < sites:
        def gain(site):
            return sum(z[3] for z in unreached if miles(site[1:3], z[1:3]) <= 50)
        best = min(zips, key=lambda s: (-gain(s), s[0]))
        if not gain(best):
            break
        gained = [z for z in unreached if miles(best[1:3], z[1:3]) <= 50]
        total = gain(best)
        unreached = [z for z in unreached if z not in gained]
        expected.append((len(expected) + 1, best[0], len(gained), total, sum(z[3] for z in unreached)))
    assert [tuple(r) for r in coverage.plan_new_facilities(*tables, sites=sites).orderBy("site_rank").collect()] == expected
    assert len(expected) > 4


def test_closing_a_facility_leaves_its_sole_beneficiaries(spark):
    zips, facilities, (places, table) = _map(spark, 3)
    areas = {r["facility_id"]: r for r in coverage.facility_service_areas(places, table).collect()}
    assert set(areas) == {"F0", "F1", "F2", "F3", "F8"}
    assert areas["F8"]["zip_codes"] == 0 and areas["F8"]["overlap_share"] is None

    def reached(without=None):
        return sum(z[3] for z in zips if any(
            f[0] != without and f[1] and miles(f[1:], z[1:3]) <= 50 for f in facilities))

    for facility, area in areas.items():
        assert reached() - reached(facility) == area["sole_beneficiaries"]


def test_predictions_beat_repeating_the_year_before(spark):
    rnd = random.Random(4)
    zips = [(f"{i:05d}", rnd.choice(["AA", "BB"]), rnd.uniform(0, 12)) for i in range(400)]
    rows = [(z, s, *(max(0, round(rnd.gauss(level, 2))) for _ in range(5))) for z, s, level in zips]
    years = [2019, 2020, 2021, 2022, 2023]
    counts = spark.createDataFrame(rows, "zip_code string, state string, " + ", ".join(f"`{y}` long" for y in years))
    predicted = prediction.predict_access_gaps(counts, years)
    errors = prediction.prediction_errors(predicted).first()
    assert errors["zip_codes"] == 400 and errors["predicted_error"] < 0.8 * errors["repeated_error"]
    # The test year itself teaches nothing.
    changed = prediction.predict_access_gaps(counts.withColumn("2023", F.lit(99)), years)

    def tests(df):
        return {r["zip_code"]: r["predicted_providers"] for r in df.where("year = 2023").collect()}

    assert tests(predicted) == tests(changed)
    assert predicted.where("year = 2024 AND actual_providers IS NULL").count() == 400
    for known in ([], [2019]):
        few = prediction.predict_access_gaps(counts, known).collect()
        assert len(few) == 800 * len(known) and all(r["predicted_providers"] >= 0 for r in few)


def test_prediction_job_on_sample_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    rows = jobs.predict_access_gaps_job(spark, data_dir).collect()
    rural = jobs.stage_ruca_job(spark, data_dir).where("classification = 'Rural'").select("zip_code").distinct().count()
    assert len(rows) == 2 * rural == 2 * len({r["zip_code"] for r in rows})
    assert all(r["predicted_providers"] >= 0 for r in rows)
