"""Current-line selection properties and nearest facility against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile


from caregap.operators.dedup import OUTPUT_COLUMNS, latest_lines, merge_delivery
from caregap.operators.geo import EARTH_RADIUS_MILES, nearest_facility

LINE_SCHEMA = ("npi string, hcpcs_code string, year int, state string, zip_code string, "
               "provider_name string, service_count int, beneficiary_count int, "
               "submitted_charge double, allowed_amount double, landed_at timestamp")


def _line(npi, year, landed, svc, charge=10.0, zip_code="00001"):
    return (npi, "H1", year, "AA", zip_code, "P", svc, 11, charge, charge / 2,
            dt.datetime(landed, 5, 20))


def test_latest_line_wins_and_ties(spark):
    rows = [
        _line("1", 2019, 2020, 10), _line("1", 2019, 2024, 12),          # restated later
        _line("2", 2020, 2021, 5), _line("2", 2020, 2021, 7),            # same instant
        _line("3", 2021, 2022, 5, zip_code=None), _line("3", 2021, 2022, 5, zip_code=None),
    ]
    got = {r["npi"]: r["service_count"]
           for r in latest_lines(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert got == {"1": 12, "2": 7, "3": 5}


def _random_lines(seed, n=400):
    rnd = random.Random(seed)
    return [_line(str(rnd.randrange(40)), rnd.choice([2019, 2020, 2021]),
                  rnd.choice([2020, 2021, 2024]), rnd.randrange(1, 50), float(rnd.randrange(5, 9)))
            for _ in range(n)]


def test_latest_lines_properties(spark):
    rows = _random_lines(1)
    one = spark.createDataFrame(rows, LINE_SCHEMA)
    once = sorted(latest_lines(one).collect())
    assert sorted(latest_lines(spark.createDataFrame(rows[::-1], LINE_SCHEMA).repartition(7))
                  .collect()) == once
    assert sorted(latest_lines(latest_lines(one)).collect()) == once
    # Merging deliveries one at a time gives the same table as one pass.
    table = os.path.join(tempfile.mkdtemp(prefix="caregap-merge-"), "current")
    chunks = [rows[:150], rows[150:300], rows[300:]]
    for chunk in chunks:
        merged = merge_delivery(spark, table, spark.createDataFrame(chunk, LINE_SCHEMA))
    assert sorted(merged.select(*OUTPUT_COLUMNS).collect()) == once


def _brute(zips, sites):
    out = {}
    for z, zlat, zlon in zips:
        if zlat is None or zlon is None:
            continue
        best = None
        for f, flat, flon in sites:
            if flat is None or flon is None:
                continue
            p1, p2 = math.radians(zlat), math.radians(flat)
            a = (math.sin((p2 - p1) / 2) ** 2
                 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(flon) - math.radians(zlon)) / 2) ** 2)
            d = 2 * EARTH_RADIUS_MILES * math.asin(math.sqrt(a))
            if best is None or (d, f) < best:
                best = (d, f)
        if best is not None:
            out[z] = best
    return out


def test_nearest_facility_matches_brute_force(spark):
    rnd = random.Random(5)
    zips = [(f"{i:05d}", rnd.uniform(-89, 89), rnd.uniform(-180, 179.99)) for i in range(300)]
    zips += [("90001", 0.0, 179.95), ("90002", 89.9, 10.0), ("90003", None, 1.0),
             ("90004", 10.0, 10.0)]
    sites = [(f"F{i:03d}", rnd.uniform(-60, 60), rnd.uniform(-180, 179.99)) for i in range(40)]
    sites += [("G1", 0.0, -179.95), ("G2", 10.0, 10.5), ("G0", 10.0, 9.5), ("G3", None, 3.0)]
    sites += sites[:5]  # repeated rows change nothing
    zdf = spark.createDataFrame(zips, "zip_code string, latitude double, longitude double")
    fdf = spark.createDataFrame(sites, "facility_id string, latitude double, longitude double")
    got = {r["zip_code"]: (r["distance_miles"], r["facility_id"])
           for r in nearest_facility(zdf, fdf).collect()}
    want = _brute(zips, sites)
    assert set(got) == set(want)
    for z, (d, f) in want.items():
        assert abs(got[z][0] - d) < 1e-6 and got[z][1] == f, (z, got[z], (d, f))
    assert got["90001"][1] == "G1" and got["90004"][1] == "G0"


def test_nearest_facility_without_sites_is_empty(spark):
    zdf = spark.createDataFrame([("00001", 1.0, 1.0)], "zip_code string, latitude double, longitude double")
    fdf = spark.createDataFrame([], "facility_id string, latitude double, longitude double")
    assert nearest_facility(zdf, fdf).count() == 0


def test_deduplicate_keeps_greatest_preference(spark):
    from caregap.operators.dedup import deduplicate
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), (None, 2, "p"), (None, None, "q")],
        "k string, v int, w string",
    )
    got = {r["k"]: tuple(r) for r in deduplicate(df, ["k"], ["v"]).collect()}
    assert got == {"a": ("a", 3, "z"), None: (None, 2, "p")}


def test_nearest_facility_with_clustered_sites(spark):
    rnd = random.Random(9)
    # A third of the sites share one point; the smallest id there must win.
    sites = [(f"C{i:03d}", 40.0, -100.0) for i in range(200)]
    sites += [(f"S{i:03d}", rnd.uniform(25, 49), rnd.uniform(-125, -67)) for i in range(400)]
    zips = [(f"{i:05d}", rnd.uniform(24, 50), rnd.uniform(-126, -66)) for i in range(300)]
    zips.append(("99999", 40.0, -100.0001))
    zdf = spark.createDataFrame(zips, "zip_code string, latitude double, longitude double")
    fdf = spark.createDataFrame(sites, "facility_id string, latitude double, longitude double")
    got = {r["zip_code"]: (r["distance_miles"], r["facility_id"])
           for r in nearest_facility(zdf, fdf).collect()}
    want = _brute(zips, sites)
    for z, (d, f) in want.items():
        assert abs(got[z][0] - d) < 1e-6 and got[z][1] == f, (z, got[z], (d, f))
    assert got["99999"][1] == "C000"


def test_a_first_delivery_is_read_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = spark.createDataFrame([_line(str(i), 2020 + i % 2, 2024, 10) for i in range(20)], LINE_SCHEMA)
    assert merge_delivery(spark, f"{tmp_path}/lines", lines.mapInArrow(count, lines.schema)).count() == 20
    assert read.value == 20
