"""Staging and mart rules on small hand-made rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caregap.operators import marts as M
from caregap.operators import staging as S
from caregap.sources import schemas

AS_OF = dt.date(2025, 1, 1)


def _lines(spark, rows):
    """Utilization lines; each row gives (npi, first, last, state, zip, hcpcs, services,
    beneficiaries, charge).  Names and ids are made up for the test."""
    full = []
    for npi, first, last, state, zip_code, hcpcs, svc, ben, charge in rows:
        full.append((npi, last, first, None, "MD", "F", "I", "1 Main St", "Town", state, zip_code,
                     hcpcs, "desc", svc, ben, charge, charge / 2, charge / 3, "util_2021.csv",
                     dt.datetime(2022, 5, 20)))
    return spark.createDataFrame(full, schemas.PROVIDER_LINES)


def test_stage_utilization_rounding_names_and_drops(spark):
    lines = _lines(spark, [
        ("1000000001", "Ann", "Lee", " ca ", "501", "H1", 2.5, 11, 10.0),
        ("1000000002", None, "Clinic", "CA", "02134-1111", "H1", 3.5, 12, 10.0),
        ("1000000003", "Bo", "Ray", "CA", None, "H2", 2.7, None, 10.0),
        (None, "X", "Y", "CA", "02134", "H1", 1.0, 11, 10.0),
        ("n/a", "X", "Y", "CA", "02134", "H1", 1.0, 11, 10.0),
    ])
    rows = S.stage_utilization(lines, AS_OF).orderBy("npi").collect()
    assert [r["npi"] for r in rows] == ["1000000001", "1000000002", "1000000003"]
    assert [r["service_count"] for r in rows] == [2, 4, 3]
    assert [r["provider_name"] for r in rows] == ["Ann Lee", "Clinic", "Bo Ray"]
    assert [r["state"] for r in rows] == ["CA", "CA", "CA"]
    assert [r["zip_code"] for r in rows] == ["00501", "02134", None]
    assert {r["year"] for r in rows} == {2021}
    literal = S.stage_utilization_literal(lines, AS_OF).orderBy("npi").collect()
    assert len(literal) == 4
    assert literal[1]["provider_name"] == " Clinic"
    assert literal[0]["state"] == " ca " and {r["year"] for r in literal} == {2022}


def test_stage_population_elderly_and_totals(spark):
    pop = spark.createDataFrame([
        ("050", "6", "37", "Cal", "A County", 50),
        ("050", "06", "038", "Cal", "B County", 100),
        ("050", "06", "039", "Cal", "C County", 0),
        ("050", "06", "040", "Cal", "D County", None),
        ("040", "06", "000", "Cal", "Cal", 150),
        ("040", "06", "0", "Cal", "Cal", 150),
        ("050", "06", None, "Cal", "E County", 5),
    ], schemas.COUNTY_POPULATION)
    rows = {r["county_fips"]: r for r in S.stage_population(pop, AS_OF).collect()}
    assert set(rows) == {"06037", "06038", "06039", "06040"}
    assert [rows[k]["population_65plus"] for k in sorted(rows)] == [9, 17, 0, None]
    literal = S.stage_population_literal(pop, AS_OF).collect()
    assert sorted(r["county_fips"] for r in literal) == ["0", "038", "039", "040", "37"]
    county = M.provider_network_summary(
        S.stage_population(pop, AS_OF), spark.createDataFrame([], schemas.STAGE_FACILITIES),
        spark.createDataFrame([], schemas.ZIP_GEO), AS_OF,
    ).filter(F.col("county_fips") == "06039").first()
    assert county["pct_elderly"] is None and county["va_facilities_count"] == 0


def _ruca(spark, rows):
    return spark.createDataFrame(
        [(z, s, c, c) for z, s, c in rows], schemas.RUCA_ZIPS
    ).transform(lambda df: S.stage_ruca(df, AS_OF))


def test_zip_mart_tiers_and_two_states(spark):
    zips = [("00001", "AA", 10.0), ("00002", "AA", 10.0), ("00003", "AA", 10.0),
            ("00004", "AA", 10.0), ("00005", "AA", 10.0), ("00006", "AA", 7.0),
            ("00007", "AA", 5.0), ("00008", "AA", 10.0), ("00009", "AA", 2.0)]
    providers = {"00001": 0, "00002": 4, "00003": 5, "00004": 9, "00005": 10, "00006": 19,
                 "00007": 20}
    lines = []
    for z, n in providers.items():
        lines += [(f"{1000000000 + i}", "A", "B", "AA", z, "H1", 1.0, 11, 10.0) for i in range(n)]
    lines += [("2000000000", "A", "B", "BB", "00008", "H1", 1.0, 11, 10.0),
              ("2000000001", "A", "B", "AA", "00008", "H1", 1.0, 11, 10.0)]
    util = S.stage_utilization(_lines(spark, lines), AS_OF)
    mart = M.rural_access_gaps(_ruca(spark, zips), util, AS_OF)
    tiers = {}
    for r in mart.collect():
        tiers.setdefault(r["zip_code"], []).append(r["priority_tier"])
    assert tiers["00001"] == ["High Priority"] and tiers["00002"] == ["High Priority"]
    assert tiers["00003"] == ["Medium Priority"] and tiers["00004"] == ["Medium Priority"]
    assert tiers["00005"] == ["Low Priority"]
    assert tiers["00006"] == ["Medium Priority"] and tiers["00007"] == ["Low Priority"]
    assert len(tiers["00008"]) == 2
    assert "00009" not in tiers


def test_provider_mart_mean_and_unknown_class(spark):
    util = S.stage_utilization(_lines(spark, [
        ("1000000001", "A", "B", "AA", "00001", "H1", 1.0, 11, 10.0),
        ("1000000001", "A", "B", "AA", "00001", "H2", 99.0, 11, 30.0),
        ("1000000002", "C", "D", "AA", "77777", "H1", 5.0, 11, 12.345),
        ("1000000003", "C", "D", "AA", None, "H1", 5.0, 11, 12.0),
    ]), AS_OF)
    mart = M.provider_service_patterns(util, _ruca(spark, [("00001", "AA", 10.0)]), AS_OF)
    rows = {r["npi"]: r for r in mart.collect()}
    assert float(rows["1000000001"]["avg_charge_per_service"]) == 20.0
    assert rows["1000000001"]["total_services"] == 100
    assert rows["1000000001"]["unique_procedures"] == 2
    assert rows["1000000001"]["ruca_classification"] == "Rural"
    assert rows["1000000002"]["ruca_classification"] == "Unknown"
    assert rows["1000000003"]["ruca_classification"] == "Unknown"


def test_state_mart_counts_rows_and_unfunded_states(spark):
    pop = S.stage_population(spark.createDataFrame([
        ("050", "01", "001", "Alpha", "A County", 1000),
        ("050", "02", "001", "Beta", "B County", 2000),
    ], schemas.COUNTY_POPULATION), AS_OF)
    dim = spark.createDataFrame([("01", "AL", "Alpha"), ("02", "BE", "Beta")], schemas.STATE_DIM)
    spend = S.stage_spending(spark.createDataFrame([
        ("ALPHA ", "A County", 100.0, 2008), ("alpha", "A County", 70.0, 2009),
    ], schemas.COUNTY_SPENDING), dim, AS_OF)
    rows = {r["state_name"]: r for r in M.spending_by_region(pop, spend, AS_OF).collect()}
    assert rows["Alpha"]["counties_with_spending"] == 2 and rows["Alpha"]["va_spending"] == 170.0
    assert float(rows["Alpha"]["va_spending_per_elderly"]) == 1.0
    assert rows["Beta"]["va_spending"] == 0.0 and rows["Beta"]["counties_with_spending"] == 0
    assert float(rows["Beta"]["va_spending_per_elderly"]) == 0.0


def test_literal_county_mart_counts_whole_state(spark):
    pop = S.stage_population(spark.createDataFrame([
        ("050", "01", f"00{i}", "AL", f"C{i}", 1000) for i in range(1, 4)
    ], schemas.COUNTY_POPULATION), AS_OF)
    facilities = spark.createDataFrame([
        ("1", "F1", "T", "a", "c", "AL", "00001", 1.0, 1.0, "p", AS_OF),
        ("2", "F2", "T", "a", "c", "AL", "00002", 1.0, 1.0, "p", AS_OF),
    ], schemas.STAGE_FACILITIES)
    mart = M.provider_network_summary_literal(pop, facilities, AS_OF)
    assert [r["va_facilities_count"] for r in mart.collect()] == [2, 2, 2]
