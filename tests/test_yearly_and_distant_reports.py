"""Restatements, yearly changes and distant ZIPs on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

from caregap.plans import access, metrics

LINES = ("npi string, hcpcs_code string, year int, state string, zip_code string, service_count int, "
         "beneficiary_count int, submitted_charge double, allowed_amount double, landed_at timestamp")


def _line(npi, code, year, services, allowed, landed, patients=11):
    return npi, code, year, "AA", None, services, patients, 9.0, allowed, dt.datetime(landed, 5, 1)


def test_restatements_against_first_deliveries(spark):
    lines = spark.createDataFrame([
        _line("1", "A", 2019, 10, 2.0, 2020), _line("1", "A", 2019, 14, 2.5, 2024),  # revised later
        _line("1", "B", 2019, 5, 1.0, 2020), _line("1", "B", 2019, 5, 1.0, 2020),    # loaded twice
        _line("2", "A", 2020, 7, 3.0, 2021)], LINES)
    rows = sorted(tuple(r) for r in metrics.restatement_impact(lines).collect())
    assert rows == [(2019, 4, 2, 1, 15, 19, 4, 25.0, 40.0, 15.0), (2020, 1, 1, 0, 7, 7, 0, 21.0, 21.0, 0.0)]


def test_changes_only_between_successive_years(spark):
    lines = spark.createDataFrame([
        _line("1", "A", 2019, 10, 1.0, 2020), _line("1", "B", 2019, 5, 1.0, 2020, None),
        _line("1", "A", 2020, 8, 1.0, 2021, 20), _line("1", "A", 2022, 9, 1.0, 2023)], LINES)
    rows = sorted(tuple(r) for r in metrics.provider_year_changes(lines).collect())
    assert rows == [("1", 2019, 2, 15, 11, None, None), ("1", 2020, 1, 8, 20, -7, 9), ("1", 2022, 1, 9, 11, None, None)]


def test_only_zips_beyond_the_limit_are_far(spark):
    mart = spark.createDataFrame(
        [(z, "AA", "Rural", 1.0 * i, i, 10 * i, "High Priority") for i, z in enumerate(["1", "2", "3", "3", "4", None])],
        "zip_code string, state string, classification string, ruca_primary double, medicare_provider_count long, "
        "beneficiary_count long, priority_tier string")
    nearest = spark.createDataFrame([("1", "F", 50.0), ("2", "F", 50.04), ("3", "G", 120.26)],
                                    "zip_code string, facility_id string, distance_miles double")
    rows = [(r["zip_code"], r["medicare_provider_count"], r["nearest_facility_id"], r["distance_miles"])
            for r in access.far_from_care_zips(mart, nearest).collect()]
    assert sorted(rows[:2]) == [("3", 2, "G", 120.3), ("3", 3, "G", 120.3)] and rows[2:] == [("2", 1, "F", 50.0)]
