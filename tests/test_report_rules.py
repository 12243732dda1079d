"""Report thresholds, ranks and windows on hand-made mart rows."""

from __future__ import annotations

from decimal import Decimal

from caregap.plans import access, network, spending

ZIP_MART = ("zip_code string, state string, classification string, ruca_primary double, "
            "medicare_provider_count bigint, beneficiary_count bigint, "
            "avg_charge_per_service double, priority_tier string")
PROVIDER_MART = ("npi string, provider_name string, state string, zip_code string, "
                 "ruca_classification string, total_services bigint, unique_beneficiaries bigint, "
                 "unique_procedures bigint, avg_charge_per_service decimal(10,2)")
STATE_MART = ("state_name string, state_fips string, total_population bigint, "
              "elderly_population bigint, va_spending double, counties_with_spending bigint, "
              "va_spending_per_elderly decimal(10,2)")
COUNTY_MART = ("state_fips string, county_fips string, county_name string, state_name string, "
               "population_total int, population_65plus int, va_facilities_count bigint, "
               "pct_elderly decimal(5,2)")


def test_export_divisor_guard(spark):
    mart = spark.createDataFrame([
        ("00001", "AA", "Rural", 10.0, 1, 40, 1.0, "High Priority"),
        ("00002", "AA", "Rural", 10.0, 0, 0, 0.0, "High Priority"),
        ("00003", "AA", "Rural", 10.0, 4, 10, 1.0, "High Priority"),
    ], ZIP_MART)
    conformed = {r["zip_code"]: r["patients_per_provider"]
                 for r in access.underserved_zips(mart).collect()}
    literal = {r["zip_code"]: r["patients_per_provider"]
               for r in access.underserved_zips(mart, min_providers_for_ratio=2).collect()}
    assert conformed == {"00001": 40.0, "00002": None, "00003": 2.5}
    assert literal == {"00001": None, "00002": None, "00003": 2.5}


def test_underserved_zip_order(spark):
    mart = spark.createDataFrame([
        ("00001", "AA", "Micropolitan", 5.0, 12, 900, 1.0, "Medium Priority"),
        ("00002", "AA", "Rural", 10.0, 1, 10, 1.0, "High Priority"),
        ("00003", "AA", "Rural", 10.0, 2, 50, 1.0, "High Priority"),
        ("00004", "AA", "Rural", 10.0, 20, 5000, 1.0, "Low Priority"),
    ], ZIP_MART)
    assert [r["zip_code"] for r in access.underserved_zips(mart).collect()] == [
        "00003", "00002", "00001"]


def test_concentration_single_zip_has_no_deviation(spark):
    mart = spark.createDataFrame([
        ("1", "A", "AA", "00001", "Rural", 1, 1, 1, Decimal("1.00")),
        ("2", "B", "AA", "00001", "Rural", 1, 1, 1, Decimal("1.00")),
        ("3", "C", "BB", "00002", "Rural", 1, 1, 1, Decimal("1.00")),
        ("4", "D", "BB", "00003", "Rural", 1, 1, 1, Decimal("1.00")),
        ("5", "E", "BB", None, "Unknown", 1, 1, 1, Decimal("1.00")),
    ], PROVIDER_MART)
    rows = {r["state"]: r for r in network.provider_concentration(mart).collect()}
    assert rows["AA"]["stddev_providers"] is None and rows["AA"]["total_providers"] == 2
    assert rows["BB"]["zip_codes_with_providers"] == 2 and rows["BB"]["total_providers"] == 3


def test_gap_bands(spark):
    # Elderly 100,000: 499 providers is a rate of 4.99, 500 is 5, 1000 is 10.
    county = spark.createDataFrame([
        ("01", "01001", "A", "S", 500000, 100000, 0, Decimal("17.00")),
        ("01", "01002", "B", "S", 500000, 100000, 0, Decimal("17.00")),
        ("01", "01003", "C", "S", 500000, 100000, 0, Decimal("17.00")),
    ], COUNTY_MART)
    geo = spark.createDataFrame([("00001", "01001", 1.0, 1.0), ("00002", "01002", 1.0, 1.0),
                                 ("00003", "01003", 1.0, 1.0)],
                                "zip_code string, county_fips string, latitude double, longitude double")
    util_rows = ([(f"a{i}", "00001") for i in range(499)] + [(f"b{i}", "00002") for i in range(500)]
                 + [(f"c{i}", "00003") for i in range(1000)])
    util = spark.createDataFrame(util_rows, "npi string, zip_code string")
    rows = {r["county_name"]: r for r in network.county_provider_gaps(county, util, geo).collect()}
    assert rows["A"]["coverage_status"] == "Critical Gap" and rows["A"]["providers_per_1000_elderly"] == 4.99
    assert rows["B"]["coverage_status"] == "Moderate Gap"
    assert "C" not in rows


def test_market_status_bands(spark):
    rows = []
    for cls, ben in [("A", 50), ("B", 100), ("C", 10001)]:
        n = 100 if cls == "C" else 1
        rows += [(f"{cls}{i}", "x", "AA", "00001", cls, 1, ben if i == 0 else 0, 1, Decimal("1.00"))
                 for i in range(n)]
    status = {r["ruca_classification"]: r["market_status"]
              for r in network.market_saturation(spark.createDataFrame(rows, PROVIDER_MART)).collect()}
    assert status == {"A": "Well-supplied", "B": "Moderate", "C": "Undersupplied"}


def _states(spark, rows):
    return spark.createDataFrame([
        (name, "01", 1000, elderly, va, 1, None if per is None else Decimal(str(per)))
        for name, elderly, va, per in rows
    ], STATE_MART)


def test_competition_rank(spark):
    mart = _states(spark, [("A", 10, 9.0, 1), ("B", 10, 9.0, 1), ("C", 10, 5.0, 1), ("D", 10, 0.0, 0)])
    ranks = {r["state_name"]: r["spending_rank"] for r in spending.top_spending_states(mart).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3}


def test_spending_categories_and_national_mean(spark):
    mart = _states(spark, [("A", 10, 1.0, 1000), ("B", 10, 1.0, 500), ("C", 10, 1.0, None),
                           ("D", 10, 0.0, 0), ("E", 10, 0.0, 0)])
    dim = spark.createDataFrame([(n, n, n) for n in "ABCDE"],
                                "state_fips string, state_abbr string, state_name string")
    util = spark.createDataFrame([("1", "A")], "npi string, state string")
    cats = {r["state_name"]: r["spending_category"]
            for r in spending.spending_efficiency(mart, util, dim).collect()}
    assert cats == {"A": "Moderate Spending", "B": "Low Spending", "C": "Low Spending"}
    national = _states(spark, [("A", 10, 0.0, 0), ("B", 10, 0.0, 0), ("C", 10, 1.0, 10),
                               ("D", 10, 1.0, 20)])
    standing = {r["state_name"]: r["vs_national_avg"]
               for r in spending.spending_vs_national(national).collect()}
    assert standing == {"C": "Above Average", "D": "Above Average"}


def test_rural_charge_premium_difference(spark):
    mart = spark.createDataFrame([
        ("1", "A", "AA", "00001", "Rural", 1, 1, 1, Decimal("120.00")),
        ("2", "B", "AA", "00002", "Metropolitan", 1, 1, 1, Decimal("100.00")),
        ("3", "C", "AA", "00003", "Unknown", 1, 1, 1, Decimal("100.00")),
    ], PROVIDER_MART)
    rows = spending.rural_charge_premium(mart).collect()
    assert [(r["area_type"], r["charge_difference"]) for r in rows] == [
        ("Rural/Small Town", None), ("Urban/Metro", -20.0)]


def test_literal_zip_to_county_join(spark):
    mart = spark.createDataFrame([
        ("610", "AA", "Rural", 10.0, 1, 5, 1.0, "High Priority"),
        ("00610", "AA", "Rural", 10.0, 1, 5, 1.0, "High Priority"),
    ], ZIP_MART)
    counties = spark.createDataFrame([("01", "610", "S", "C", 1000, 170)],
                                     "state_fips string, county_fips string, state_name string, "
                                     "county_name string, population_total int, population_65plus int")
    rows = access.underserved_counties_literal(mart, counties).collect()
    assert [(r["rural_zip_codes"], r["total_providers"]) for r in rows] == [(1, 1)]
