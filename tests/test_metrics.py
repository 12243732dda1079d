"""Measures without a fixed output, checked against brute-force pandas versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from caregap import jobs
from caregap.plans import metrics
from caregap.sources.feeds import Feeds
from caregap.plans import layers
from sample_tables import data_root


def _pdf(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()])


def _context(spark, folder):
    feeds = Feeds.from_folder(spark, os.path.join(data_root(), folder))
    return feeds, layers.stage_all(feeds, "2025-01-01")


def test_spending_forecast_is_a_least_squares_line(spark):
    feeds, staged = _context(spark, "sf0.01")
    got = _pdf(metrics.spending_forecast(staged.spending))
    spend = _pdf(staged.spending)
    yearly = (spend.dropna(subset=["expenditure_amount"])
              .groupby(["state", "fiscal_year"])["expenditure_amount"].sum().reset_index())
    for state, g in yearly.groupby("state"):
        rows = got[got.state == state].sort_values("fiscal_year")
        last = g.fiscal_year.max()
        assert list(rows.fiscal_year) == [last + 1, last + 2, last + 3]
        if len(g) > 1:
            slope, intercept = np.polyfit(g.fiscal_year.astype(float), g.expenditure_amount, 1)
            want = intercept + slope * rows.fiscal_year.astype(float)
            assert np.allclose(rows.forecast_spending, want, rtol=1e-6, atol=1e-3)


def test_approximate_providers_within_tolerance(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    got = _pdf(jobs.approx_providers_by_state_job(spark, data_dir))
    util = _pdf(jobs.stage_utilization_job(spark, data_dir).select("state", "npi"))
    exact = util.groupby("state", dropna=False)["npi"].nunique()
    lines = util.groupby("state", dropna=False).size()
    for _, r in got.iterrows():
        n = exact[r.state]
        assert r.lines == lines[r.state]
        if n < 100:
            assert abs(r.approx_providers - n) <= 5
        else:
            assert abs(r.approx_providers - n) <= round(0.05 * n)


def test_county_profile_against_pandas(spark):
    feeds, staged = _context(spark, "odd")
    prof = _pdf(metrics.county_profile(staged.population, staged.facilities, staged.utilization,
                                       staged.ruca, staged.spending, feeds.zip_geo))
    geo = _pdf(feeds.zip_geo)[["zip_code", "county_fips"]]
    util = _pdf(staged.utilization).merge(geo, on="zip_code")
    util["cost"] = util.service_count * util.allowed_amount
    per = util.groupby("county_fips").agg(providers=("npi", "nunique"), spend=("cost", "sum"))
    pop = _pdf(staged.population)
    assert len(prof) == len(pop)
    prof = prof.drop_duplicates("county_fips").set_index("county_fips")
    for fips, r in per.iterrows():
        if fips in prof.index:
            assert prof.loc[fips, "providers"] == r.providers
            assert abs(prof.loc[fips, "medicare_spending"] - r.spend) < 1e-6 * max(1.0, r.spend)
    ruca = _pdf(staged.ruca).merge(geo, on="zip_code")
    rank = {"Rural": 0, "Small Town": 1, "Micropolitan": 2, "Metropolitan": 3, "Unknown": 4}
    for fips, g in ruca.groupby("county_fips"):
        counts = g.classification.value_counts()
        top = counts.max()
        want = min((c for c in counts.index if counts[c] == top), key=lambda c: rank[c])
        if fips in prof.index:
            assert prof.loc[fips, "dominant_class"] == want
    by_class = _pdf(metrics.spending_by_rurality(metrics.county_profile(
        staged.population, staged.facilities, staged.utilization, staged.ruca, staged.spending,
        feeds.zip_geo)))
    assert by_class.counties.sum() == len(pop)


def test_counties_of_one_name_keep_their_own_spending(spark):
    population = spark.createDataFrame(
        [("01001", "Aland", "Lake County"), ("01003", "Aland", "lake"), ("01005", "Aland", "Hill County")],
        "county_fips string, state_name string, county_name string")
    spending = spark.createDataFrame(
        [("Aland", "Lake County", "01001", 10.0), ("Aland", "Lake", "01003", 5.0), ("Aland", "Hill", None, 3.0),
         ("Aland", "Lake County", None, 100.0), ("Aland", "Hill County", "01005", None)],
        "state string, county_name string, county_fips string, expenditure_amount double")
    got = {r["county_fips"]: r["va_spending"] for r in metrics.spending_by_county(spending, population).collect()}
    # A record that could be of either Lake County counts for neither.
    assert got == {"01001": 10.0, "01003": 5.0, "01005": 3.0, None: 100.0}


def test_profile_never_exceeds_the_spending_feed(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    profile = jobs.county_profile_job(spark, data_dir).agg({"va_spending": "sum"}).first()[0]
    feed = spark.read.parquet(f"{data_dir}/county_spending_coded.parquet")
    assert 0.98 * feed.agg({"expenditure_amount": "sum"}).first()[0] < profile <= (
        feed.agg({"expenditure_amount": "sum"}).first()[0] + 1)
