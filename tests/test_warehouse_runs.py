"""Repeated runs into one warehouse, quarantined lines and landed files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caregap import jobs
from caregap.config import new_run_folder
from caregap.operators.dedup import latest_lines, merge_new_deliveries
from caregap.operators.quality import split_lines
from caregap.operators.staging import stage_utilization
from caregap.sources.feeds import Feeds, LandedFeeds, MissingFeedError


def test_only_new_deliveries_are_merged(spark, sf0001):
    lines = Feeds.from_folder(spark, sf0001).provider_lines
    staged = stage_utilization(lines, keep=("landed_at", "source_file"))
    late = F.col("source_file") == "util_2020_restated.csv"
    warehouse = new_run_folder(spark, "warehouse").removeprefix("file:")
    merge_new_deliveries(spark, warehouse, staged.filter(~late))
    table = f"{warehouse}/staging/current_utilization_lines"

    def files():
        return {year: sorted(os.listdir(f"{table}/{year}")) for year in os.listdir(table) if "=" in year}

    before = files()
    merged = merge_new_deliveries(spark, warehouse, staged)
    after = files()
    assert {year for year in after if after[year] != before.get(year)} == {"year=2020"}
    assert sorted(merged.collect(), key=str) == sorted(latest_lines(staged).collect(), key=str)
    # Nothing new: nothing is rewritten.
    merge_new_deliveries(spark, warehouse, staged)
    assert files() == after


def test_a_file_name_that_lands_again(spark):
    def lines(*rows):
        return spark.createDataFrame(
            [(npi, "H1", 2020, "AA", "00001", "P", count, 11, 1.0, 1.0, dt.datetime(2021, 5, day), "util_2020.csv")
             for npi, count, day in rows],
            "npi string, hcpcs_code string, year int, state string, zip_code string, provider_name string, "
            "service_count int, beneficiary_count int, submitted_charge double, allowed_amount double, "
            "landed_at timestamp, source_file string")

    # Two instants under one name, then other lines of an instant merged before.
    deliveries = [lines(("1", 5, 1), ("2", 5, 1)), lines(("1", 7, 2)), lines(("3", 5, 1), ("4", 5, 1))]
    warehouse = new_run_folder(spark, "warehouse")
    for delivery in deliveries:
        merged = merge_new_deliveries(spark, warehouse, delivery)
    whole = deliveries[0].union(deliveries[1]).union(deliveries[2])
    assert sorted(merged.collect()) == sorted(latest_lines(whole).collect())
    assert sorted(merge_new_deliveries(spark, warehouse, whole).collect()) == sorted(latest_lines(whole).collect())


def test_sql_over_layers_without_optional_feeds(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="caregap-feeds-")
    for feed in ("facility_features", "ruca_zips", "county_population", "state_dim", "zip_geo"):
        os.symlink(f"{sf0001}/{feed}.parquet", f"{folder}/{feed}.parquet")
    rows = jobs.sql_over_layers_job(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/state_dim.parquet").count()
    assert all(r["delivered_lines"] == r["providers"] == r["va_spending"] == 0 for r in rows)
    assert sum(r["facilities"] for r in rows) > 0


def test_refresh_twice_replaces_tables(spark, sf0001):
    warehouse = new_run_folder(spark, "warehouse")
    first = sorted(jobs.refresh_layers_job(spark, sf0001, warehouse).collect())
    assert sorted(jobs.refresh_layers_job(spark, sf0001, warehouse).collect()) == first


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_splits_the_feed(spark, sf0001, folder):
    data_dir = os.path.join(os.path.dirname(sf0001), folder)
    f = Feeds.from_folder(spark, data_dir)
    judged = split_lines(f.provider_lines, f.zip_geo, f.state_dim).cache()
    assert Counter(judged.drop("reasons").collect()) == Counter(f.provider_lines.collect())
    found = {r["reason"]: r["count"] for r in
             judged.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect()}
    report = jobs.quality_report_job(spark, data_dir).filter("table_name = 'provider_lines'").collect()
    assert found == {r["rule"]: r["violations"] for r in report if r["violations"]}
    accepted = judged.filter("size(reasons) = 0").drop("reasons")
    assert split_lines(accepted, f.zip_geo, f.state_dim).filter("size(reasons) > 0").isEmpty()


def test_quality_report_scans_lines_once(spark, sf0001):
    plan = jobs.quality_report_job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [Rndrng_NPI") == 1


def test_landed_text_arrives_unchanged(spark, sf0001):
    feeds = Feeds.from_folder(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="caregap-landed-")
    path = os.path.join(folder, "spending.csv")
    # Made-up rows: a line break and spaces within quotes, a leading #, null beside empty text.
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write('county,state,fiscal_year,expenditure_amount\n"Two\nLines"," Å ",2010,1.5\n#1,"",2011,\n,X,,2\n')
    landed = LandedFeeds(spark, {"county_spending": path}, feeds.state_dim, feeds.zip_geo)
    got = {tuple(r)[:4] for r in landed.county_spending.collect()}
    assert got == {(" Å ", "Two\nLines", 1.5, 2010), ("", "#1", None, 2011), ("X", None, 2.0, None)}
    assert landed.provider_lines.isEmpty()
    with pytest.raises(MissingFeedError, match="ruca_zips"):
        landed.table("ruca_zips")

    with open(path, "a", encoding="utf-8") as out:
        out.write("Y,Z,none,3\n")
    with pytest.raises(Exception, match="fiscal_year.*none.*spending.csv"):
        LandedFeeds(spark, {"county_spending": path}, feeds.state_dim, feeds.zip_geo).county_spending.collect()


def test_charge_index_of_hand_made_lines(spark):
    from caregap.plans.metrics import provider_charge_index

    lines = spark.createDataFrame(
        [("a", "P", 2020, 10, 30.0), ("b", "P", 2020, 30, 10.0), ("b", "Q", 2020, 1, 7.0), ("c", "R", 2020, 0, 5.0)],
        "npi string, hcpcs_code string, year int, service_count int, submitted_charge double")
    got = {r["npi"]: tuple(r)[1:] for r in provider_charge_index(lines).collect()}
    # The usual charge of P is (10 * 30 + 30 * 10) / 40 = 15.
    assert got == {"a": (10, 1, 300.0, 150.0, 2.0), "b": (31, 2, 307.0, 457.0, 307 / 457), "c": (0, 1, 0.0, 0.0, None)}
