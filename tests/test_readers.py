"""Readers on small hand-made files: odd layouts, encodings and absent files.

Names, places and amounts in these files are made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caregap.sources import readers as R
from caregap.sources import schemas


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="caregap-read-")


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as out:
        out.write(text)
    return path


def test_csv_binds_each_file_by_its_own_header(spark, folder):
    _write(f"{folder}/a.csv", 'state,county,expenditure_amount,fiscal_year\n'
                              'Alpha,"Doe, County",10.25,2008\n'
                              ' Beta ,"Say ""Hi""",,2009\n')
    _write(f"{folder}/b.csv", 'fiscal_year,expenditure_amount,county,state\n'
                              '2010,-3.5,Gamma County,Gamma\n'
                              '2011,1,"",Delta\n')
    rows = sorted(tuple(r) for r in R.read_csv_feed(spark, f"{folder}/*.csv").collect())
    assert rows == sorted([
        ("Alpha", "Doe, County", 10.25, 2008), (" Beta ", 'Say "Hi"', None, 2009),
        ("Gamma", "Gamma County", -3.5, 2010), ("Delta", "", 1.0, 2011),
    ])


def test_latin1_census_keeps_codes_and_letters(spark, folder):
    _write(f"{folder}/census.csv",
           "SUMLEV,STATE,COUNTY,STNAME,CTYNAME,POPESTIMATE2023\n"
           "040,35,000,New Mexico,New Mexico,2100000\n"
           "050,35,013,New Mexico,Doña Ana County,220000\n"
           "050,01,005,Ålmé,Öster Ünd County,\n", encoding="iso-8859-1")
    rows = R.read_latin1_census(spark, f"{folder}/census.csv").collect()
    assert sorted(tuple(r) for r in rows) == [
        ("040", "35", "000", "New Mexico", "New Mexico", 2100000),
        ("050", "01", "005", "Ålmé", "Öster Ünd County", None),
        ("050", "35", "013", "New Mexico", "Doña Ana County", 220000),
    ]


def test_feature_pages_flatten_with_odd_geometry(spark, folder):
    page1 = {"features": [
        {"attributes": {"StationID": "402", "StationName": "One", "State": "ME", "Zip": "04330"},
         "geometry": {"x": -69.7, "y": 44.3}},
        {"attributes": {"StationID": "403", "StationName": "Two"}, "geometry": None},
        {"attributes": {"StationID": "404", "StationName": "Three"}},
        {"attributes": {"StationID": "405"}, "geometry": {"x": None, "y": 40.0}},
    ], "total_count": 4}
    page2 = {"features": [], "total_count": 0}
    _write(f"{folder}/p1.json", json.dumps(page1, indent=2))
    _write(f"{folder}/p2.json", json.dumps(page2, indent=2))
    rows = {r["StationID"]: r for r in R.read_facility_feature_pages(spark, f"{folder}/*.json").collect()}
    assert set(rows) == {"402", "403", "404", "405"}
    assert (rows["402"]["longitude"], rows["402"]["latitude"]) == (-69.7, 44.3)
    assert rows["403"]["longitude"] is None and rows["404"]["latitude"] is None
    assert rows["405"]["longitude"] is None and rows["405"]["latitude"] == 40.0


def test_read_or_empty_on_absent_and_comment_only(spark, folder):
    missing = R.read_or_empty(spark, f"{folder}/nothing.csv")
    assert missing.schema == schemas.UTILIZATION_CORE and missing.count() == 0
    _write(f"{folder}/comment.csv", "# download the file by hand from the publisher's site\n")
    comment = R.read_or_empty(spark, f"{folder}/comment.csv")
    assert comment.columns == schemas.UTILIZATION_CORE.names and comment.count() == 0


def test_first_available_fails_clearly(spark, folder):
    with pytest.raises(FileNotFoundError, match="rurality"):
        R.read_first_available(spark, [f"{folder}/a.csv", f"{folder}/b.xlsx"])


def test_first_available_skips_absent_and_reads_text(spark, folder):
    _write(f"{folder}/ruca.csv", "ZIP_CODE,STATE,RUCA1,RUCA2\n00501,NY,1.0,1.1\n 2134,ma,,\n")
    rows = R.read_first_available(spark, [f"{folder}/gone.csv", f"{folder}/ruca.csv"]).collect()
    assert sorted(tuple(r) for r in rows) == [(" 2134", "ma", None, None), ("00501", "NY", 1.0, 1.1)]


def test_header_validation_reports_missing_names(spark, folder):
    _write(f"{folder}/ruca/good.csv", "ZIP_CODE,STATE,RUCA1,RUCA2,EXTRA\n1,A,1,1,x\n")
    _write(f"{folder}/ruca/bad.csv", "zip_code,STATE,RUCA1\n1,A,1\n")
    _write(f"{folder}/ruca/broken.csv", 'ZIP_CODE,STATE,RUCA1,RUCA2\n1,"A,1,1\n')
    rows = {os.path.basename(r["file_path"]): r
            for r in R.validate_feed_headers(spark, {"ruca_zips": f"{folder}/ruca/*.csv"}).collect()}
    assert rows["good.csv"]["ok"] and rows["good.csv"]["missing"] == []
    assert not rows["bad.csv"]["ok"] and rows["bad.csv"]["missing"] == ["RUCA2", "ZIP_CODE"]
    assert not rows["broken.csv"]["ok"] and rows["broken.csv"]["missing"] == []
    assert {r["feed"] for r in rows.values()} == {"ruca_zips"}


def test_keep_columns_follows_the_list(spark):
    df = spark.createDataFrame([("1", "x", 2.0, "f")], "Tot_Srvcs string, Rndrng_NPI string, "
                                                       "Avg_Mdcr_Pymt_Amt double, source_file string")
    assert R.keep_utilization_columns(df).columns == ["Rndrng_NPI", "Tot_Srvcs", "Avg_Mdcr_Pymt_Amt"]


def test_missing_feeds(spark, folder):
    import shutil

    from caregap.plans import layers
    from caregap.sources.feeds import Feeds, MissingFeedError
    from sample_tables import data_root

    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    # Utilization and spending are left out of this landing folder.
    for name in ("facility_features", "ruca_zips", "county_population", "state_dim", "zip_geo"):
        shutil.copy(os.path.join(data_root(), "sf0.001", f"{name}.parquet"), landing)
    feeds = Feeds.from_folder(spark, landing)
    counts = {(r["layer"], r["table_name"]): r["row_count"]
              for r in layers.refresh_layers(spark, feeds, os.path.join(folder, "wh")).collect()}
    assert counts[("raw", "medicare_providers")] == 0
    assert counts[("staging", "medicare_utilization")] == 0
    assert counts[("analytics", "provider_service_patterns")] == 0
    assert counts[("staging", "va_spending")] == 0
    assert counts[("analytics", "spending_by_region")] > 0
    os.remove(os.path.join(landing, "zip_geo.parquet"))
    with pytest.raises(MissingFeedError, match="zip_geo"):
        Feeds.from_folder(spark, landing).zip_geo


def test_export_writes_one_ordered_file(spark, folder):
    import csv as _csv
    import glob

    from caregap.sources.writers import export_csv

    # Made-up rows, spread over several partitions before the sort.
    df = spark.createDataFrame([(f"s{i:03d}", float(i % 17), None if i % 5 else "")
                                for i in range(300)], "name string, amount double, note string")
    ordered = df.repartition(6).orderBy(df.amount.desc(), df.name)
    back = export_csv(ordered, f"{folder}/export")
    files = glob.glob(f"{folder}/export/*.csv")
    assert len(files) == 1
    with open(files[0], newline="") as handle:
        rows = list(_csv.reader(handle))
    assert rows[0] == ["name", "amount", "note"]
    expected = [(r["name"], r["amount"], r["note"]) for r in ordered.collect()]
    assert [r[0] for r in rows[1:]] == [e[0] for e in expected]
    assert [tuple(r) for r in back.collect()] == expected


def test_wide_files_and_reordered_headers(spark, tmp_path):
    wide = [f"extra{i}" for i in range(66)] + ["county", "state", "fiscal_year", "expenditure_amount"]
    (tmp_path / "a.csv").write_text(",".join(wide) + "\n" + ",".join(["x"] * 66 + ["#1 Adams", "Ohio", "2010", "5.25"]) + "\n")
    (tmp_path / "b.csv").write_text("state,county\n#Iowa,\" B \"\n")
    rows = {tuple(r) for r in R.read_csv_feed(spark, f"{tmp_path}/*.csv").collect()}
    assert rows == {("Ohio", "#1 Adams", 5.25, 2010), ("#Iowa", " B ", None, None)}
    assert R.read_or_empty(spark, f"{tmp_path}/b.csv", R.CSV_FEED).count() == 1


def test_a_bad_number_names_its_file_and_column(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("state,county,expenditure_amount,fiscal_year\nOhio,Adams,many,2010\n")
    with pytest.raises(Exception, match=r"expenditure_amount.*many.*bad\.csv"):
        R.read_csv_feed(spark, f"{tmp_path}/bad.csv").collect()


def test_heads_in_other_encodings_and_with_line_breaks(spark, tmp_path):
    names = "STATE,COUNTY,STNAME,CTYNAME,POPESTIMATE2023\n"
    rows = "".join(f"35,{i:03},New Mexico,Place {i},7\n" for i in range(9))
    (tmp_path / "census.csv").write_bytes((names + rows + "35,013,New Mexico,Doña Ana,7\n").encode("latin-1"))
    (tmp_path / "ruca.csv").write_text('ZIP_CODE,STATE,RUCA1,RUCA2\n00501,"N\nY",1,1\n')
    (tmp_path / "open.csv").write_text('ZIP_CODE,STATE,RUCA1,RUCA2\n00501,"NY,1,1\n')
    found = {r["file_path"].rsplit("/", 1)[1]: (r["ok"], r["missing"]) for r in R.validate_feed_headers(spark, {
        "county_population": f"{tmp_path}/census.csv", "ruca_zips": f"{tmp_path}/[or]*.csv"}).collect()}
    assert found == {"census.csv": (True, []), "ruca.csv": (True, []), "open.csv": (False, [])}


def test_export_keeps_spaces_and_order(spark, tmp_path):
    from caregap.sources.writers import export_csv

    rows = [(i, f" {i} ") for i in range(500)]
    df = spark.createDataFrame(rows, "n int, name string").repartition(7).orderBy(F.desc("n"))
    assert [tuple(r) for r in export_csv(df, str(tmp_path / "out")).collect()] == rows[::-1]


def test_replacing_drops_old_partitions(spark, tmp_path):
    from caregap.sources.writers import replace_table

    path = str(tmp_path / "table")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for years in ([2020, 2021], [2021]):
            df = spark.createDataFrame([(1, y) for y in years], "n int, year int")
            assert replace_table(df, path, ("year",)).count() == len(years)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_a_missing_table_stops_a_refresh_before_it_writes(spark, tmp_path):
    import os

    from caregap.plans import layers
    from caregap.sources.feeds import FEED_NAMES, Feeds, MissingFeedError
    from sample_tables import data_root

    landing = tmp_path / "landing"
    landing.mkdir()
    for name in FEED_NAMES:
        if name != "zip_geo":
            os.symlink(f"{data_root()}/sf0.001/{name}.parquet", landing / f"{name}.parquet")
    with pytest.raises(MissingFeedError, match="zip_geo"):
        layers.refresh_layers(spark, Feeds(spark, str(landing)), str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_only_large_files_with_quoted_line_breaks_are_read_whole(spark, tmp_path, monkeypatch, end):
    plain = [f'Ohio,"A ""{i}"", B",1,{i}' for i in range(400)]
    extra = {
        "plain": [],
        "break": ['Ohio,"first', 'second",1,7'],
        "doubled": ['Ohio,"""first"",', '""second""",1,7'],
        "stray": ['5" pipe,"first', 'second",1,7'],
        "return": ['Ohio,"first\rsecond",1,7'],
        "spaces": ["  "],
    }
    for name, lines in extra.items():
        text = end.join(["state,county,expenditure_amount,fiscal_year", *plain, *lines, *plain])
        (tmp_path / f"{name}.csv").write_bytes(text.encode())

    def read():
        rows = R.read_csv_text(spark, f"{tmp_path}/*.csv", schemas.COUNTY_SPENDING, line_breaks=True, source=True)
        return rows.withColumn("task", F.spark_partition_id()).collect()

    whole = read()
    monkeypatch.setattr(R, "WHOLE_FILE_BYTES", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        found = read()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(whole) == 800 * 6 + 5
    assert sorted(str(r[:-1]) for r in found) == sorted(str(r[:-1]) for r in whole)
    tasks = {name: len({r["task"] for r in found if r["source"].endswith(f"/{name}.csv")}) for name in extra}
    assert tasks.pop("plain") > 3 and set(tasks.values()) == {1}
