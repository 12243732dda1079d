"""Catchments, ZIP mart upkeep, charge summaries and drift against plain versions."""

from __future__ import annotations

import bisect
import os
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caregap import jobs
from caregap.operators.components import connected_components
from caregap.operators.drift import delivery_drift
from caregap.operators.marts import rural_access_gaps
from caregap.operators.staging import stage_ruca, stage_utilization
from caregap.plans import charges, upkeep
from caregap.sources.feeds import Feeds
from compare import same_rows
from sample_tables import data_root


def test_components_of_long_chains(spark):
    chain = [(f"{i:03d}", f"{i + 1:03d}") for i in range(300) if i % 100 != 99]
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame(chain + chain[:5] + [("900", "900")], "a string, b string")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {f"{i:03d}": f"{i // 100 * 100:03d}" for i in range(300)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_supply_sums_to_the_providers(spark, folder):
    rows = jobs.floating_catchment_access_job(spark, os.path.join(data_root(), folder)).collect()
    served = sum(r["elderly_population"] * r["providers_per_1000_elderly"] / 1000 for r in rows)
    # A ZIP with elderly residents always has some in reach: its own.
    own = sum(r["providers"] for r in rows if r["elderly_population"])
    assert own <= served + 1e-6 and served <= sum(r["providers"] for r in rows) + 1e-6


def _upkeep_inputs(spark, folder):
    feeds = Feeds.from_folder(spark, os.path.join(data_root(), folder))
    return feeds.provider_lines, stage_ruca(feeds.ruca_zips)


def test_zip_mart_equals_a_rebuild_after_every_delivery(spark):
    lines, ruca = _upkeep_inputs(spark, "odd")
    warehouse = tempfile.mkdtemp(prefix="caregap-upkeep-")
    report = upkeep.maintain_zip_mart(lines, ruca, warehouse).orderBy("delivery").collect()
    files = [r["source_file"] for r in report]
    assert [r["delivery"] for r in report] == list(range(1, len(files) + 1)) and len(files) == 8
    before = set()
    for number, row in enumerate(report, 1):
        staged = stage_utilization(lines.where(F.col("source_file").isin(files[:number])), keep=("source_file",))
        expected = rural_access_gaps(ruca, staged).collect()
        stored = spark.read.parquet(f"{warehouse}/analytics/zip_mart_upkeep/marts/{number}").collect()
        assert same_rows(stored, expected)
        high = {r["zip_code"] for r in expected if r["priority_tier"] == "High Priority"} - {None}
        own = {r["zip_code"] for r in staged.where(F.col("source_file") == row["source_file"]).select("zip_code").collect()}
        touched = (own & {r["zip_code"] for r in expected}) - {None}
        assert (row["touched_zip_codes"], row["mart_rows"], row["high_priority_zip_codes"]) == (
            len(touched), len(expected), len(high))
        if number > 1:
            assert row["relieved_zip_codes"] == len(before - high)
        before = high


def test_upkeep_goes_on_after_a_stop(spark, monkeypatch):
    lines, ruca = _upkeep_inputs(spark, "sf0.001")
    whole, resumed = (tempfile.mkdtemp(prefix="caregap-upkeep-") for _ in range(2))
    expected = upkeep.maintain_zip_mart(lines, ruca, whole).orderBy("delivery").collect()
    write = upkeep.replace_table

    def stop_before_third_report(df, path, *args):
        if path.endswith("delivery=3"):
            raise RuntimeError("stopped")
        return write(df, path, *args)

    monkeypatch.setattr(upkeep, "replace_table", stop_before_third_report)
    with pytest.raises(RuntimeError, match="stopped"):
        upkeep.maintain_zip_mart(lines, ruca, resumed)
    monkeypatch.undo()
    for _ in range(2):
        assert upkeep.maintain_zip_mart(lines, ruca, resumed).orderBy("delivery").collect() == expected
    with pytest.raises(ValueError, match="util_2019.csv"):
        upkeep.maintain_zip_mart(lines.union(lines.where("source_file = 'util_2019.csv'")), ruca, resumed)


def test_upkeep_without_lines(spark):
    lines, ruca = _upkeep_inputs(spark, "sf0.001")
    assert upkeep.maintain_zip_mart(lines.limit(0), ruca, tempfile.mkdtemp(prefix="caregap-upkeep-")).count() == 0


def test_charge_quantiles_stay_within_one_percent(spark):
    rnd = random.Random(5)
    rows = [("A", 2019 + i % 3, rnd.lognormvariate(4, 1)) for i in range(60_000)]
    rows += [("B", 2020, float(rnd.randrange(4))) for _ in range(5_000)] + [("C", 2021, 7.5), ("D", 2021, None)]
    summaries = charges.summarize_charges(spark.createDataFrame(rows, "hcpcs_code string, year int, submitted_charge double"))
    spans = {0: charges.span_of_years(summaries), -1: charges.span_of_years(summaries, [2019, 2021])}
    known = defaultdict(list)
    for code, year, charge in rows:
        for span in (year, 0, *([-1] if year != 2020 else [])):
            known[code, span].append(charge)
    parts = summaries.union(spans[0]).union(spans[-1].withColumn("year", F.lit(-1)))
    found = charges.charge_quantiles(parts).collect()
    assert {(r["hcpcs_code"], r["year"]): r["lines"] for r in found} == {k: len(v) for k, v in known.items()}
    for row in found:
        values, answers = known[row["hcpcs_code"], row["year"]], list(row[3:])
        if values == [None]:
            assert answers == [None] * 4
            continue
        values.sort()
        assert answers == sorted(answers) and values[0] <= answers[0] and answers[-1] <= values[-1]
        for share, answer in zip(charges.SHARES, answers):
            assert bisect.bisect_left(values, answer) / len(values) <= share + 0.01
            assert bisect.bisect_right(values, answer) / len(values) >= share - 0.01


def _distance(now: list, before: list) -> float:
    def order(v):
        return (v is not None, v if v is not None else 0)
    now, before = sorted(map(order, now)), sorted(map(order, before))
    return max(abs(bisect.bisect_right(now, v) / len(now) - bisect.bisect_right(before, v) / len(before))
               for v in {*now, *before})


def test_drift_equals_plain_distances_and_finds_planted_shifts(spark):
    rnd = random.Random(6)
    rows = []
    for month, file in enumerate(["c.csv", "a.csv", "b.csv"], 1):
        for _ in range(3_000):
            price = rnd.gauss(10, 3) + (1.5 if file == "b.csv" else 0)
            rows.append((file, f"2024-0{month}-01", price if rnd.random() < 0.9 else None,
                         rnd.choice(["x", "y", "Z", "é", "", None]), rnd.randrange(50)))
    lines = spark.createDataFrame(rows, "source_file string, landed_at string, price double, kind string, n long")
    found = {(r["source_file"], r["column_name"]): r for r in delivery_drift(lines.repartition(7)).collect()}
    assert set(found) == {(f, c) for f in ("a.csv", "b.csv") for c in ("price", "kind", "n")}
    for (file, column), row in found.items():
        assert row["previous_file"] == {"a.csv": "c.csv", "b.csv": "a.csv"}[file]
        at = lines.columns.index(column)
        expected = _distance(*([r[at] for r in rows if r[0] == f] for f in (file, row["previous_file"])))
        assert row["distance"] == pytest.approx(expected, abs=1e-12)
        assert row["drifted"] == ((file, column) == ("b.csv", "price"))
    same = lines.where("source_file = 'a.csv'")
    again = same.union(same.withColumn("source_file", F.lit("d.csv"))).union(same.withColumn("source_file", F.lit("d.csv")))
    assert {r["distance"] for r in delivery_drift(again).collect()} == {0.0}
