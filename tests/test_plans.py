"""Physical plans stay in the JVM, avoid all-pairs joins and prune columns."""

from __future__ import annotations

import inspect
import os

import pytest

from caregap import jobs
from sample_tables import data_root

# Jobs that write files as their result, timed and checked elsewhere.
WRITERS = {"refresh_layers", "load_raw_layer", "build_staging_layer", "build_marts_layer",
           "export_underserved_zips", "export_underserved_zips_literal",
           "export_county_network", "export_state_spending"}
NAMES = sorted(
    n[:-4] for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if n.endswith("_job") and n[:-4] not in WRITERS
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_jvm_only_without_all_pairs(spark, capsys, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, os.path.join(data_root(), "sf0.001")), capsys)
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in ALL_PAIRS), name


def test_zip_mart_reads_only_needed_columns(spark, capsys):
    plan = _plan(jobs.high_priority_zips_job(spark, os.path.join(data_root(), "sf0.001")), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    util = [s for s in scans if "Rndrng_NPI" in s]
    assert util and all("HCPCS_Desc" not in s and "Avg_Mdcr_Pymt_Amt" not in s for s in util)


def test_staged_utilization_prunes_by_year(spark, capsys):
    from pyspark.sql import functions as F

    staged = jobs.stage_utilization_job(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(staged.filter(F.col("year") == 2021), capsys)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
