"""Every query with expected-result SQL returns the same rows as that SQL on DuckDB.

The comparison runs on the 0.01 sample and on the small ``odd`` copy of the
tables, which holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from caregap import jobs
from caregap.plans import oracle
from compare import assert_same_rows, duckdb_type_names, spark_type_names
from sample_tables import data_root

NAMES = oracle.names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_expected_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job = getattr(jobs, f"{name}_job")
    assert_same_rows(job(spark, data_dir), data_dir, oracle.query(name))


@pytest.mark.parametrize("name", NAMES)
def test_column_types_match_expected_sql(spark, name):
    data_dir = os.path.join(data_root(), "sf0.001")
    df = getattr(jobs, f"{name}_job")(spark, data_dir)
    assert spark_type_names(df.schema) == duckdb_type_names(data_dir, oracle.query(name))
