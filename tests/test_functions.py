"""Identifier standardisation and rurality codes on hand-made values."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caregap.functions import (
    compose_fips,
    normalize_npi,
    normalize_zip,
    round_half_up,
    ruca_category,
    ruca_class_by_range,
    ruca_detail,
)


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_npi(spark):
    got = _apply(spark, ["12-345", "123456789012", "abc", "", None, " 1234567890 "], normalize_npi)
    assert got == ["0000012345", "123456789012", None, None, None, "1234567890"]


def test_normalize_zip(spark):
    got = _apply(spark, ["04330-1234", "501", "501-1234", "501.0", "n/a", " 02134", None],
                 normalize_zip)
    assert got == ["04330", "00501", "50112", "05010", None, "02134", None]


def test_compose_fips(spark):
    df = spark.createDataFrame([("6", "37"), ("123", "4567"), (None, "1"), ("01", None)],
                               "s string, c string")
    got = [r[0] for r in df.select(compose_fips("s", "c")).collect()]
    assert got == ["06037", "1234567", None, None]


def test_rurality_ranges_and_lookup(spark):
    codes = [1.0, 3.0, 4.0, 4.2, 6.0, 7.0, 7.4, 8.0, 10.6, 99.0, 0.0, 3.5, 6.1, 7.5, None, 4.1]
    ranges = _apply(spark, codes, ruca_class_by_range, "double")
    assert ranges == ["Metropolitan", "Metropolitan", "Micropolitan", "Micropolitan",
                      "Micropolitan", "Small Town", "Small Town", "Rural", "Rural", "Rural",
                      "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Micropolitan"]
    lookup = _apply(spark, [4.1, 10.6, 4.2, 99.0, None], ruca_category, "double")
    assert lookup == ["Micropolitan", "Rural", "Unknown", "Unknown", "Unknown"]
    labels = _apply(spark, [1.1, 7.3, 9.2, 10.4, 6.3], ruca_detail, "double")
    assert labels == ["Metropolitan - Urban core", "Small town - High commuting",
                      "Rural - Primary flow to tract outside UA/UC", "Rural - No commuting",
                      "Unknown"]


def test_round_half_up(spark):
    got = _apply(spark, [2.5, -2.5, 0.125, 1.005, None], lambda c: round_half_up(c, 2), "double")
    assert got == [2.5, -2.5, 0.13, 1.0, None]


text = st.text(alphabet=st.sampled_from(list("0123456789- .aZ/")), max_size=14)


@settings(max_examples=1, deadline=None)
@given(st.lists(text, min_size=30, max_size=30))
def test_normalisers_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(normalize_npi("v").alias("n"), normalize_zip("v").alias("z"))
    twice = once.select("n", "z", normalize_npi("n").alias("n2"), normalize_zip("z").alias("z2"))
    for r in twice.collect():
        assert r["n"] == r["n2"] and r["z"] == r["z2"]
