"""Current utilization lines as a star schema: one fact table and three dimensions.

Below ``<warehouse>/star``:

- ``dim_provider``, ``dim_procedure`` and ``dim_place``: a numeric key, what it
  stands for, and its attributes;
- ``fact_utilization``: measures of every current line with its three keys, in
  one folder per data year;
- ``keys``: every key ever given.  Keys are only ever added, so a member keeps
  its key when later deliveries arrive, and a run that stops can be repeated.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from caregap.operators.dedup import read_if_present
from caregap.plans.layers import row_counts, write_layer

MEASURES = ("year", "service_count", "beneficiary_count", "submitted_charge", "allowed_amount")
MEMBERS = {"provider": ("npi",), "procedure": ("hcpcs_code",), "place": ("state", "zip_code")}


def _equal(left: DataFrame, right: DataFrame, columns: tuple[str, ...]) -> Column:
    """Equality of ``columns``, where nulls are values."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


def keep_keys(members: DataFrame, path: str, key: str) -> DataFrame:
    """The table at ``path`` of all ``members`` so far with their ``key``, new ones added.

    New keys start above all given ones and have gaps, so that every task can
    number its own rows.  One run at a time may add keys to a table.
    """
    spark, columns = members.sparkSession, tuple(members.columns)
    schema = members.withColumn(key, F.lit(0).cast("long")).schema
    known, start, new = read_if_present(spark, path, schema), 1, members.distinct()
    if known:
        start = (known.agg(F.max(key)).first()[0] or 0) + 1
        new = new.join(known, _equal(new, known, columns), "left_anti")
    new.withColumn(key, F.monotonically_increasing_id() + start).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _any_of(rows: DataFrame, member: str, *attributes: str) -> DataFrame:
    """One row per ``member`` with the greatest value of each attribute."""
    return rows.groupBy(member).agg(*[F.max(a).alias(a) for a in attributes])


def build_star_schema(current: DataFrame, staged: DataFrame, ruca: DataFrame, population: DataFrame,
                      zip_geo: DataFrame, warehouse: str) -> DataFrame:
    """Write the four tables below ``warehouse`` and return their row counts.

    ``current`` holds the current utilization lines; ``staged`` all staged lines
    delivered so far, which give the attributes of providers and procedures;
    ``ruca`` and ``population`` are staged too.  Among several values of an
    attribute the greatest is taken.  Null codes, states and ZIPs are members of
    their own; a place's attributes are null where its ZIP or county is unknown.
    """
    with ThreadPoolExecutor(len(MEMBERS)) as pool:
        given = {name: pool.submit(keep_keys, current.select(*columns), f"{warehouse}/star/keys/{name}", f"{name}_key")
                 for name, columns in MEMBERS.items()}
        keys = {name: table.result() for name, table in given.items()}
    counties = zip_geo.select("zip_code", "county_fips").join(
        _any_of(population, "county_fips", "county_name"), "county_fips", "left")
    attributes = {
        "provider": _any_of(staged, "npi", "provider_name", "credentials", "gender"),
        "procedure": _any_of(staged, "hcpcs_code", "hcpcs_description"),
        "place": _any_of(ruca, "zip_code", "classification").join(counties, "zip_code", "full"),
    }
    tables = {}
    for name, rows in attributes.items():
        member = MEMBERS[name][-1]
        described = keys[name].join(rows.withColumnRenamed(member, "_member"),
                                    F.col(member).eqNullSafe(F.col("_member")), "left").drop("_member")
        tables[f"dim_{name}"] = described.select(
            f"{name}_key", *MEMBERS[name], *[c for c in rows.columns if c != member])

    facts = current
    for name, columns in MEMBERS.items():
        facts = facts.join(keys[name], _equal(facts, keys[name], columns)).select(
            *[facts[c] for c in facts.columns], f"{name}_key")
    tables["fact_utilization"] = facts.select(*[f"{name}_key" for name in MEMBERS], *MEASURES)
    return row_counts(current.sparkSession, write_layer(tables, warehouse, "star"))
