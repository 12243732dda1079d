"""Run expected-result SQL on DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from caregap.sources.feeds import FEED_NAMES


def _relation(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.sql(sql)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = _relation(data_dir, sql)
    return rel.columns, rel.fetchall()


_TYPE_NAMES = {"StringType()": "VARCHAR", "IntegerType()": "INTEGER", "LongType()": "BIGINT",
               "DoubleType()": "DOUBLE", "DateType()": "DATE", "TimestampType()": "TIMESTAMP",
               "BooleanType()": "BOOLEAN"}


def spark_type_names(schema) -> list[str]:
    """Spark column types spelt as DuckDB spells them."""
    out = []
    for f in schema.fields:
        t = str(f.dataType)
        out.append(_TYPE_NAMES.get(t, t.replace("DecimalType(", "DECIMAL(").replace(" ", "")))
    return out


def duckdb_type_names(data_dir: str, sql: str) -> list[str]:
    return [str(t).replace(" ", "") for t in _relation(data_dir, sql).types]


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _close(a: tuple, b: tuple, tol: float = 0.0100001) -> bool:
    """Equal, except that a float may differ by one unit in its last rounded
    place: a mean that lands on a half may round either way depending on the
    order its terms were added in."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > tol:
                return False
        elif x != y:
            return False
    return True


def _pair_half_way(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if _close(row, other):
                del right[i]
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    got_rows = spark_df.collect()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got, exp = normalise(got_rows), normalise(expected)
    if ordered:
        assert len(got) == len(exp) and all(_close(a, b) for a, b in zip(got, exp)), (got, exp)
    else:
        missing = Counter(exp) - Counter(got)
        extra = Counter(got) - Counter(exp)
        missing, extra = _pair_half_way(missing, extra)
        assert not missing and not extra, (
            f"{len(got)} rows vs {len(exp)}; missing {list(missing.items())[:5]}; "
            f"extra {list(extra.items())[:5]}"
        )


def same_rows(a, b) -> bool:
    """Equal multisets of rows, allowing a half-way rounding difference per value."""
    ra, rb = Counter(normalise(a)), Counter(normalise(b))
    missing, extra = _pair_half_way(rb - ra, ra - rb)
    return not missing and not extra
