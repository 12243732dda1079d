"""Keep one current utilization line per provider, procedure, year and place.

Restated deliveries repeat earlier lines with revised counts.  The current
line for a key is the one that landed last; among lines landed at the same
instant the one with the largest service count, then submitted charge, then
allowed amount.  Choosing it is a maximum over a struct whose fields are
compared in that order, so it is one grouped aggregation: Spark computes
partial maxima on the map side and shuffles one row per key and partition,
which keeps even a hot key cheap.  Because a maximum is associative and
idempotent, merging deliveries one at a time gives the same table as one
pass over all of them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregap.config import shared_work_root
from caregap.sources.writers import folders_kept_open

LINE_KEY = ("npi", "hcpcs_code", "year", "state", "zip_code")
_RANKED = ("landed_at", "service_count", "submitted_charge", "allowed_amount")
_CARRIED = ("provider_name", "beneficiary_count")
OUTPUT_COLUMNS = (*LINE_KEY, "provider_name", "service_count", "beneficiary_count",
                  "submitted_charge", "allowed_amount", "landed_at")


def latest_lines(staged: DataFrame) -> DataFrame:
    """One surviving line per key (nulls in the key compare equal).

    ``staged`` holds staging utilization rows with their ``landed_at``.
    """
    lines = staged.select(*LINE_KEY, *_RANKED, *_CARRIED)
    return deduplicate(lines, list(LINE_KEY), list(_RANKED)).select(*OUTPUT_COLUMNS)


def _year_filter(years: set) -> F.Column:
    known = [y for y in years if y is not None]
    cond = F.col("year").isin(known) if known else F.lit(False)
    return cond | F.col("year").isNull() if None in years else cond


def _write_years(df: DataFrame, table_path: str) -> None:
    """Replace only the ``year`` partitions present in ``df`` (dynamic overwrite)."""
    with folders_kept_open(df.sparkSession):
        (
            df.write.partitionBy("year").mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").parquet(table_path)
        )


def merge_delivery(spark: SparkSession, table_path: str, delivery: DataFrame) -> DataFrame:
    """Merge staged lines into the current-lines table at ``table_path``.

    The table is partitioned by ``year``.  Years the table does not hold yet
    are simply added as new partitions.  Otherwise only the years the delivery
    touches are read (partition pruning), merged and rewritten (dynamic
    partition overwrite), so a restatement of one year never rewrites the
    others; the merged rows are checkpointed to the session's reliable
    checkpoint folder first, because the write replaces the files they were
    read from.  Only the years involved are brought to the driver.  Returns
    the whole table as written.
    """
    shared_work_root(spark)
    new = latest_lines(delivery)
    stored = read_if_present(spark, table_path, "year int")
    held = {r["year"] for r in stored.distinct().collect()} if stored else set()
    # A first delivery touches no year, so it is not read for its years.
    touched = held & {r["year"] for r in delivery.select("year").distinct().collect()} if held else held
    if not touched:
        _write_years(new, table_path)
    else:
        current = spark.read.schema(new.schema).parquet(table_path)
        old = current.filter(_year_filter(touched)).select(*OUTPUT_COLUMNS)
        merged = latest_lines(old.unionByName(new)).checkpoint()
        _write_years(merged, table_path)
    return spark.read.schema(new.schema).parquet(table_path).select(*OUTPUT_COLUMNS)


def merge_new_deliveries(spark: SparkSession, warehouse: str, staged: DataFrame) -> DataFrame:
    """Bring the current-lines table of ``warehouse`` up to date with ``staged``.

    ``staged`` holds staging utilization rows with ``landed_at`` and
    ``source_file``.  A landing is what one file held at one instant; a file
    name can land many times.  Merged landings are kept beside the table with a
    checksum of their lines, and only landings that are new, or hold other lines
    than when they were merged, are merged, all in one step.  The list is written
    last: a run that stops before that merges the same lines again, which
    changes nothing.
    """
    shared_work_root(spark)
    path = f"{warehouse}/staging/merged_landings"
    landings = staged.groupBy("source_file", "landed_at").agg(
        F.sum(F.pmod(F.xxhash64(*OUTPUT_COLUMNS), F.lit(2**31))).alias("lines_sum"))
    merged = read_if_present(spark, path, "source_file string, landed_at timestamp, lines_sum long")
    if merged:
        landings = landings.exceptAll(merged)
    landings = landings.checkpoint()
    new = landings.select(F.col("source_file").alias("_file"), F.col("landed_at").alias("_at"))
    fresh = staged.join(
        new, F.col("source_file").eqNullSafe(F.col("_file")) & F.col("landed_at").eqNullSafe(F.col("_at")),
        "left_semi")
    current = merge_delivery(spark, f"{warehouse}/staging/current_utilization_lines", fresh)
    landings.write.mode("append").parquet(path)
    return current


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def deduplicate(df: DataFrame, keys: list[str], prefer: list[str]) -> DataFrame:
    """One deterministic survivor per key: the row with the greatest ``prefer``
    values, compared in order, remaining ties broken by the other columns.

    Written as a maximum over a struct rather than a ranking window, so rows
    of one key are combined on the map side and a key holding a large share
    of the rows never lands whole in one task.  Nulls in the keys compare
    equal; a null preference value ranks below any value.
    """
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    best = F.max(F.struct(*[F.col(c) for c in (*prefer, *rest)])).alias("_best")
    return (
        df.groupBy(*keys).agg(best)
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*prefer, *rest)])
        .select(*df.columns)
    )
