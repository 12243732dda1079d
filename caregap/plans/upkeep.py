"""Keep the ZIP mart current as utilization files arrive.

Every delivered file is first reduced to tallies: one row per ZIP, state and
provider with the sums that the mart needs.  Tallies of several files add up,
so renewing a ZIP never reads utilization lines again.  Per delivery only the
mart rows of ZIPs that occur in it are computed anew.

Below ``<warehouse>/analytics/zip_mart_upkeep``:

- ``tallies``: the tallies, in one folder per file;
- ``marts/<n>``: the ZIP mart after delivery n;
- ``deliveries/delivery=<n>``: one report row, written last.

A run that stops goes on after the last delivery with a report row, and what it
had begun is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caregap.config import shared_work_root
from caregap.functions.codes import has_digit
from caregap.operators.dedup import read_if_present
from caregap.operators.marts import utilization_by_zip, zip_mart
from caregap.operators.staging import stage_utilization
from caregap.sources.writers import replace_table

TALLIES = ("source_file string, zip_code string, state string, npi string, beneficiaries bigint, "
           "charges double, priced_lines bigint")
REPORT = ("delivery int, source_file string, staged_lines bigint, touched_zip_codes bigint, mart_rows bigint, "
          "high_priority_zip_codes bigint, relieved_zip_codes bigint")


def _write_tallies(lines: DataFrame, files: list[str], path: str) -> None:
    """Reduce the lines of ``files``, all in one pass, sorted by ZIP so that readers can skip most rows."""
    tallies = stage_utilization(lines.where(F.col("source_file").isin(files)), keep=("source_file",)).groupBy(
        "source_file", "zip_code", "state", "npi").agg(
        F.sum("beneficiary_count").alias("beneficiaries"), F.sum("submitted_charge").alias("charges"),
        F.count("submitted_charge").alias("priced_lines"))
    tallies.repartitionByRange("source_file", "zip_code", "npi").sortWithinPartitions(
        "source_file", "zip_code").write.partitionBy("source_file").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").parquet(path)


def _totals(tallies: DataFrame) -> DataFrame:
    """What ``utilization_by_zip`` gives for the lines behind the tallies."""
    return tallies.groupBy("zip_code", "state").agg(
        F.count_distinct("npi").alias("_providers"), F.sum("beneficiaries").alias("_beneficiaries"),
        (F.sum("charges") / F.nullif(F.sum("priced_lines"), F.lit(0))).alias("_charge"))


def _high_priority(mart: DataFrame) -> DataFrame:
    return mart.where("priority_tier = 'High Priority' AND zip_code IS NOT NULL").select("zip_code").distinct()


def maintain_zip_mart(lines: DataFrame, ruca: DataFrame, warehouse: str, as_of=None) -> DataFrame:
    """Apply the files in ``lines`` that the stored ZIP mart lacks, and report on every delivery so far.

    ``lines`` is the raw utilization feed, whose files are applied in order of
    their first landing; ``ruca`` holds staged rurality codes.  After each file
    the mart equals ``rural_access_gaps`` over all lines delivered so far.  An
    applied file that has gained or lost lines since is an error: build such a
    mart anew in another warehouse.
    """
    spark = lines.sparkSession
    shared_work_root(spark)
    folder = f"{warehouse}/analytics/zip_mart_upkeep"
    reported = read_if_present(spark, f"{folder}/deliveries", REPORT)
    applied = {r["source_file"]: r["staged_lines"] for r in reported.collect()} if reported else {}
    files = lines.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count_if(has_digit("Rndrng_NPI")).alias("staged_lines")
    ).orderBy("landed_at", "source_file").collect()
    changed = [f["source_file"] for f in files if applied.get(f["source_file"], f["staged_lines"]) != f["staged_lines"]]
    if changed:
        raise ValueError(f"lines of applied files have changed: {', '.join(changed)}")

    new = [f for f in files if f["source_file"] not in applied]
    if new:
        _write_tallies(lines, [f["source_file"] for f in new], f"{folder}/tallies")
    tallies = spark.read.schema(TALLIES).parquet(f"{folder}/tallies") if files else None
    empty = zip_mart(ruca, utilization_by_zip(stage_utilization(lines.limit(0))), as_of)
    mart = spark.read.schema(empty.schema).parquet(f"{folder}/marts/{len(applied)}") if applied else replace_table(
        empty, f"{folder}/marts/0")
    for number, file in enumerate(new, len(applied) + 1):
        name = file["source_file"]
        applied[name] = file["staged_lines"]
        touched = mart.select("zip_code").distinct().join(
            tallies.where(F.col("source_file") == name), "zip_code", "left_semi").checkpoint()
        known = tallies.where(F.col("source_file").isin(list(applied))).join(touched, "zip_code", "left_semi")
        renewed = zip_mart(ruca.join(touched, "zip_code", "left_semi"), _totals(known), as_of)
        before, mart = mart, replace_table(
            mart.join(touched, "zip_code", "left_anti").unionByName(renewed), f"{folder}/marts/{number}")
        high = _high_priority(mart)
        row = (name, file["staged_lines"], touched.count(), mart.count(), high.count(),
               _high_priority(before).join(high, "zip_code", "left_anti").count())
        replace_table(spark.createDataFrame([row], REPORT.split(", ", 1)[1]).coalesce(1),
                      f"{folder}/deliveries/delivery={number}")
    if not files and not applied:
        return spark.createDataFrame([], REPORT)
    return spark.read.schema(REPORT).parquet(f"{folder}/deliveries").select(*[c.split()[0] for c in REPORT.split(", ")])
