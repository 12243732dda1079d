"""Data quality rules over the landed feeds, counted in one pass per feed.

Each feed is scanned once with a conditional aggregate per rule; lookups
against the ZIP-to-county and state code tables are left joins to those
geography-bounded tables.  The result has one row per (table, rule), zero
counts included, so a dashboard can track every rule over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregap.functions.codes import clean_state_code, normalize_npi, normalize_zip, strip_space

LINE_RULES = ("null_npi", "unmatched_zip", "unknown_state")


def _rows(table: str, figures: DataFrame, rules: list[str]) -> DataFrame:
    return figures.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                 F.col(r).cast("long").alias("violations"))
        for r in rules
    ])).alias("q")).select("q.*")


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that together identify a whole row; nulls equal nulls."""
    values = [F.col(c) for c in columns]
    values += [v.isNull() for v in values]
    return [F.xxhash64(*values).alias("_row_a"), F.xxhash64(F.lit(1), *values).alias("_row_b")]


def flag_lines(lines: DataFrame, columns: list[str], zip_geo: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Every line with a digest of ``columns`` and one boolean column per rule of ``LINE_RULES``."""
    known_zips = zip_geo.select(F.col("zip_code").alias("_geo_zip")).distinct()
    abbrs = state_dim.select(F.col("state_abbr").alias("_abbr")).distinct()
    return (
        lines.select(
            "*", *row_digest(columns),
            normalize_zip("Rndrng_Prvdr_Zip5").alias("_zip"),
            clean_state_code("Rndrng_Prvdr_State_Abrvtn").alias("_state"),
        )
        .join(known_zips, F.col("_zip") == F.col("_geo_zip"), "left")
        .join(F.broadcast(abbrs), F.col("_state") == F.col("_abbr"), "left")
        .select(
            *lines.columns, "_row_a", "_row_b",
            normalize_npi("Rndrng_NPI").isNull().alias("null_npi"),
            (F.col("_zip").isNotNull() & F.col("_geo_zip").isNull()).alias("unmatched_zip"),
            F.col("_abbr").isNull().alias("unknown_state"),
        )
    )


def quality_report(provider_lines: DataFrame, ruca_zips: DataFrame,
                   county_population: DataFrame, county_spending: DataFrame,
                   facility_features: DataFrame, zip_geo: DataFrame,
                   state_dim: DataFrame) -> DataFrame:
    """Rule violations per feed: null keys, repeats, bad codes, unmatched keys."""
    names = state_dim.select(F.lower(F.col("state_name")).alias("_name")).distinct()

    # Equal lines share digest and flags, so only those are shuffled.
    distinct_lines = flag_lines(provider_lines, provider_lines.columns, zip_geo, state_dim).groupBy(
        "_row_a", "_row_b", *LINE_RULES).agg(F.count(F.lit(1)).alias("_copies"))
    line_figures = distinct_lines.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_rows"),
        *[F.coalesce(F.sum(F.when(F.col(r), F.col("_copies"))), F.lit(0)).alias(r) for r in LINE_RULES],
    )
    part_lines = _rows("provider_lines", line_figures, ["repeated_rows", *LINE_RULES])

    zips = ruca_zips.select(normalize_zip("ZIP_CODE").alias("_zip"), F.col("RUCA1"))
    ruca_figures = zips.agg(
        F.count_if(F.col("_zip").isNull()).alias("null_zip"),
        (F.count("_zip") - F.count_distinct("_zip")).alias("duplicate_zip"),
        F.count_if(F.col("RUCA1").isNull() | ~F.col("RUCA1").between(1, 10.6)).alias("code_out_of_range"),
    )
    part_ruca = _rows("ruca_zips", ruca_figures, ["null_zip", "duplicate_zip", "code_out_of_range"])

    part_pop = _rows(
        "county_population",
        county_population.agg(F.count_if(F.col("COUNTY").isNull()).alias("null_county")),
        ["null_county"],
    )

    part_fac = _rows(
        "facility_features",
        facility_features.agg(
            F.count_if(F.col("attributes.StationID").isNull()).alias("null_id"),
            F.count_if(F.col("geometry").isNull() | F.col("geometry.x").isNull()
                       | F.col("geometry.y").isNull()).alias("null_geometry"),
        ),
        ["null_id", "null_geometry"],
    )

    spend = county_spending.select(
        F.lower(strip_space("state")).alias("_s"), "expenditure_amount"
    ).join(F.broadcast(names), F.col("_s") == F.col("_name"), "left")
    part_spend = _rows(
        "county_spending",
        spend.agg(
            F.count_if(F.col("_name").isNull()).alias("unknown_state"),
            F.count_if(F.col("expenditure_amount").isNull()).alias("null_amount"),
        ),
        ["unknown_state", "null_amount"],
    )
    return (
        part_lines.unionByName(part_ruca).unionByName(part_pop)
        .unionByName(part_fac).unionByName(part_spend)
    )


def split_lines(provider_lines: DataFrame, zip_geo: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Every line with ``reasons``: the sorted names of the rules it breaks.

    Of equal lines one copy is free of ``repeated_rows``.  Lines are first counted by
    digest, so only those that repeat are grouped by all their columns.  Their copies
    are counted per partition first, so a line repeated very often is never gathered
    whole: only one row per partition that holds it meets in a task.
    """
    columns, digest = provider_lines.columns, ["_row_a", "_row_b"]
    repeated = provider_lines.select(*row_digest(columns)).groupBy(*digest).agg(
        F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select(*digest)
    flagged = flag_lines(provider_lines, columns, zip_geo, state_dim)
    broken = [F.when(F.col(r), F.lit(r)) for r in LINE_RULES]
    single = flagged.join(repeated, digest, "left_anti").select(
        *columns, F.array_sort(F.array_compact(F.array(*broken))).alias("reasons"))

    counted = flagged.join(repeated, digest, "left_semi").withColumn("_part", F.spark_partition_id()).groupBy(
        *columns, *digest, *LINE_RULES, "_part").agg(F.count(F.lit(1)).alias("_copies"))
    same = Window.partitionBy(*digest).orderBy("_part")
    copies = counted.withColumn("_group", F.row_number().over(same)).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    broken.append(F.when((F.col("_group") > 1) | (F.col("_copy") > 1), F.lit("repeated_rows")))
    return single.union(copies.select(*columns, F.array_sort(F.array_compact(F.array(*broken))).alias("reasons")))
