"""Give providers a specialty by what they bill.

A provider's profile holds the share of its lines per procedure code.  Providers
start in groups by their commonest code; then each one moves to the group whose
mean profile is nearest, and the means are taken anew, until hardly any provider
would move.  No step can make the distances to the means add up to more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from caregap.config import new_run_folder
from caregap.sources.writers import replace_table


def billing_profiles(lines: DataFrame) -> DataFrame:
    """``npi``, ``hcpcs_code`` and ``share``, the part of the provider's lines with that code."""
    counts = lines.groupBy("npi", "hcpcs_code").count()
    return counts.select("npi", "hcpcs_code", (
        F.col("count") / F.sum("count").over(Window.partitionBy("npi"))).alias("share"))


def groups_by_commonest_code(profiles: DataFrame, groups: int) -> DataFrame:
    """``npi`` and ``specialty``: a group for each of the ``groups - 1`` codes that are the
    commonest one of most providers, and the last group for all other providers."""
    commonest = profiles.groupBy("npi").agg(
        F.min_by("hcpcs_code", F.struct(-F.col("share"), "hcpcs_code")).alias("code"))
    leading = commonest.groupBy("code").count().orderBy(F.desc("count"), "code").limit(groups - 1)
    numbered = leading.withColumn("specialty", F.row_number().over(Window.orderBy(F.desc("count"), "code")))
    return commonest.join(numbered, commonest["code"].eqNullSafe(numbered["code"]), "left").select(
        "npi", F.coalesce("specialty", F.lit(groups)).alias("specialty"))


def mean_profiles(profiles: DataFrame, assigned: DataFrame) -> DataFrame:
    """``specialty``, ``hcpcs_code`` and ``mean``, the mean share over the group's members."""
    sizes = assigned.groupBy("specialty").agg(F.count("*").alias("members"))
    return profiles.join(assigned, "npi").groupBy("specialty", "hcpcs_code").agg(F.sum("share").alias("total")).join(
        sizes, "specialty").select("specialty", "hcpcs_code", (F.col("total") / F.col("members")).alias("mean"))


def nearest_groups(profiles: DataFrame, means: DataFrame, groups: int) -> DataFrame:
    """``npi``, ``specialty`` and ``distances``, one per group up to a term that all groups share.

    An empty group has no mean and is never nearest.  Ties go to the smaller number.
    """
    # One squared length per group.
    lengths = {r[0]: r[1] for r in means.groupBy("specialty").agg(F.sum(F.col("mean") ** 2)).collect()}
    wide = means.withColumnRenamed("hcpcs_code", "_code").groupBy("_code").pivot(
        "specialty", list(range(1, groups + 1))).agg(F.first("mean"))
    products = profiles.join(wide, F.col("hcpcs_code").eqNullSafe(F.col("_code"))).groupBy("npi").agg(
        *[F.coalesce(F.sum(F.col("share") * F.col(str(g))), F.lit(0.0)).alias(str(g)) for g in range(1, groups + 1)])
    distances = F.array(*[F.lit(lengths.get(g, float("inf"))) - 2 * F.col(str(g)) for g in range(1, groups + 1)])
    return products.select("npi", distances.alias("distances")).select(
        "npi", F.array_position("distances", F.array_min("distances")).cast("int").alias("specialty"), "distances")


def infer_specialties(lines: DataFrame, groups: int = 20, restless: float = 0.005, steps: int = 100) -> DataFrame:
    """``npi``, ``specialty`` (1 to ``groups``) and the ``leading_code`` of the group's mean profile.

    ``lines`` holds current utilization lines.  Ends when at most ``restless`` of the
    providers are nearer to another group's mean than to their own group's; still
    having more after ``steps`` steps is an error.
    """
    folder = new_run_folder(lines.sparkSession, "specialties")
    profiles = replace_table(billing_profiles(lines), f"{folder}/profiles")
    assigned = replace_table(groups_by_commonest_code(profiles, groups), f"{folder}/0")
    for step in range(1, steps + 1):
        means = replace_table(mean_profiles(profiles, assigned), f"{folder}/means_{step}")
        # Providers stay where another group is no nearer than their own.
        own = assigned.withColumnRenamed("specialty", "own")
        nearer = F.get("distances", F.col("own") - 1) - F.array_min("distances") > 1e-12
        moved = replace_table(nearest_groups(profiles, means, groups).join(own, "npi").select(
            "npi", F.when(nearer, F.col("specialty")).otherwise(F.col("own")).alias("specialty"),
            nearer.alias("moves")), f"{folder}/{step}")
        if (moved.agg(F.avg(F.col("moves").cast("int"))).first()[0] or 0) <= restless:
            leading = means.groupBy("specialty").agg(
                F.min_by("hcpcs_code", F.struct(-F.col("mean"), "hcpcs_code")).alias("leading_code"))
            return assigned.join(leading, "specialty").select("npi", "specialty", "leading_code")
        assigned = moved.drop("moves")
    raise RuntimeError(f"more than {restless:.1%} of the providers still move after {steps} steps")
