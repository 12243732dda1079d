"""Spending reports over the state mart, alone or beside utilization.

The state mart has one row per state, so its windows (ranks, national mean)
run on a single small partition after aggregation.  Where a report sets
spending beside utilization, the utilization side is first reduced to one
row per state and the 56-row state code table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregap.functions.numeric import mean, ratio, round_half_up


def _funded() -> F.Column:
    """A state counts as funded when it has positive spending."""
    return F.col("va_spending") > 0

PER_ELD = "va_spending_per_elderly"
PROVIDER_GRAIN = ("npi", "provider_name", "state", "zip_code", "ruca_classification")


def _by_name() -> F.Column:
    return F.col("state_name").asc_nulls_last()


def spending_per_capita(state_mart: DataFrame, limit: int = 20) -> DataFrame:
    """Funded states with the highest spending per elderly resident."""
    return (
        state_mart.filter(_funded())
        .orderBy(F.col(PER_ELD).desc_nulls_last(), _by_name())
        .limit(limit)
        .select(
            "state_name", "total_population", "elderly_population", "va_spending", PER_ELD,
            round_half_up(ratio("va_spending", "total_population"), 2)
            .alias("va_spending_per_capita"),
            "counties_with_spending",
        )
    )


def top_spending_states(state_mart: DataFrame, limit: int = 15) -> DataFrame:
    """Funded states with the largest spending and their competition rank."""
    by_spending = Window.orderBy(F.col("va_spending").desc())
    return (
        state_mart.filter(_funded())
        .withColumn("spending_rank", F.rank().over(by_spending).cast("int"))
        .orderBy(F.col("va_spending").desc(), _by_name())
        .limit(limit)
        .select("state_name", "va_spending", "elderly_population", PER_ELD, "spending_rank")
    )


def spending_category(c: F.Column) -> F.Column:
    return (
        F.when(c > 1000, "High Spending").when(c > 500, "Moderate Spending")
        .otherwise("Low Spending")
    )


def _efficiency(funded: DataFrame, providers: DataFrame) -> DataFrame:
    count = F.coalesce(F.col("_providers"), F.lit(0)).cast("long")
    return funded.join(providers, "_link", "left").select(
        "state_name", "va_spending", "elderly_population",
        count.alias("medicare_providers"),
        PER_ELD,
        round_half_up(ratio(F.col("va_spending"), count), 2).alias("va_spending_per_provider"),
        spending_category(F.col(PER_ELD)).alias("spending_category"),
    ).orderBy(F.col(PER_ELD).desc_nulls_last(), _by_name())


def _providers_per_state(utilization: DataFrame) -> DataFrame:
    return utilization.groupBy(F.col("state").alias("_link")).agg(
        F.count_distinct("npi").alias("_providers")
    )


def _abbr_of(state_mart: DataFrame, state_dim: DataFrame) -> DataFrame:
    codes = state_dim.select("state_name", F.col("state_abbr").alias("_link"))
    return state_mart.join(F.broadcast(codes), "state_name", "left")


def spending_efficiency(state_mart: DataFrame, utilization: DataFrame,
                        state_dim: DataFrame) -> DataFrame:
    """Funded states: spending per utilization provider and a category."""
    funded = _abbr_of(state_mart.filter(_funded()), state_dim)
    return _efficiency(funded, _providers_per_state(utilization))


def spending_efficiency_literal(state_mart: DataFrame,
                                utilization_literal: DataFrame) -> DataFrame:
    """Spending efficiency matching state name to the provider state text."""
    funded = state_mart.filter(_funded()).withColumn("_link", F.col("state_name"))
    return _efficiency(funded, _providers_per_state(utilization_literal))


def _rurality_area(c: F.Column) -> F.Column:
    return F.when(c.isin("Rural", "Small Town"), "Rural/Small Town").otherwise("Urban/Metro")


def charges_by_rurality(provider_mart: DataFrame) -> DataFrame:
    """Mean charge, volumes and estimated total charges per class."""
    return (
        provider_mart.filter(F.col("avg_charge_per_service") > 0)
        .groupBy("ruca_classification")
        .agg(
            F.count_distinct("npi").alias("providers"),
            F.sum("unique_beneficiaries").alias("beneficiaries"),
            F.sum("total_services").alias("services"),
            mean("avg_charge_per_service").alias("_m"),
        )
        .select(
            "ruca_classification", "providers", "beneficiaries", "services",
            round_half_up("_m", 2).alias("avg_charge_per_service"),
            round_half_up(F.col("services").cast("double") * F.col("_m"), 2)
            .alias("estimated_total_charges"),
        )
        .orderBy(F.col("avg_charge_per_service").desc_nulls_last(),
                 F.col("ruca_classification").asc_nulls_last())
    )


def high_cost_providers(provider_mart: DataFrame, min_services: int = 1000,
                        limit: int = 50) -> DataFrame:
    """High-volume provider rows with the highest mean charge."""
    revenue = (
        F.col("total_services").cast("decimal(20,0)") * F.col("avg_charge_per_service")
    ).cast("double")
    return (
        provider_mart.filter(
            (F.col("total_services") > min_services) & (F.col("avg_charge_per_service") > 0)
        )
        .orderBy(F.col("avg_charge_per_service").desc(),
                 *[F.col(c).asc_nulls_last() for c in PROVIDER_GRAIN])
        .limit(limit)
        .select(
            "npi", "provider_name", "state", "ruca_classification", "total_services",
            "unique_beneficiaries", F.col("avg_charge_per_service").alias("avg_charge"),
            revenue.alias("estimated_total_revenue"),
        )
    )


def charge_dispersion(provider_mart: DataFrame, min_providers: int = 100) -> DataFrame:
    """Spread of mean provider charges per state with enough providers."""
    charge = F.col("avg_charge_per_service").cast("double")
    return (
        provider_mart.filter(F.col("avg_charge_per_service") > 0)
        .groupBy("state")
        .agg(
            F.avg(charge).alias("_m"),
            F.stddev_samp(charge).alias("_s"),
            F.count_distinct("npi").alias("provider_count"),
        )
        .filter(F.col("provider_count") > min_providers)
        .select(
            "state",
            round_half_up("_m", 2).alias("avg_charge"),
            round_half_up("_s", 2).alias("charge_variance"),
            "provider_count",
            round_half_up(ratio("_s", "_m") * 100, 1).alias("coefficient_of_variation"),
        )
        .orderBy(F.col("coefficient_of_variation").desc_nulls_last(),
                 F.col("state").asc_nulls_last())
    )


def _medicare_per_state(provider_mart: DataFrame) -> DataFrame:
    return provider_mart.groupBy(F.col("state").alias("_link")).agg(
        F.sum("total_services").alias("_services"),
        mean("avg_charge_per_service").alias("_charge"),
    )


def _beside_medicare(funded: DataFrame, medicare: DataFrame) -> DataFrame:
    return funded.join(medicare, "_link", "left").select(
        "state_name", "va_spending", PER_ELD,
        F.col("_services").alias("total_medicare_services"),
        round_half_up("_charge", 2).alias("avg_medicare_charge"),
        round_half_up(ratio("va_spending", "_services"), 4).alias("va_per_medicare_service"),
    ).orderBy(F.col("va_per_medicare_service").desc_nulls_last(), _by_name())


def va_vs_medicare(state_mart: DataFrame, provider_mart: DataFrame,
                   state_dim: DataFrame) -> DataFrame:
    """Funded states' spending beside utilization services and mean charge."""
    funded = _abbr_of(state_mart.filter(_funded()), state_dim)
    return _beside_medicare(funded, _medicare_per_state(provider_mart))


def va_vs_medicare_literal(state_mart: DataFrame, provider_mart: DataFrame) -> DataFrame:
    """Spending beside utilization, matching state name to provider state text."""
    funded = state_mart.filter(_funded()).withColumn("_link", F.col("state_name"))
    return _beside_medicare(funded, _medicare_per_state(provider_mart))


def spending_vs_national(state_mart: DataFrame) -> DataFrame:
    """Funded states against the mean spending per elderly over all states."""
    national = F.avg(F.col(PER_ELD).cast("double")).over(Window.partitionBy())
    return (
        state_mart.withColumn("_national", national)
        .filter(_funded())
        .select(
            "state_name", "total_population", "elderly_population", "va_spending",
            round_half_up(ratio(F.col("elderly_population") * 100, F.col("total_population")), 2)
            .alias("pct_elderly"),
            PER_ELD,
            F.when(F.col(PER_ELD).cast("double") > F.col("_national"), "Above Average")
            .otherwise("Below Average").alias("vs_national_avg"),
        )
        .orderBy(F.col(PER_ELD).desc_nulls_last(), _by_name())
    )


def rural_charge_premium(provider_mart: DataFrame) -> DataFrame:
    """Mean charge in rural/small-town areas against all others, and the gap."""
    per_area = (
        provider_mart.filter(F.col("avg_charge_per_service") > 0)
        .groupBy(_rurality_area(F.col("ruca_classification")).alias("area_type"))
        .agg(
            mean("avg_charge_per_service").alias("_m"),
            F.count_distinct("npi").alias("providers"),
            F.sum("unique_beneficiaries").alias("beneficiaries"),
        )
    )
    previous = F.lag("_m").over(Window.orderBy("area_type"))
    return per_area.select(
        "area_type",
        round_half_up("_m", 2).alias("avg_charge_per_service"),
        "providers", "beneficiaries",
        round_half_up(F.col("_m") - previous, 2).alias("charge_difference"),
    ).orderBy("area_type")


def spending_kpis(state_mart: DataFrame, provider_mart: DataFrame) -> DataFrame:
    """Five headline spending and utilization figures as (metric, value, unit)."""
    state_figures = state_mart.agg(
        round_half_up(F.sum("va_spending"), 2).alias("total"),
        F.count_if(_funded()).cast("double").alias("funded"),
        round_half_up(F.avg(F.when(_funded(), F.col(PER_ELD).cast("double"))), 2).alias("per_eld"),
    )
    provider_figures = provider_mart.agg(
        F.sum("total_services").cast("double").alias("services"),
        round_half_up(
            F.avg(F.when(F.col("avg_charge_per_service") > 0,
                         F.col("avg_charge_per_service").cast("double"))), 2
        ).alias("charge"),
    )

    def rows(df: DataFrame, items: list[tuple[str, str, str]]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"),
                     F.lit(u).alias("unit"))
            for m, c, u in items
        ])).alias("k")).select("k.metric", "k.value", "k.unit")

    return rows(state_figures, [
        ("Total VA Spending", "total", "$"),
        ("States with VA Spending", "funded", "states"),
        ("Average VA Spending per Elderly", "per_eld", "$"),
    ]).unionByName(rows(provider_figures, [
        ("Total Medicare Services", "services", "services"),
        ("Average Medicare Charge", "charge", "$"),
    ]))


SPENDING_NOTE = "Single snapshot over all fiscal years; see spending_trend for change"


def spending_snapshot(state_mart: DataFrame, limit: int = 10,
                      note: str = SPENDING_NOTE) -> DataFrame:
    """The funded states with the largest spending, with a constant note."""
    return (
        state_mart.filter(_funded())
        .orderBy(F.col("va_spending").desc(), _by_name())
        .limit(limit)
        .select("state_name", "va_spending", "elderly_population", F.lit(note).alias("note"))
    )


def state_spending(state_mart: DataFrame) -> DataFrame:
    """Every funded state's population and spending, largest spending first."""
    return (
        state_mart.filter(_funded())
        .orderBy(F.col("va_spending").desc(), _by_name())
        .select("state_name", "total_population", "elderly_population", "va_spending",
                PER_ELD, "counties_with_spending")
    )


def top_spending_summary(state_mart: DataFrame, limit: int = 5) -> DataFrame:
    """The states with the largest total spending, funded or not."""
    return (
        state_mart.orderBy(F.col("va_spending").desc(), _by_name())
        .limit(limit)
        .select(
            "state_name", F.col("va_spending").alias("total_va_spending"),
            F.col("total_population").alias("population"),
            F.col("elderly_population").alias("seniors"),
            F.col(PER_ELD).alias("spending_per_senior"),
            F.col("counties_with_spending").alias("counties"),
        )
    )


def per_elderly_spending_rank(state_mart: DataFrame, min_elderly: int = 100_000) -> DataFrame:
    """States with many elderly residents ranked by spending per elderly."""
    by_rate = Window.orderBy(F.col(PER_ELD).desc_nulls_last())
    return (
        state_mart.filter(F.col("elderly_population") > min_elderly)
        .select("state_name", "elderly_population", PER_ELD,
                F.rank().over(by_rate).cast("int").alias("spending_rank"))
    )


def top_per_elderly_states(state_mart: DataFrame, limit: int = 15) -> DataFrame:
    """Dashboard list of states with the highest spending per elderly resident."""
    return (
        state_mart.orderBy(F.col(PER_ELD).desc_nulls_last(), _by_name())
        .limit(limit)
        .select("state_name", "total_population", "elderly_population", "va_spending", PER_ELD)
    )
