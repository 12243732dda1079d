"""Trend, diversity, efficiency, cost and county-level measures.

These extend the report catalogue with the measures the project describes:
year-on-year trends, procedure diversity, supply bands, cost concentration,
a county profile joining every feed, an access score and a spending
forecast.  All reduce the large utilization input by aggregation before any
join, and windows run only over already-aggregated, geography- or
code-bounded rows (states, counties, procedure codes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregap.functions.numeric import ratio


def _with_previous(df: DataFrame, keys: list[str], year: str, value: str) -> DataFrame:
    """Attach the value of the same keys one year earlier, when that row exists."""
    order = Window.partitionBy(*keys).orderBy(year)
    prev_year = F.lag(year).over(order)
    prev_value = F.lag(value).over(order)
    return df.withColumn("_prior", F.when(prev_year == F.col(year) - 1, prev_value))


def spending_trend(spending: DataFrame) -> DataFrame:
    """Per state and fiscal year: total spending, change and percent change."""
    totals = spending.groupBy("state", "fiscal_year").agg(
        F.sum("expenditure_amount").alias("total_spending")
    )
    withp = _with_previous(totals, ["state"], "fiscal_year", "total_spending")
    change = F.col("total_spending") - F.col("_prior")
    return withp.select(
        "state", "fiscal_year", "total_spending",
        change.alias("change"),
        ratio(change * 100, F.col("_prior")).alias("pct_change"),
    )


def line_classes(utilization: DataFrame, ruca: DataFrame) -> DataFrame:
    """Each utilization line with each distinct class of its ZIP, else Unknown."""
    classes = (
        ruca.filter(F.col("zip_code").isNotNull())
        .select(F.col("zip_code").alias("_zip"), F.col("classification").alias("_class"))
        .distinct()
    )
    joined = utilization.join(classes, utilization["zip_code"] == classes["_zip"], "left")
    return joined.withColumn("classification", F.coalesce(F.col("_class"), F.lit("Unknown")))


def access_trend(utilization: DataFrame, ruca: DataFrame) -> DataFrame:
    """Per state, class and data year: distinct providers and the yearly change."""
    counts = (
        line_classes(utilization, ruca)
        .groupBy("state", "classification", "year")
        .agg(F.count_distinct("npi").alias("providers"))
    )
    withp = _with_previous(counts, ["state", "classification"], "year", "providers")
    return withp.select(
        "state", "classification", "year", "providers",
        (F.col("providers") - F.col("_prior")).cast("long").alias("change"),
    )


def service_diversity(provider_mart: DataFrame) -> DataFrame:
    """Distinct procedures per base-10 logarithm of (services + 1), per row."""
    svc = F.col("total_services")
    return provider_mart.select(
        "npi", "provider_name", "state", "zip_code", "ruca_classification",
        F.when(svc > 0, F.col("unique_procedures") / F.log10(svc.cast("double") + 1))
        .alias("service_diversity"),
    )


def network_efficiency(provider_mart: DataFrame) -> DataFrame:
    """Beneficiaries per provider per class, banded by supply."""
    r = ratio("beneficiaries", "providers")
    return (
        provider_mart.groupBy("ruca_classification")
        .agg(
            F.count_distinct("npi").alias("providers"),
            F.sum("unique_beneficiaries").alias("beneficiaries"),
        )
        .select(
            "ruca_classification", "providers", "beneficiaries",
            r.alias("beneficiaries_per_provider"),
            F.when(r < 50, "Oversupplied").when(r <= 100, "Well-balanced")
            .when(r > 100, "Undersupplied").alias("efficiency"),
        )
    )


def service_cost_concentration(utilization: DataFrame) -> DataFrame:
    """Allowed cost per procedure code, its share and the running share.

    Codes come from a bounded code list, so after the grouped sum the ranking
    window runs over one row per code.
    """
    cost = F.col("service_count").cast("double") * F.col("allowed_amount")
    per_code = utilization.groupBy("hcpcs_code").agg(
        F.coalesce(F.sum(cost), F.lit(0.0)).alias("total_cost")
    )
    ranked = Window.orderBy(F.col("total_cost").desc(), F.col("hcpcs_code").asc_nulls_last())
    everything = Window.partitionBy()
    running = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = ratio(F.col("total_cost"), F.sum("total_cost").over(everything))
    return (
        per_code.withColumn("cost_share", share)
        .select(
            "hcpcs_code", "total_cost",
            F.row_number().over(ranked).cast("int").alias("cost_rank"),
            "cost_share",
            F.when(F.col("cost_share").isNotNull(), F.sum("cost_share").over(running))
            .alias("cumulative_share"),
        )
    )


def approx_providers_by_state(utilization: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and an approximate distinct provider count per state.

    HyperLogLog++ keeps a fixed-size sketch per state and partition, so the
    shuffle carries sketches, not provider ids; ``rsd`` 0.01 keeps estimates
    well within 5%.
    """
    return utilization.groupBy("state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("npi", rsd).cast("long").alias("approx_providers"),
    )


# More rural classes first when breaking a tie for a county's commonest class.
RURALITY_RANK = {"Rural": 0, "Small Town": 1, "Micropolitan": 2, "Metropolitan": 3, "Unknown": 4}


def _rurality_rank(c: F.Column) -> F.Column:
    expr = None
    for name, rank in RURALITY_RANK.items():
        expr = F.when(c == name, rank) if expr is None else expr.when(c == name, rank)
    return expr.otherwise(len(RURALITY_RANK))


def county_name_key(c: F.Column) -> F.Column:
    """County names without case, edge spaces or a trailing ' County'."""
    return F.regexp_replace(F.lower(F.trim(c)), r"\s+county$", "")


def dominant_class(ruca: DataFrame, zip_geo: DataFrame) -> DataFrame:
    """Per county, the commonest class among its ZIP rows (ties to the more rural)."""
    placed = ruca.join(zip_geo.select("zip_code", "county_fips"), "zip_code")
    counts = placed.groupBy("county_fips", "classification").agg(F.count(F.lit(1)).alias("_n"))
    best = F.max(F.struct(
        F.col("_n"), (-_rurality_rank(F.col("classification"))).alias("_r"),
        F.col("classification"),
    ))
    return counts.groupBy("county_fips").agg(best.alias("_b")).select(
        "county_fips", F.col("_b.classification").alias("dominant_class")
    )


def spending_by_county(spending: DataFrame, population: DataFrame) -> DataFrame:
    """``county_fips`` and the sum of its spending records as ``va_spending``.

    A record belongs to the county of its code.  One without a code belongs to
    the county of its name (compared without case or the ' County' suffix), if
    only one county of the state has that name; else it is left out, so that no
    record ever counts for two counties.
    """
    name = county_name_key(F.col("county_name")).alias("_name")
    named = population.groupBy(F.col("state_name").alias("state"), name).agg(
        F.min("county_fips").alias("_only"), F.max("county_fips").alias("_last")
    ).where("_only = _last").drop("_last")
    return (
        spending.groupBy("state", name, "county_fips").agg(F.sum("expenditure_amount").alias("va_spending"))
        .join(named, ["state", "_name"], "left")
        .groupBy(F.coalesce("county_fips", "_only").alias("county_fips"))
        .agg(F.sum("va_spending").alias("va_spending"))
    )


def county_profile(population: DataFrame, facilities: DataFrame, utilization: DataFrame,
                   ruca: DataFrame, spending: DataFrame, zip_geo: DataFrame) -> DataFrame:
    """One row per county joining every feed, aggregated to the county first.

    Providers and utilization spending are placed by ZIP; veterans' spending
    by ``spending_by_county``, summed over all fiscal years.
    """
    geo = zip_geo.select("zip_code", "county_fips")
    fac = (
        facilities.join(geo, "zip_code").groupBy("county_fips")
        .agg(F.count(F.lit(1)).alias("facilities"))
    )
    util = (
        utilization.join(geo, "zip_code")
        .groupBy("county_fips")
        .agg(
            F.count_distinct("npi").alias("providers"),
            F.sum("beneficiary_count").cast("long").alias("beneficiaries"),
            F.sum(F.col("service_count").cast("double") * F.col("allowed_amount"))
            .alias("medicare_spending"),
        )
    )
    counties = population.select(
        "county_fips", "state_fips", "state_name", "county_name", "population_total", "population_65plus",
    )
    joined = (
        counties.join(dominant_class(ruca, zip_geo), "county_fips", "left")
        .join(fac, "county_fips", "left")
        .join(util, "county_fips", "left")
        .join(spending_by_county(spending, population), "county_fips", "left")
    )
    va_amt = F.coalesce(F.col("va_spending"), F.lit(0.0))
    med_amt = F.coalesce(F.col("medicare_spending"), F.lit(0.0))
    providers = F.coalesce(F.col("providers"), F.lit(0)).cast("long")
    return joined.select(
        "county_fips", "state_fips", "state_name", "county_name", "population_total",
        "population_65plus",
        F.coalesce(F.col("dominant_class"), F.lit("Unknown")).alias("dominant_class"),
        F.coalesce(F.col("facilities"), F.lit(0)).cast("long").alias("facilities"),
        providers.alias("providers"),
        F.coalesce(F.col("beneficiaries"), F.lit(0)).cast("long").alias("beneficiaries"),
        va_amt.alias("va_spending"),
        med_amt.alias("medicare_spending"),
        ratio(F.col("beneficiaries"), providers).alias("beneficiaries_per_provider"),
        ratio(va_amt + med_amt, F.col("population_total")).alias("spending_per_head"),
        ratio(F.coalesce(F.col("facilities"), F.lit(0)) * 100_000, F.col("population_total"))
        .alias("facilities_per_100k"),
    )


def spending_by_rurality(profile: DataFrame) -> DataFrame:
    """Veterans' and utilization spending per head by dominant county class."""
    return (
        profile.groupBy("dominant_class")
        .agg(
            F.count(F.lit(1)).alias("counties"),
            F.sum("population_total").cast("long").alias("population"),
            F.sum("va_spending").alias("va_spending"),
            F.sum("medicare_spending").alias("medicare_spending"),
        )
        .select(
            "dominant_class", "counties", "population", "va_spending", "medicare_spending",
            ratio("va_spending", "population").alias("va_spending_per_head"),
            ratio("medicare_spending", "population").alias("medicare_spending_per_head"),
        )
    )


def access_score(county_mart: DataFrame, utilization: DataFrame, zip_geo: DataFrame,
                 nearest: DataFrame) -> DataFrame:
    """0-100 score per county from provider supply and closeness to a facility.

    Each input is a percent rank over the scored counties (one window over
    one row per county); the score is their mean, tiered by thirds.
    """
    geo = zip_geo.select("zip_code", "county_fips")
    providers = (
        utilization.select("zip_code", "npi").join(geo, "zip_code")
        .groupBy("county_fips").agg(F.count_distinct("npi").alias("_p"))
    )
    distance = (
        nearest.join(geo, "zip_code").groupBy("county_fips")
        .agg(F.avg("distance_miles").alias("mean_distance"))
    )
    counties = (
        county_mart.filter(F.col("population_65plus") > 0)
        .select("county_fips", "population_65plus")
        .join(providers, "county_fips", "left")
        .join(distance, "county_fips")
        .withColumn(
            "provider_rate",
            F.coalesce(F.col("_p"), F.lit(0)).cast("double") * 1000 / F.col("population_65plus"),
        )
    )
    by_rate = Window.orderBy("provider_rate")
    by_closeness = Window.orderBy(F.col("mean_distance").desc())
    score = 100 * (F.percent_rank().over(by_rate) + F.percent_rank().over(by_closeness)) / 2
    scored = counties.withColumn("access_score", score)
    return scored.select(
        "county_fips", "provider_rate", "mean_distance", "access_score",
        F.when(F.col("access_score") < 100 / 3, "Low Access")
        .when(F.col("access_score") < 200 / 3, "Medium Access")
        .otherwise("High Access").alias("access_tier"),
    )


def spending_forecast(spending: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast each state's yearly spending ``horizon`` years past its last year.

    A least-squares line through the state's yearly totals (Spark's built-in
    ``regr_slope`` and ``regr_intercept`` aggregates); a state with one year
    of history keeps that total flat.
    """
    yearly = spending.groupBy("state", "fiscal_year").agg(
        F.sum("expenditure_amount").alias("total")
    ).filter(F.col("total").isNotNull())
    fit = yearly.groupBy("state").agg(
        F.regr_slope("total", "fiscal_year").alias("slope"),
        F.regr_intercept("total", "fiscal_year").alias("intercept"),
        F.max("fiscal_year").alias("last_year"),
        F.max_by("total", "fiscal_year").alias("last_total"),
        F.count(F.lit(1)).alias("years_of_history"),
    )
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    return fit.select("*", ahead).select(
        "state",
        (F.col("last_year") + F.col("step")).cast("int").alias("fiscal_year"),
        F.when(F.col("slope").isNull(), F.col("last_total"))
        .otherwise(F.col("intercept") + F.col("slope") * (F.col("last_year") + F.col("step")))
        .alias("forecast_spending"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("yearly_change"),
        "years_of_history",
    )


def restatement_impact(staged_lines: DataFrame) -> DataFrame:
    """Per data year, what re-delivered lines changed against the first delivery.

    For each line key (provider, procedure, year, state, ZIP) the first
    delivered line (earliest landing) and the current line (latest landing,
    ties as in ``latest_utilization_lines``) are found in one aggregation;
    the year's totals of both and the number of keys whose line was revised
    follow from a second, per-year aggregation.
    """
    from caregap.operators.dedup import LINE_KEY

    cost = F.col("service_count").cast("double") * F.col("allowed_amount")
    ranked = F.struct("landed_at", "service_count", "submitted_charge", "allowed_amount",
                      cost.alias("cost"))
    first_ranked = F.struct("landed_at", (-F.col("service_count")).alias("neg_services"),
                            (-F.col("submitted_charge")).alias("neg_charge"),
                            (-F.col("allowed_amount")).alias("neg_allowed"),
                            F.col("service_count"), cost.alias("cost"))
    per_key = staged_lines.groupBy(*LINE_KEY).agg(
        F.max(ranked).alias("cur"), F.min(first_ranked).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    revised = F.col("cur.landed_at") > F.col("first.landed_at")
    return per_key.groupBy("year").agg(
        F.sum("deliveries").alias("lines_delivered"),
        F.count(F.lit(1)).alias("current_lines"),
        F.count_if(revised).alias("revised_lines"),
        F.sum("first.service_count").alias("first_services"),
        F.sum("cur.service_count").alias("current_services"),
        F.sum("first.cost").alias("first_allowed_cost"),
        F.sum("cur.cost").alias("current_allowed_cost"),
    ).select(
        "year", "lines_delivered", "current_lines", "revised_lines", "first_services",
        "current_services",
        (F.col("current_services") - F.col("first_services")).alias("services_change"),
        "first_allowed_cost", "current_allowed_cost",
        (F.col("current_allowed_cost") - F.col("first_allowed_cost")).alias("allowed_cost_change"),
    )


def provider_year_changes(current_lines: DataFrame) -> DataFrame:
    """Per provider and data year: services, beneficiaries and the yearly change.

    Built on the current lines (one per provider, procedure, year and place,
    restatements resolved), so a restated year is counted once.  The yearly
    comparison is a window per provider over at most a handful of data years.
    """
    per_year = current_lines.groupBy("npi", "year").agg(
        F.sum("service_count").cast("long").alias("services"),
        F.sum("beneficiary_count").cast("long").alias("beneficiaries"),
        F.count(F.lit(1)).alias("lines"),
    )
    order = Window.partitionBy("npi").orderBy("year")
    consecutive = F.lag("year").over(order) == F.col("year") - 1
    return per_year.select(
        "npi", "year", "lines", "services", "beneficiaries",
        F.when(consecutive, F.col("services") - F.lag("services").over(order))
        .alias("services_change"),
        F.when(consecutive, F.col("beneficiaries") - F.lag("beneficiaries").over(order))
        .alias("beneficiaries_change"),
    )


def provider_charge_index(current_lines: DataFrame) -> DataFrame:
    """Each provider's charges against the usual charges for the same procedures.

    A procedure's usual charge in a year is its mean over all services, so a
    provider with a costly mix of procedures but ordinary prices has an index of
    1.  Lines are summed per provider, procedure and year before they meet the
    usual charges, which are one row per procedure and year.
    """
    charge = F.col("service_count") * F.col("submitted_charge")
    per_procedure = current_lines.groupBy("npi", "hcpcs_code", "year").agg(
        F.coalesce(F.sum("service_count"), F.lit(0)).alias("services"),
        F.coalesce(F.sum(charge), F.lit(0.0)).alias("charges"),
    )
    usual = per_procedure.groupBy(F.col("hcpcs_code").alias("_code"), F.col("year").alias("_year")).agg(
        F.coalesce(ratio(F.sum("charges"), F.sum("services")), F.lit(0.0)).alias("_usual"))
    priced = per_procedure.join(
        usual, F.col("hcpcs_code").eqNullSafe(F.col("_code")) & F.col("year").eqNullSafe(F.col("_year")))
    return priced.groupBy("npi").agg(
        F.sum("services").alias("services"),
        F.count_distinct("hcpcs_code").alias("procedures"),
        F.sum("charges").alias("total_charges"),
        F.sum(F.col("services") * F.col("_usual")).alias("expected_charges"),
    ).withColumn("charge_index", ratio(F.col("total_charges"), F.col("expected_charges")))
