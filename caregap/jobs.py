"""Runnable jobs: each takes a Spark session and a landing folder of feeds.

A job opens the feeds of ``data_dir`` (``<table>.parquet`` files), plans the
staging tables and marts it needs, and returns the report as a lazy
DataFrame; nothing is computed until the caller acts on it.  Jobs that
write (exports, warehouse refreshes) write under a fresh folder of the
session's shared checkpoint location.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregap.config import DEFAULT_AS_OF, new_run_folder
from caregap.operators import marts as M
from caregap.operators import staging as S
from caregap.operators.dedup import latest_lines, merge_new_deliveries
from caregap.operators.drift import delivery_drift
from caregap.operators.geo import nearest_facility
from caregap.operators.quality import quality_report, split_lines
from caregap.plans import access, catchment, charges, coverage, metrics, network, prediction, spending
from caregap.plans.adhoc import STATE_SCORECARD, adhoc_sql, sql_over_layers
from caregap.sources import readers as R
from caregap.plans import layers as L
from caregap.plans.specialties import infer_specialties
from caregap.plans.star import build_star_schema
from caregap.plans.upkeep import maintain_zip_mart
from caregap.sources.feeds import Feeds
from caregap.sources.writers import export_csv, replace_table

AS_OF = DEFAULT_AS_OF


class _Context:
    """Feeds, staging and marts of one landing folder, planned lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=AS_OF):
        self.spark = spark
        self.feeds = Feeds.from_folder(spark, data_dir)
        self.as_of = as_of
        self.staged = L.stage_all(self.feeds, as_of)
        self.marts = L.build_marts(self.staged, lambda: self.feeds.zip_geo, as_of)

    @property
    def utilization_literal(self) -> DataFrame:
        return S.stage_utilization_literal(self.feeds.provider_lines, self.as_of)

    @property
    def population_literal(self) -> DataFrame:
        return S.stage_population_literal(self.feeds.county_population, self.as_of)


def _written(spark: SparkSession, df: DataFrame, table: str,
             partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a staging or mart table under a fresh warehouse folder, replacing
    any previous table at that path, and return it as written."""
    return replace_table(df, f"{new_run_folder(spark, 'warehouse')}/{table}", partition_by)


# Staging --------------------------------------------------------------------

def stage_facilities_job(spark, data_dir):
    """Staged facilities, written as the staging facilities table."""
    return _written(spark, _Context(spark, data_dir).staged.facilities, "staging/facilities")


def stage_ruca_job(spark, data_dir):
    """Staged rurality codes per ZIP with their class, written as a staging table."""
    return _written(spark, _Context(spark, data_dir).staged.ruca, "staging/rural_urban_codes")


def stage_population_job(spark, data_dir):
    """Staged county population with five-digit codes and 65+ estimates, written out."""
    return _written(spark, _Context(spark, data_dir).staged.population, "staging/population")


def stage_population_literal_job(spark, data_dir):
    """County population staged with the raw state and county codes."""
    return _Context(spark, data_dir).population_literal


def stage_utilization_job(spark, data_dir):
    """Staged utilization lines with clean ids, names, states and ZIPs, written out."""
    return _written(spark, _Context(spark, data_dir).staged.utilization,
                    "staging/medicare_utilization", ("year",))


def stage_utilization_literal_job(spark, data_dir):
    """Utilization lines staged with identifiers as delivered and a constant year."""
    return _Context(spark, data_dir).utilization_literal


def stage_spending_job(spark, data_dir):
    """Staged spending records with canonical state names, written as a staging table."""
    return _written(spark, _Context(spark, data_dir).staged.spending, "staging/va_spending")


# Marts ----------------------------------------------------------------------

def provider_network_summary_job(spark, data_dir):
    """County mart, written as an analytics table."""
    return _written(spark, _Context(spark, data_dir).marts.county, "analytics/provider_network_summary")


def provider_network_summary_literal_job(spark, data_dir):
    """County mart whose facility count matches state name to facility state."""
    c = _Context(spark, data_dir)
    return M.provider_network_summary_literal(c.staged.population, c.staged.facilities, c.as_of)


def rural_access_gaps_job(spark, data_dir):
    """ZIP mart, written as an analytics table."""
    return _written(spark, _Context(spark, data_dir).marts.zip, "analytics/rural_access_gaps")


def provider_service_patterns_job(spark, data_dir):
    """Provider mart, written as an analytics table."""
    return _written(spark, _Context(spark, data_dir).marts.provider, "analytics/provider_service_patterns")


def spending_by_region_job(spark, data_dir):
    """State mart, written as an analytics table."""
    return _written(spark, _Context(spark, data_dir).marts.state, "analytics/spending_by_region")


# Rural access reports ------------------------------------------------------

def high_priority_zips_job(spark, data_dir):
    """High-priority ZIPs with the most beneficiaries."""
    return access.high_priority_zips(_Context(spark, data_dir).marts.zip)


def rural_access_by_state_job(spark, data_dir):
    """Per state, rural and small-town ZIP rows, high-priority areas and ratios."""
    return access.rural_access_by_state(_Context(spark, data_dir).marts.zip)


def access_by_rurality_job(spark, data_dir):
    """ZIPs, providers, beneficiaries and ratios per class, most rural first."""
    return access.access_by_rurality(_Context(spark, data_dir).marts.zip)


def zero_provider_zips_job(spark, data_dir):
    """ZIPs with beneficiaries but no provider, most beneficiaries first."""
    return access.zero_provider_zips(_Context(spark, data_dir).marts.zip)


def rural_urban_disparity_job(spark, data_dir):
    """Provider supply for rural/small-town, micropolitan and metropolitan ZIPs."""
    return access.rural_urban_disparity(_Context(spark, data_dir).marts.zip)


def underserved_counties_job(spark, data_dir):
    """Counties with the most elderly whose rural ZIPs have few providers."""
    c = _Context(spark, data_dir)
    return access.underserved_counties(c.marts.zip, c.staged.population, c.feeds.zip_geo)


def underserved_counties_literal_job(spark, data_dir):
    """Underserved counties matching the ZIP text's first five characters to a county code."""
    c = _Context(spark, data_dir)
    return access.underserved_counties_literal(c.marts.zip, c.population_literal)


def rural_snapshot_job(spark, data_dir):
    """Per state, rural ZIP rows and their mean provider count."""
    return access.rural_snapshot(_Context(spark, data_dir).marts.zip)


def export_underserved_zips_job(spark, data_dir):
    """The underserved-ZIP report, exported as one ordered CSV file."""
    report = access.underserved_zips(_Context(spark, data_dir).marts.zip)
    return export_csv(report, new_run_folder(spark, "export_underserved_zips"))


def export_underserved_zips_literal_job(spark, data_dir):
    """The underserved-ZIP export with the one-provider divisor guard."""
    report = access.underserved_zips(_Context(spark, data_dir).marts.zip,
                                     min_providers_for_ratio=2)
    return export_csv(report, new_run_folder(spark, "export_underserved_zips_literal"))


def rural_kpis_job(spark, data_dir):
    """Four headline rural figures as (metric, value) rows, from one scan."""
    return access.rural_kpis(_Context(spark, data_dir).marts.zip)


def underserved_by_state_job(spark, data_dir):
    """States with the most beneficiaries in high-priority ZIPs."""
    return access.underserved_by_state(_Context(spark, data_dir).marts.zip)


def high_need_zips_job(spark, data_dir):
    """Dashboard list of high-priority ZIPs with the most beneficiaries."""
    return access.high_need_zips(_Context(spark, data_dir).marts.zip)


def tier_counts_by_state_job(spark, data_dir):
    """ZIP rows per state and priority tier, for a stacked bar chart."""
    return access.tier_counts_by_state(_Context(spark, data_dir).marts.zip)


# Provider network reports --------------------------------------------------

def facility_density_job(spark, data_dir):
    """Counties with many elderly residents, by facilities per 100,000 elderly."""
    return network.facility_density(_Context(spark, data_dir).marts.county)


def largest_elderly_counties_job(spark, data_dir):
    """The counties with the largest population aged 65 and over."""
    return network.largest_elderly_counties(_Context(spark, data_dir).marts.county)


def service_mix_by_area_job(spark, data_dir):
    """Per state and class: providers and their mean procedures, patients, services."""
    return network.service_mix_by_area(_Context(spark, data_dir).marts.provider)


def high_volume_providers_job(spark, data_dir):
    """Provider rows with the most services."""
    return network.high_volume_providers(_Context(spark, data_dir).marts.provider)


def rural_providers_by_state_job(spark, data_dir):
    """States with more than ``min_providers`` rural providers."""
    return network.rural_providers_by_state(_Context(spark, data_dir).marts.provider)


def provider_concentration_job(spark, data_dir):
    """How unevenly providers spread over ZIPs, for the states with most providers."""
    return network.provider_concentration(_Context(spark, data_dir).marts.provider)


def county_provider_gaps_job(spark, data_dir):
    """Counties with many elderly and fewer than ``max_rate`` providers per 1,000."""
    c = _Context(spark, data_dir)
    return network.county_provider_gaps(c.marts.county, c.staged.utilization, c.feeds.zip_geo)


def county_provider_gaps_literal_job(spark, data_dir):
    """County gaps matching the county's state code to the provider's state text."""
    c = _Context(spark, data_dir)
    return network.county_provider_gaps_literal(c.marts.county, c.utilization_literal)


def market_saturation_job(spark, data_dir):
    """Beneficiaries per provider for each class, with a supply status."""
    return network.market_saturation(_Context(spark, data_dir).marts.provider)


def provider_clustering_job(spark, data_dir):
    """The states with the most providers, with ZIPs served and density ratios."""
    return network.provider_clustering(_Context(spark, data_dir).marts.provider)


def facility_coverage_by_state_job(spark, data_dir):
    """States with facilities, by facilities per 100,000 elderly residents."""
    return network.facility_coverage_by_state(_Context(spark, data_dir).marts.county)


def multi_state_providers_job(spark, data_dir):
    """Providers appearing under more than one state, widest spread first."""
    return network.multi_state_providers(_Context(spark, data_dir).marts.provider)


def export_county_network_job(spark, data_dir):
    """Counties with many elderly residents, exported as one ordered CSV file."""
    report = network.county_network(_Context(spark, data_dir).marts.county)
    return export_csv(report, new_run_folder(spark, "export_county_network"))


def state_population_rollup_job(spark, data_dir):
    """The most populous states: counties, population, seniors and facilities."""
    return network.state_population_rollup(_Context(spark, data_dir).marts.county)


def patients_by_rurality_job(spark, data_dir):
    """Providers and mean patients per provider row for each class."""
    return network.patients_by_rurality(_Context(spark, data_dir).marts.provider)


def rurality_overview_job(spark, data_dir):
    """Dashboard table of providers, beneficiaries and mean charge per class."""
    return network.rurality_overview(_Context(spark, data_dir).marts.provider)


# Spending reports ------------------------------------------------------------

def spending_per_capita_job(spark, data_dir):
    """Funded states with the highest spending per elderly resident."""
    return spending.spending_per_capita(_Context(spark, data_dir).marts.state)


def top_spending_states_job(spark, data_dir):
    """Funded states with the largest spending and their competition rank."""
    return spending.top_spending_states(_Context(spark, data_dir).marts.state)


def spending_efficiency_job(spark, data_dir):
    """Funded states: spending per utilization provider and a category."""
    c = _Context(spark, data_dir)
    return spending.spending_efficiency(c.marts.state, c.staged.utilization, c.feeds.state_dim)


def spending_efficiency_literal_job(spark, data_dir):
    """Spending efficiency matching state name to the provider state text."""
    c = _Context(spark, data_dir)
    return spending.spending_efficiency_literal(c.marts.state, c.utilization_literal)


def charges_by_rurality_job(spark, data_dir):
    """Mean charge, volumes and estimated total charges per class."""
    return spending.charges_by_rurality(_Context(spark, data_dir).marts.provider)


def high_cost_providers_job(spark, data_dir):
    """High-volume provider rows with the highest mean charge."""
    return spending.high_cost_providers(_Context(spark, data_dir).marts.provider)


def charge_dispersion_job(spark, data_dir):
    """Spread of mean provider charges per state with enough providers."""
    return spending.charge_dispersion(_Context(spark, data_dir).marts.provider)


def va_vs_medicare_job(spark, data_dir):
    """Funded states' spending beside utilization services and mean charge."""
    c = _Context(spark, data_dir)
    return spending.va_vs_medicare(c.marts.state, c.marts.provider, c.feeds.state_dim)


def va_vs_medicare_literal_job(spark, data_dir):
    """Spending beside utilization, matching state name to provider state text."""
    c = _Context(spark, data_dir)
    return spending.va_vs_medicare_literal(c.marts.state, c.marts.provider)


def spending_vs_national_job(spark, data_dir):
    """Funded states against the mean spending per elderly over all states."""
    return spending.spending_vs_national(_Context(spark, data_dir).marts.state)


def rural_charge_premium_job(spark, data_dir):
    """Mean charge in rural/small-town areas against all others, and the gap."""
    return spending.rural_charge_premium(_Context(spark, data_dir).marts.provider)


def spending_kpis_job(spark, data_dir):
    """Five headline spending and utilization figures as (metric, value, unit)."""
    c = _Context(spark, data_dir)
    return spending.spending_kpis(c.marts.state, c.marts.provider)


def spending_snapshot_job(spark, data_dir):
    """The funded states with the largest spending, with a constant note."""
    return spending.spending_snapshot(_Context(spark, data_dir).marts.state)


def export_state_spending_job(spark, data_dir):
    """Funded states' population and spending, exported as one ordered CSV file."""
    report = spending.state_spending(_Context(spark, data_dir).marts.state)
    return export_csv(report, new_run_folder(spark, "export_state_spending"))


def top_spending_summary_job(spark, data_dir):
    """The states with the largest total spending, funded or not."""
    return spending.top_spending_summary(_Context(spark, data_dir).marts.state)


def per_elderly_spending_rank_job(spark, data_dir):
    """States with many elderly residents ranked by spending per elderly."""
    return spending.per_elderly_spending_rank(_Context(spark, data_dir).marts.state)


def top_per_elderly_states_job(spark, data_dir):
    """Dashboard list of states with the highest spending per elderly resident."""
    return spending.top_per_elderly_states(_Context(spark, data_dir).marts.state)


# Warehouse layers --------------------------------------------------------------

def refresh_layers_job(spark, data_dir, warehouse=None):
    """Full refresh of raw, staging and mart tables with their row counts."""
    feeds = Feeds.from_folder(spark, data_dir)
    return L.refresh_layers(spark, feeds, warehouse or new_run_folder(spark, "warehouse"), AS_OF)


def load_raw_layer_job(spark, data_dir):
    """Raw tables of the five feeds, stamped with the load date, with row counts."""
    feeds = Feeds.from_folder(spark, data_dir)
    raw = L.load_raw_layer(feeds, new_run_folder(spark, "warehouse"), AS_OF)
    return L.row_counts(spark, raw)


def build_staging_layer_job(spark, data_dir):
    """Staging tables rebuilt from a fresh raw layer, with row counts."""
    feeds = Feeds.from_folder(spark, data_dir)
    warehouse = new_run_folder(spark, "warehouse")
    raw = L.load_raw_layer(feeds, warehouse, AS_OF)
    staging = L.build_staging_layer(raw, feeds.state_dim, warehouse, AS_OF)
    return L.row_counts(spark, staging)


def build_marts_layer_job(spark, data_dir):
    """Mart tables rebuilt from fresh raw and staging layers, with row counts."""
    feeds = Feeds.from_folder(spark, data_dir)
    warehouse = new_run_folder(spark, "warehouse")
    raw = L.load_raw_layer(feeds, warehouse, AS_OF)
    staging = L.build_staging_layer(raw, feeds.state_dim, warehouse, AS_OF)
    marts = L.build_marts_layer(staging, feeds.zip_geo, warehouse, AS_OF)
    return L.row_counts(spark, marts)


def table_row_counts_job(spark, data_dir):
    """Row count of each feed table of the folder."""
    from caregap.sources.feeds import FEED_NAMES
    return L.table_row_counts(spark, data_dir, FEED_NAMES)


# Identifier standardisation over the feeds' distinct raw values ------------------

def normalize_npi_job(spark, data_dir):
    """Each distinct raw provider id with its ten-digit form."""
    from caregap.functions.codes import normalize_npi
    raw = Feeds.from_folder(spark, data_dir).provider_lines.select(
        F.col("Rndrng_NPI").alias("raw_npi")
    ).filter(F.col("raw_npi").isNotNull()).distinct()
    return raw.select("raw_npi", normalize_npi("raw_npi").alias("npi"))


def normalize_zip_job(spark, data_dir):
    """Each distinct raw ZIP text of the feeds with its five-digit form."""
    from caregap.functions.codes import normalize_zip
    f = Feeds.from_folder(spark, data_dir)
    raw = (
        f.provider_lines.select(F.col("Rndrng_Prvdr_Zip5").alias("raw_zip"))
        .unionByName(f.ruca_zips.select(F.col("ZIP_CODE").alias("raw_zip")))
        .unionByName(f.facility_features.select(F.col("attributes.Zip").alias("raw_zip")))
        .filter(F.col("raw_zip").isNotNull())
        .distinct()
    )
    return raw.select("raw_zip", normalize_zip("raw_zip").alias("zip_code"))


def compose_fips_job(spark, data_dir):
    """Each distinct (state, county) code pair with its five-digit county code."""
    from caregap.functions.codes import compose_fips
    pairs = Feeds.from_folder(spark, data_dir).county_population.select(
        F.col("STATE").alias("state_code"), F.col("COUNTY").alias("county_code")
    ).distinct()
    return pairs.select("state_code", "county_code",
                        compose_fips("state_code", "county_code").alias("fips"))


def ruca_category_job(spark, data_dir):
    """Each distinct primary rurality code with its four-class category."""
    from caregap.functions.codes import ruca_category
    codes = Feeds.from_folder(spark, data_dir).ruca_zips.select(
        F.col("RUCA1").alias("ruca_code")
    ).distinct()
    return codes.select("ruca_code", ruca_category("ruca_code").alias("category"))


def ruca_detail_job(spark, data_dir):
    """Each distinct primary rurality code with its commuting label."""
    from caregap.functions.codes import ruca_detail
    codes = Feeds.from_folder(spark, data_dir).ruca_zips.select(
        F.col("RUCA1").alias("ruca_code")
    ).distinct()
    return codes.select("ruca_code", ruca_detail("ruca_code").alias("label"))


# Feed handling ------------------------------------------------------------------

def keep_utilization_columns_job(spark, data_dir):
    """The utilization feed trimmed to the allow-listed columns."""
    return R.keep_utilization_columns(Feeds.from_folder(spark, data_dir).provider_lines)


def read_facility_features_job(spark, data_dir):
    """Facility features flattened to one row per facility."""
    return R.flatten_facility_features(Feeds.from_folder(spark, data_dir).facility_features, AS_OF)


def latest_utilization_lines_job(spark, data_dir, warehouse=None):
    """Current utilization lines; files merged into ``warehouse`` before are not merged again."""
    lines = Feeds.from_folder(spark, data_dir).provider_lines
    staged = S.stage_utilization(lines, AS_OF, keep=("landed_at", "source_file"))
    return merge_new_deliveries(spark, warehouse or new_run_folder(spark, "warehouse"), staged)


def quarantine_utilization_job(spark, data_dir, warehouse=None):
    """Lines that break a quality rule, with their reasons; both parts are written as tables."""
    f = Feeds.from_folder(spark, data_dir)
    folder = f"{warehouse or new_run_folder(spark, 'warehouse')}/staging"
    judged = replace_table(split_lines(f.provider_lines, f.zip_geo, f.state_dim),
                           f"{new_run_folder(spark, 'judged_lines')}/lines")
    replace_table(judged.where("size(reasons) = 0").drop("reasons"), f"{folder}/accepted_lines")
    return replace_table(judged.where("size(reasons) > 0"), f"{folder}/quarantined_lines").select(
        "Rndrng_NPI", "HCPCS_Cd", "Rndrng_Prvdr_State_Abrvtn", "Rndrng_Prvdr_Zip5", "source_file",
        "landed_at", "reasons")


def quality_report_job(spark, data_dir):
    """Rule violations per feed: null keys, repeats, bad codes, unmatched keys."""
    f = Feeds.from_folder(spark, data_dir)
    return quality_report(f.provider_lines, f.ruca_zips, f.county_population, f.county_spending,
                          f.facility_features, f.zip_geo, f.state_dim)


# Text the analyst types in the ad hoc SQL job: lines per delivered file.
ADHOC_STATEMENT = (
    "SELECT source_file, count(*) AS line_count, count(DISTINCT Rndrng_NPI) AS raw_provider_ids "
    "FROM provider_lines GROUP BY source_file"
)


def adhoc_sql_job(spark, data_dir):
    """An analyst's SQL over the feed tables: lines and provider ids per delivered file."""
    f = Feeds.from_folder(spark, data_dir)
    return adhoc_sql(spark, {
        "provider_lines": f.provider_lines, "ruca_zips": f.ruca_zips,
        "county_population": f.county_population, "county_spending": f.county_spending,
        "facility_features": f.facility_features,
    }, ADHOC_STATEMENT)


def sql_over_layers_job(spark, data_dir, statement=STATE_SCORECARD, warehouse=None):
    """An analyst's SQL over the stored tables of all layers: by default a scorecard per state.

    Without a ``warehouse`` to read, the layers are refreshed first.
    """
    feeds = Feeds.from_folder(spark, data_dir)
    if warehouse is None:
        warehouse = new_run_folder(spark, "warehouse")
        L.refresh_layers(spark, feeds, warehouse, AS_OF)
    return sql_over_layers(spark, warehouse, statement, state_dim=feeds.state_dim, zip_geo=feeds.zip_geo)


# Trends, metrics and county measures ---------------------------------------------

def nearest_facility_job(spark, data_dir):
    """Closest facility and its distance for every ZIP with coordinates."""
    c = _Context(spark, data_dir)
    return nearest_facility(c.feeds.zip_geo, c.staged.facilities)


def spending_trend_job(spark, data_dir):
    """Per state and fiscal year: total spending, change and percent change."""
    return metrics.spending_trend(_Context(spark, data_dir).staged.spending)


def access_trend_job(spark, data_dir):
    """Per state, class and data year: distinct providers and the yearly change."""
    c = _Context(spark, data_dir)
    return metrics.access_trend(c.staged.utilization, c.staged.ruca)


def service_diversity_job(spark, data_dir):
    """Distinct procedures per base-10 logarithm of (services + 1), per row."""
    return metrics.service_diversity(_Context(spark, data_dir).marts.provider)


def network_efficiency_job(spark, data_dir):
    """Beneficiaries per provider per class, banded by supply."""
    return metrics.network_efficiency(_Context(spark, data_dir).marts.provider)


def service_cost_concentration_job(spark, data_dir):
    """Allowed cost per procedure code, its share and the running share."""
    return metrics.service_cost_concentration(_Context(spark, data_dir).staged.utilization)


def approx_providers_by_state_job(spark, data_dir):
    """Lines and approximate distinct providers per state."""
    return metrics.approx_providers_by_state(_Context(spark, data_dir).staged.utilization)


def _county_profile(c: _Context) -> DataFrame:
    s = c.staged
    return metrics.county_profile(s.population, s.facilities, s.utilization, s.ruca, s.spending_coded,
                                  c.feeds.zip_geo)


def county_profile_job(spark, data_dir):
    """One row per county joining every feed."""
    return _county_profile(_Context(spark, data_dir))


def spending_by_rurality_job(spark, data_dir):
    """Spending per head by each county's dominant rurality class."""
    return metrics.spending_by_rurality(_county_profile(_Context(spark, data_dir)))


def access_score_job(spark, data_dir):
    """County access score from provider supply and closeness to a facility."""
    c = _Context(spark, data_dir)
    nearest = nearest_facility(c.feeds.zip_geo, c.staged.facilities)
    return metrics.access_score(c.marts.county, c.staged.utilization, c.feeds.zip_geo, nearest)


def spending_forecast_job(spark, data_dir):
    """Forecast of each state's yearly spending three years ahead."""
    return metrics.spending_forecast(_Context(spark, data_dir).staged.spending)


def far_from_care_zips_job(spark, data_dir):
    """Non-metropolitan ZIPs more than 50 miles from the nearest facility."""
    c = _Context(spark, data_dir)
    nearest = nearest_facility(c.feeds.zip_geo, c.staged.facilities)
    return access.far_from_care_zips(c.marts.zip, nearest)


def _located_zips(c: _Context) -> DataFrame:
    return coverage.located_zips(c.feeds.zip_geo, c.staged.utilization)


def facility_service_areas_job(spark, data_dir):
    """ZIPs and beneficiaries within 50 miles of each facility, and the overlap with others."""
    c = _Context(spark, data_dir)
    return coverage.facility_service_areas(c.staged.facilities, _located_zips(c))


def plan_new_facilities_job(spark, data_dir):
    """The next 20 facility sites, each bringing the most beneficiaries into reach."""
    c = _Context(spark, data_dir)
    return coverage.plan_new_facilities(c.staged.facilities, _located_zips(c))


def predict_access_gaps_job(spark, data_dir, warehouse=None):
    """Expected providers of every rural ZIP; the test error is written beside the predictions."""
    c = _Context(spark, data_dir)
    counts, years = prediction.rural_provider_counts(c.staged.utilization, c.staged.ruca)
    folder = f"{warehouse or new_run_folder(spark, 'warehouse')}/analytics"
    predicted = replace_table(
        prediction.predict_access_gaps(replace_table(counts, f"{folder}/rural_provider_counts"), years),
        f"{folder}/predicted_access_gaps")
    errors = replace_table(prediction.prediction_errors(predicted), f"{folder}/access_gap_errors").first()
    logging.getLogger(__name__).info(
        "%s ZIPs: squared error %s, repeating the year before %s", *errors)
    return predicted.select("zip_code", "year", "actual_providers", "predicted_providers", "access_gap")


def maintain_zip_mart_job(spark, data_dir, warehouse=None):
    """Bring the ZIP mart of ``warehouse`` up to date file by file; what each delivery changed."""
    c = _Context(spark, data_dir)
    return maintain_zip_mart(c.feeds.provider_lines, c.staged.ruca,
                             warehouse or new_run_folder(spark, "warehouse"), AS_OF)


def floating_catchment_access_job(spark, data_dir):
    """Providers per 1,000 elderly residents that each ZIP can count on when nearby ZIPs share them."""
    s = (c := _Context(spark, data_dir)).staged
    return catchment.floating_catchment_access(c.feeds.zip_geo, s.population, s.utilization)


def care_desert_regions_job(spark, data_dir, warehouse=None):
    """Connected regions of high-priority ZIPs; the region of every ZIP is written as a table."""
    c = _Context(spark, data_dir)
    regions = replace_table(
        catchment.care_desert_zips(c.marts.zip, c.feeds.zip_geo),
        f"{warehouse or new_run_folder(spark, 'warehouse')}/analytics/care_desert_zips")
    return catchment.care_desert_regions(
        regions, c.staged.utilization, nearest_facility(c.feeds.zip_geo, c.staged.facilities))


def charge_quantiles_job(spark, data_dir, warehouse=None):
    """Charges per procedure for each year and, as year 0, all years, from stored summaries."""
    lines = Feeds.from_folder(spark, data_dir).provider_lines
    current = latest_lines(S.stage_utilization(lines, AS_OF, keep=("landed_at",)))
    summaries = replace_table(
        charges.summarize_charges(current),
        f"{warehouse or new_run_folder(spark, 'warehouse')}/analytics/charge_summaries")
    return charges.charge_quantiles(summaries.unionByName(charges.span_of_years(summaries)))


def delivery_drift_job(spark, data_dir):
    """How far every column of each utilization file lies from the file before it."""
    return delivery_drift(Feeds.from_folder(spark, data_dir).provider_lines)


def restatement_impact_job(spark, data_dir):
    """Per data year, what restated deliveries changed against the first delivery."""
    lines = Feeds.from_folder(spark, data_dir).provider_lines
    return metrics.restatement_impact(S.stage_utilization(lines, AS_OF, keep=("landed_at",)))


def provider_year_changes_job(spark, data_dir):
    """Per provider and data year, services and beneficiaries against the year before."""
    lines = Feeds.from_folder(spark, data_dir).provider_lines
    current = latest_lines(S.stage_utilization(lines, AS_OF, keep=("landed_at",)))
    return metrics.provider_year_changes(current)


def provider_charge_index_job(spark, data_dir):
    """Each provider's charges against the usual charges for the same procedures."""
    lines = Feeds.from_folder(spark, data_dir).provider_lines
    return metrics.provider_charge_index(latest_lines(S.stage_utilization(lines, AS_OF, keep=("landed_at",))))


def build_star_schema_job(spark, data_dir, warehouse=None):
    """Current utilization lines as facts and dimensions below ``warehouse``; keys given before stay."""
    c = _Context(spark, data_dir)
    warehouse = warehouse or new_run_folder(spark, "warehouse")
    staged = S.stage_utilization(c.feeds.provider_lines, AS_OF, keep=("landed_at", "source_file"))
    return build_star_schema(merge_new_deliveries(spark, warehouse, staged), staged, c.staged.ruca,
                             c.staged.population, c.feeds.zip_geo, warehouse)


def infer_specialties_job(spark, data_dir):
    """A specialty for every provider, from the procedures it bills."""
    lines = Feeds.from_folder(spark, data_dir).provider_lines
    return infer_specialties(latest_lines(S.stage_utilization(lines, AS_OF, keep=("landed_at",))))
