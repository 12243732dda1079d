"""Free SQL typed by an analyst over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregap.plans.layers import LAYERS, table_path

# One row per state: what the warehouse knows about it.
STATE_SCORECARD = """
SELECT s.state_fips, s.state_abbr, s.state_name,
    coalesce(c.counties, 0) AS counties,
    coalesce(m.total_population, 0) AS total_population,
    coalesce(m.va_spending, 0D) AS va_spending,
    coalesce(z.high_priority_zips, 0) AS high_priority_zips,
    coalesce(p.providers, 0) AS providers,
    coalesce(f.facilities, 0) AS facilities,
    coalesce(l.delivered_lines, 0) AS delivered_lines
FROM state_dim s
LEFT JOIN (SELECT state_fips, count(*) AS counties
    FROM analytics.provider_network_summary GROUP BY state_fips) c ON c.state_fips = s.state_fips
LEFT JOIN (SELECT state_name, sum(total_population) AS total_population, sum(va_spending) AS va_spending
    FROM analytics.spending_by_region GROUP BY state_name) m ON m.state_name = s.state_name
LEFT JOIN (SELECT state, count(*) AS high_priority_zips
    FROM analytics.rural_access_gaps WHERE priority_tier = 'High Priority' GROUP BY state) z ON z.state = s.state_abbr
LEFT JOIN (SELECT state, count(DISTINCT npi) AS providers
    FROM analytics.provider_service_patterns GROUP BY state) p ON p.state = s.state_abbr
LEFT JOIN (SELECT state, count(*) AS facilities
    FROM staging.facilities GROUP BY state) f ON f.state = s.state_abbr
LEFT JOIN (SELECT upper(trim(Rndrng_Prvdr_State_Abrvtn)) AS state, count(*) AS delivered_lines
    FROM raw.medicare_providers GROUP BY 1) l ON l.state = s.state_abbr
"""


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register each table as a temporary view under its name and run ``statement``.

    The statement goes through Catalyst like any report, so filters and
    projections in it reach the underlying Parquet scans.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def sql_over_layers(spark: SparkSession, warehouse: str, statement: str, schema_prefix: str = "",
                    **code_tables: DataFrame) -> DataFrame:
    """Run ``statement`` over the stored tables of ``warehouse``, each named ``layer.table``.

    The layers become schemas of the session's catalog holding one view per
    stored table, replaced on each call; ``code_tables`` are temporary views.
    In a catalog that uses these schema names otherwise, a ``schema_prefix``
    keeps them apart: the statement then says ``<prefix>layer.table``.
    """
    for layer, tables in LAYERS.items():
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_prefix}{layer}")
        for name in tables:
            spark.sql(f"CREATE OR REPLACE VIEW {schema_prefix}{layer}.{name} AS "
                      f"SELECT * FROM parquet.`{table_path(warehouse, layer, name)}`")
    return adhoc_sql(spark, code_tables, statement)
