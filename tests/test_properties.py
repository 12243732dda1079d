"""Conservation and partitioning properties of the marts, and stream restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from caregap.plans import layers
from caregap.sources.feeds import Feeds
from caregap.sources.schemas import PROVIDER_LINES
from caregap.streaming.utilization import stage_utilization_stream
from compare import same_rows
from sample_tables import data_root


def _staged(spark, folder="odd"):
    feeds = Feeds.from_folder(spark, os.path.join(data_root(), folder))
    staged = layers.stage_all(feeds, "2025-01-01")
    return feeds, staged, layers.build_marts(staged, feeds.zip_geo, "2025-01-01")


def test_provider_mart_conserves_services(spark):
    _, staged, marts = _staged(spark)
    keys = ["npi", "provider_name", "state", "zip_code"]
    matches = marts.provider.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    single = marts.provider.join(matches.filter("rows = 1"), keys, "left_semi")
    groups = single.select(*keys)
    lines = staged.utilization.join(groups, [staged.utilization[k].eqNullSafe(groups[k]) for k in keys],
                                    "left_semi")
    assert single.agg(F.sum("total_services")).first()[0] == \
        lines.agg(F.sum("service_count")).first()[0]


def test_state_mart_conserves_population(spark):
    _, staged, marts = _staged(spark)
    assert marts.state.agg(F.sum("total_population")).first()[0] == \
        staged.population.agg(F.sum("population_total")).first()[0]


def test_marts_do_not_depend_on_partitioning(spark):
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        _, _, marts = _staged(spark)
        results.append([m.collect() for m in (marts.zip, marts.provider, marts.state, marts.county)])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert all(same_rows(a, b) for a, b in zip(*results))


def test_stream_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="caregap-stream-")
    landing, table, checkpoint = (os.path.join(root, p) for p in ("landing", "table", "checkpoint"))

    # Made-up utilization lines, three per delivery, one delivery twice over.
    def delivery(n, year):
        rows = [(f"10000000{n}{i}", "Lee", "Ann", None, "MD", "F", "I", "1 Main", "Town", "AA",
                 "00501", "H1", "desc", 10.0 + i, 11, 5.0, 4.0, 3.0, f"util_{year}.csv",
                 dt.datetime(year + 1, 5, 20)) for i in range(3)]
        spark.createDataFrame(rows + rows[:1], PROVIDER_LINES).coalesce(1).write.parquet(
            os.path.join(landing, f"d{n}"))

    delivery(1, 2019)
    first = stage_utilization_stream(spark, f"{landing}/*/*.parquet", table, checkpoint)
    assert first.count() == 4
    delivery(2, 2020)
    delivery(3, 2021)
    again = stage_utilization_stream(spark, f"{landing}/*/*.parquet", table, checkpoint)
    assert again.count() == 12
    rerun = stage_utilization_stream(spark, f"{landing}/*/*.parquet", table, checkpoint)
    assert rerun.count() == 12
    assert sorted(r["year"] for r in rerun.select("year").distinct().collect()) == [2019, 2020, 2021]


def test_reports_over_stored_marts_match_planned(spark):
    from caregap.plans import access, network

    feeds, _, planned = _staged(spark, "sf0.01")
    warehouse = tempfile.mkdtemp(prefix="caregap-wh-")
    layers.refresh_layers(spark, feeds, warehouse, "2025-01-01").collect()
    stored = layers.stored_marts(spark, warehouse)
    assert same_rows(access.high_priority_zips(stored.zip).collect(),
                     access.high_priority_zips(planned.zip).collect())
    assert same_rows(network.provider_concentration(stored.provider).collect(),
                     network.provider_concentration(planned.provider).collect())
