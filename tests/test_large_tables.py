"""Steps that must stay cheap on large tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrameWriter, functions as F

from caregap.operators import components
from caregap.operators.quality import split_lines
from caregap.operators.staging import stage_utilization
from caregap.sources.feeds import Feeds
from caregap.sources.writers import OPEN_FOLDERS, replace_table
from caregap.streaming.utilization import stage_utilization_stream


def test_components_broadcast_no_links(spark, monkeypatch):
    plans, write = [], components.replace_table

    def kept(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path)

    monkeypatch.setattr(components, "replace_table", kept)
    links = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert components.connected_components(links).where("component = 0").count() == 51
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)


def test_only_repeated_lines_are_grouped_whole(spark, sf0001):
    f = Feeds.from_folder(spark, sf0001)
    plan = split_lines(f.provider_lines, f.zip_geo, f.state_dim)._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan[plan.index("Aggregate [Rndrng_NPI"):]
    assert "Join LeftSemi" in grouped


def test_one_batch_takes_many_small_files(spark, sf0001):
    root = tempfile.mkdtemp(prefix="caregap-stream-")
    lines = Feeds.from_folder(spark, sf0001).provider_lines
    lines.repartition(5).write.parquet(f"{root}/landing")
    staged = stage_utilization_stream(spark, f"{root}/landing/*.parquet", f"{root}/table", f"{root}/checkpoint")
    assert staged.count() == stage_utilization(lines).count()
    assert [name for name in os.listdir(f"{root}/checkpoint/commits") if name.isdigit()] == ["0"]


def test_rows_are_not_sorted_by_folder(spark, monkeypatch):
    limits, write = [], DataFrameWriter.parquet

    def noted(self, *args, **options):
        limits.append(int(spark.conf.get(OPEN_FOLDERS, "0")))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    # More folders than files that are kept open.
    rows = spark.range(2000).select("id", (F.col("id") % 40).cast("int").alias("year"))
    path = os.path.join(tempfile.mkdtemp(prefix="caregap-folders-"), "table")
    assert sorted(replace_table(rows, path, ("year",)).collect()) == sorted(rows.collect())
    assert limits == [16] and int(spark.conf.get(OPEN_FOLDERS, "0")) == 0
