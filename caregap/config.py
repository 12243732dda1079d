"""Shared settings: default snapshot date and where written tables live."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Snapshot date stamped as load_date when a caller gives none, so that reruns
# over the same feeds produce identical tables.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)


def as_date(value: _dt.date | str | None) -> _dt.date:
    """Accept a date, an ISO string or None (the default snapshot date)."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses the session's checkpoint folder when one is set, programmatically or
    through ``spark.checkpoint.dir``.  A local session without one uses a folder
    under its warehouse; on a cluster, where that may be one machine's disk, a
    missing setting is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/caregap_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_work_root(spark)}/caregap/{purpose}/{uuid.uuid4().hex}"
