"""Stage utilization deliveries continuously as they land.

A Structured Streaming query reads delivered files from a landing path,
applies the same staging projection as the batch job, and appends each
micro-batch to the staging table through Spark's file sink.  The sink keeps
a log of committed batches and the query a checkpoint of consumed files, both
in durable storage, so a stopped query resumes where it left off: no line is
lost and none is written twice, whatever the batch sizes.  Reading the table
back through the sink's log returns only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregap.operators.staging import stage_utilization
from caregap.sources.schemas import PROVIDER_LINES

#: Size of the files that one batch takes.
BATCH_BYTES = 4 << 30


def start_utilization_stream(spark: SparkSession, landing: str, table_path: str,
                             checkpoint: str, as_of=None, files_per_batch: int | None = None,
                             available_now: bool = True):
    """Start the staging stream and return the running query.

    ``landing`` is a path or glob of delivered Parquet files; files are taken
    oldest first, ``files_per_batch`` at a time or, without that, as many as
    ``BATCH_BYTES`` hold, so that one batch keeps a cluster busy however a
    delivery is split into files.  With ``available_now`` the query processes
    everything present and then stops; without it, it keeps polling for new
    deliveries.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    lines = spark.readStream.schema(PROVIDER_LINES).option(*limit).parquet(landing)
    staged = stage_utilization(lines, as_of)
    writer = (
        staged.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start(table_path)


def stage_utilization_stream(spark: SparkSession, landing: str, table_path: str,
                             checkpoint: str, as_of=None, files_per_batch: int | None = None) -> DataFrame:
    """Process every delivery present now, then return the staging table."""
    query = start_utilization_stream(spark, landing, table_path, checkpoint, as_of,
                                     files_per_batch, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(table_path)
