"""Admission plans: requests to encoded events, rejects, statuses, batches.

The writing plans land their output under a fresh folder of the session's
checkpoint root: the encoded events appended to the log, and the reject
table.  Batch limits are the producer's: 500 events, 100 ms ticks, 1 MB sends.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logweir.operators import admission as A
from logweir.operators import batching as B
from logweir.operators import publish as U
from logweir.plans.common import landed
from logweir.session import work_dir

ACCEPTED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("event_id", T.StringType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("source", T.StringType()), T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()), T.StructField("partition_key", T.StringType()),
    T.StructField("body", T.StringType())])
REJECT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("reject_reason", T.StringType())])


def run_admission(requests: DataFrame, log_path: str, rejects_path: str) -> None:
    """Append accepted, encoded events to the log folder and write the reject
    table, both from one parse of the requests."""
    parsed = A.parse_requests(requests).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        A.accepted_events(requests, parsed=parsed).write.mode("append").parquet(log_path)
        A.rejected_events(requests, parsed=parsed).write.mode("append").parquet(rejects_path)
    finally:
        parsed.unpersist()


def admission_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admit every landed request; return the events appended to the log."""
    root = work_dir(spark, "admission", fresh=True)
    run_admission(landed(spark, base_dir, "requests"), f"{root}/log", f"{root}/rejects")
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(f"{root}/log")


def admission_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the reject table of every landed request; return it."""
    root = work_dir(spark, "rejects", fresh=True)
    A.rejected_events(landed(spark, base_dir, "requests")).write.parquet(root)
    return spark.read.schema(REJECT_SCHEMA).parquet(root)


def request_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """HTTP status and accepted count per landed request."""
    return A.request_outcomes(landed(spark, base_dir, "requests"))


def dropped_valid_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events lost behind an invalid one of their request, to be sent again."""
    return A.dropped_valid_events(landed(spark, base_dir, "requests"))


def publish_to_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every admitted event to the log as an envelope; return the log."""
    root = work_dir(spark, "publish", fresh=True)
    U.publish_events(landed(spark, base_dir, "requests"), f"{root}/log", f"{root}/refused",
                     dt.datetime.now(dt.timezone.utc))
    return U.read_published(spark, f"{root}/log")


def _batched(spark: SparkSession, base_dir: str) -> DataFrame:
    events = A.accepted_events(landed(spark, base_dir, "requests"), with_producer=True)
    return B.assign_batches(events, max_events=B.MAX_EVENTS, max_wait_ms=B.MAX_WAIT_MS)


def assign_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send batches of each producer's accepted events (500 events or 100 ms)."""
    return _batched(spark, base_dir).select("request_id", "pos", "producer_id", "tick_start",
                                            "batch_no", "correlation_id")


def pack_by_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered sends of each batch under 1 MB, with oversize events flagged."""
    return B.pack_by_bytes(_batched(spark, base_dir), max_bytes=B.MAX_BYTES)


def publish_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer batch: events written and failed, and sends used."""
    return B.publish_outcomes(B.pack_by_bytes(_batched(spark, base_dir), max_bytes=B.MAX_BYTES))
