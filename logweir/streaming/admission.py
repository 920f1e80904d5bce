"""Admission as a stream: landed requests to the log, continuously.

Requests are read as a file stream; a micro-batch closes on time (a
processing-time trigger) or size (``maxFilesPerTrigger``).  Each micro-batch
appends its accepted, encoded events to the log and its rejects to the reject
table, each in an epoch folder written in overwrite mode; events whose
(request, position) the log already holds are skipped, so a restart from the
checkpoint or a full replay never appends an event twice.  Event ids are
digests of (request, position), identical on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir import schemas
from logweir.operators import admission as A
from logweir.streaming import sinks


def land_requests(requests: DataFrame, path: str) -> None:
    """Land requests as files, spread evenly however few API instances received them."""
    sinks.land(requests, path, "request_id")


def read_request_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def admit_micro_batch(batch: DataFrame, epoch_id: int, key: str, log_root: str,
                      rejects_root: str, accepted_schema, reject_schema) -> None:
    spark = batch.sparkSession
    # The source is scanned once: every later read uses the persisted rows.
    parsed = A.parse_requests(batch).persist()
    if parsed.isEmpty():
        parsed.unpersist()
        return
    logged = sinks.read_epochs(spark, log_root, accepted_schema, exclude=(key, epoch_id))
    fresh = A.accepted_events(batch, parsed=parsed).join(logged.select("request_id", "pos"),
                                          ["request_id", "pos"], "left_anti")
    sinks.write_epoch(fresh, log_root, key, epoch_id)
    seen = sinks.read_epochs(spark, rejects_root, reject_schema, exclude=(key, epoch_id))
    rejects = A.rejected_events(batch, parsed=parsed).join(
        seen.select("request_id").distinct(), "request_id", "left_anti")
    sinks.write_epoch(rejects, rejects_root, key, epoch_id)
    parsed.unpersist()


def start_admission_stream(spark: SparkSession, requests_path: str, log_root: str,
                           rejects_root: str, checkpoint: str, accepted_schema,
                           reject_schema, max_files_per_trigger: int | None = None,
                           available_now: bool = True,
                           processing_time: str = "5 seconds") -> StreamingQuery:
    stream = read_request_stream(spark, requests_path, max_files_per_trigger)
    key = sinks.stream_key(spark, checkpoint)

    def each(batch: DataFrame, epoch_id: int) -> None:
        admit_micro_batch(batch, epoch_id, key, log_root, rejects_root, accepted_schema,
                          reject_schema)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    return writer.start()
