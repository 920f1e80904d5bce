"""The consumer as a stream: decode, quarantine, store once, count.

Each micro-batch is one run of the ingest job, into the same stored table as
batch runs, against every row stored so far:

* the run is named by stream and epoch, and the key check leaves out its own
  rows, so a replayed epoch (a crash after the write but before Spark committed
  the offsets) replaces them;
* a replay without a checkpoint reads everything again under a new stream name
  and appends nothing, because every key is already stored;
* readers of the quarantine and the counts add up a delivery batch's parts
  within its latest stream, so a replay replaces the rows of earlier streams.

Late events are stored: the key check covers every stored row.  With an index of
stored keys it reads only the buckets that the micro-batch needs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir import schemas
from logweir.operators import ingest as I
from logweir.operators import store as S
from logweir.sources.stored import read_store, run_key
from logweir.streaming import sinks


def land_log(envelopes: DataFrame, path: str) -> None:
    """Land delivered envelopes as files that hold whole delivery batches."""
    sinks.land(envelopes, path, "batch_id")


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    since=None) -> DataFrame:
    """The landed log as a stream with an explicit schema.  ``since`` starts at
    an enqueue time (used when no checkpoint exists)."""
    reader = spark.readStream.schema(schemas.ENVELOPES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(path).select(*schemas.ENVELOPE_COLUMNS)
    if since is not None:
        stream = stream.where(F.col("enqueued_at") >= F.lit(since).cast("timestamp"))
    return stream


def ingest_micro_batch(batch: DataFrame, epoch_id: int, query_id: str, base: DataFrame,
                       targets: I.IngestTargets, now=None,
                       high_water: dict | None = None) -> int:
    """Ingest one micro-batch idempotently; returns the rows appended.

    ``high_water`` holds the highest row id stored so far (``{"id": n}``),
    computed once when the stream starts and raised after each epoch, so no
    micro-batch scans the id column.  A restart recomputes it, so a replayed
    epoch numbers its rows above its earlier attempt, whose folder it then
    replaces: ids stay distinct.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    # The source is scanned once: every later read uses the persisted rows.
    classified = I.classified_once(batch, now)
    try:
        if classified.isEmpty():
            return 0
        rows = I.ingest_run(classified, base, now, targets, run_key(query_id, epoch_id),
                            None if high_water is None else high_water["id"])
        top = rows.agg(F.max("row_id"), F.count(F.lit(1))).first()
        if high_water is not None and top[0] is not None:
            high_water["id"] = max(high_water["id"], int(top[0]))
        return int(top[1])
    finally:
        classified.unpersist()


def start_ingest_stream(spark: SparkSession, log: str | DataFrame, base: DataFrame,
                        targets: I.IngestTargets, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        processing_time: str | None = None, since=None,
                        after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the ingest stream over ``log``: the path of a landed log, or any
    streaming DataFrame of envelopes.  ``after_write`` (if given) is called with the
    epoch id after the epoch's writes and before Spark commits it; recovery
    drills use it to stop the stream at that point."""
    stream = (log if isinstance(log, DataFrame)
              else read_log_stream(spark, log, max_files_per_trigger, since))
    key = sinks.stream_key(spark, checkpoint)
    high_water = {"id": S.max_row_id(I.stored_view(spark, base, targets.store))}

    def each(batch: DataFrame, epoch_id: int) -> None:
        ingest_micro_batch(batch, epoch_id, key, base, targets, high_water=high_water)
        if after_write is not None:
            after_write(epoch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


class DrillStop(RuntimeError):
    """Raised inside a micro-batch to stop a stream after its writes."""


def restart_drill(spark: SparkSession, log_path: str, base: DataFrame,
                  targets: I.IngestTargets, work: str, max_files_per_trigger: int = 4,
                  stop_after_epoch: int = 1) -> DataFrame:
    """Recovery drill: stop the stream right after an epoch's writes (before
    its commit), restart it from the checkpoint, then run again with the
    checkpoint lost.  Returns the rows appended over all runs, which must
    equal one uninterrupted run."""
    checkpoint = f"{work}/checkpoint"
    stopped = {"done": False}

    def stop_once(epoch_id: int) -> None:
        if epoch_id == stop_after_epoch and not stopped["done"]:
            stopped["done"] = True
            raise DrillStop(f"stopped after writing epoch {epoch_id}")

    first = start_ingest_stream(spark, log_path, base, targets, checkpoint,
                                max_files_per_trigger, after_write=stop_once)
    try:
        first.awaitTermination()
    except Exception:
        if not stopped["done"]:
            raise
    resumed = start_ingest_stream(spark, log_path, base, targets, checkpoint,
                                  max_files_per_trigger)
    resumed.awaitTermination()
    replay = start_ingest_stream(spark, log_path, base, targets, f"{work}/checkpoint-lost",
                                 max_files_per_trigger)
    replay.awaitTermination()
    return read_store(spark, targets.store)
