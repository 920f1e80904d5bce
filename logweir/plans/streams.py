"""Streaming plans.  Each lands the given table as files (the stream's source),
runs its stream to the end of the input (``availableNow``), and returns the
stream's final output.  Everything lives under a fresh folder of the
session's checkpoint root."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir import schemas
from logweir.operators import ingest as I
from logweir.operators import publish as U
from logweir.plans.admission import ACCEPTED_SCHEMA, REJECT_SCHEMA
from logweir.plans.common import landed, latest_enqueue_time, table
from logweir.session import work_dir
from logweir.sources import files
from logweir.sources.stored import read_store, run_key
from logweir.sources.tables import table_path
from logweir.streaming import admission as SA
from logweir.streaming import batches as B
from logweir.streaming import ingest as SI
from logweir.streaming import monitor as M
from logweir.streaming import overdue as O
from logweir.streaming import positions, sinks

# Each micro-batch has a fixed cost, so their number doesn't grow with the input.
MICRO_BATCHES = 3
CUTOVER = dt.datetime(2026, 2, 22, tzinfo=dt.timezone.utc)
# When each reader of the log was stopped; None if it wasn't.
STOPS = {"store": None, "monitoring": dt.datetime(2026, 2, 24, tzinfo=dt.timezone.utc),
         "archive": dt.datetime(2026, 2, 21, tzinfo=dt.timezone.utc)}


def admission_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests read as a stream, admitted into the log; returns the log."""
    root = work_dir(spark, "admission-stream", fresh=True)
    SA.land_requests(table(spark, base_dir, "requests"), f"{root}/requests")
    q = SA.start_admission_stream(spark, f"{root}/requests", f"{root}/log", f"{root}/rejects",
                                  f"{root}/checkpoint", ACCEPTED_SCHEMA, REJECT_SCHEMA,
                                  sinks.files_per_trigger(spark, f"{root}/requests", MICRO_BATCHES))
    q.awaitTermination()
    return sinks.read_epochs(spark, f"{root}/log", ACCEPTED_SCHEMA)


def _landed(spark: SparkSession, base_dir: str, root: str) -> str:
    SI.land_log(table(spark, base_dir, "envelopes"), f"{root}/log")
    return f"{root}/log"


def ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log read as a stream into the stored table; returns the appended rows."""
    root = work_dir(spark, "ingest-stream", fresh=True)
    log = _landed(spark, base_dir, root)
    targets = I.IngestTargets.under(root, indexed=True)
    q = SI.start_ingest_stream(spark, log, table(spark, base_dir, "event_logs"), targets,
                               f"{root}/checkpoint", max_files_per_trigger=sinks.files_per_trigger(spark, log, MICRO_BATCHES))
    q.awaitTermination()
    return read_store(spark, targets.store)


def ingest_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ingest stream stopped after an epoch's write, restarted from its
    checkpoint, then replayed with the checkpoint lost; returns the appended rows."""
    root = work_dir(spark, "ingest-restart", fresh=True)
    log = _landed(spark, base_dir, root)
    targets = I.IngestTargets.under(root, indexed=True)
    return SI.restart_drill(spark, log, table(spark, base_dir, "event_logs"), targets, root,
                            max_files_per_trigger=sinks.files_per_trigger(spark, log, MICRO_BATCHES))


def requests_to_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests read as a stream and published to the log, which a second stream
    consumes; returns the stored rows, one for each accepted event."""
    root = work_dir(spark, "requests-to-store", fresh=True)

    def publish(batch, epoch_id):
        U.publish_events(batch, f"{root}/log", f"{root}/refused", dt.datetime.now(dt.timezone.utc))

    # A pattern, because the table may be one file, and streams read folders.
    requests = SA.read_request_stream(spark, table_path(base_dir, "requests*"))
    (requests.writeStream.foreachBatch(publish).option("checkpointLocation", f"{root}/producer")
     .trigger(availableNow=True).start().awaitTermination())
    log = U.as_envelopes(spark.readStream.schema(U.PUBLISHED).parquet(f"{root}/log"))
    targets = I.IngestTargets.under(f"{root}/store", indexed=True)
    SI.start_ingest_stream(spark, log, table(spark, base_dir, "event_logs"), targets,
                           f"{root}/consumer").awaitTermination()
    return read_store(spark, targets.store)


def backfill_then_stream(spark: SparkSession, base_dir: str, cutover: dt.datetime = CUTOVER,
                         overlap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Envelopes before ``cutover`` stored by a batch run, and those after it, with an
    ``overlap``, by a stream into the same table; returns the rows of both."""
    if overlap < dt.timedelta(0):
        raise ValueError("overlap must not be negative: events between the two parts would be lost")
    root = work_dir(spark, "backfill", fresh=True)
    targets = I.IngestTargets.under(root, indexed=True)
    logs = table(spark, base_dir, "event_logs")
    old = landed(spark, base_dir, "envelopes").where(F.col("enqueued_at") < F.lit(cutover))
    I.ingest(old, logs, latest_enqueue_time(spark, base_dir), targets)
    recent = (spark.readStream.schema(schemas.ENVELOPES).parquet(table_path(base_dir, "envelopes*"))
              .where(F.col("enqueued_at") >= F.lit(cutover - overlap)))
    SI.start_ingest_stream(spark, recent, logs, targets, f"{root}/checkpoint").awaitTermination()
    # A stream leaves many small files; the new version has few.
    path = files.write_new_version(read_store(spark, targets.store), f"{root}/compacted")
    return spark.read.schema(schemas.EVENT_LOGS).parquet(path)


def live_send_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests read as a stream and collected into each producer's send batches;
    returns the batches, those still open at the end included."""
    root = work_dir(spark, "send-batches", fresh=True)
    requests = SA.read_request_stream(spark, table_path(base_dir, "requests*"))
    B.stop_when_idle(B.start_batch_stream(requests, f"{root}/batches", f"{root}/checkpoint"))
    return B.read_batches(spark, f"{root}/batches", f"{root}/checkpoint", ended=True).select(
        "producer_id", "tick_start", "batch_no", "correlation_id", F.size("request_ids").cast("long").alias("events"),
        "closed_by")


def live_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes per 10-second enqueue window, maintained on the stream."""
    root = work_dir(spark, "live-throughput", fresh=True)
    log = _landed(spark, base_dir, root)
    view = M.live_throughput(SI.read_log_stream(spark, log), seconds=10, watermark="1 minute")
    M.start_window_sink(view, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return M.read_windows(spark, f"{root}/out", M.THROUGHPUT_SCHEMA, "window_start")


LIVE_THROUGHPUT_SQL = """
SELECT envelopes.enqueued_at - to_microseconds(epoch_us(enqueued_at) % 10000000) AS window_start,
       envelopes.enqueued_at - to_microseconds(epoch_us(enqueued_at) % 10000000)
         + INTERVAL 10 SECOND AS window_end,
       count(*) AS events, count(*) / 10.0::DOUBLE AS events_per_sec
FROM envelopes GROUP BY 1, 2
"""


def live_poison_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute poison counts and share, maintained on the stream."""
    root = work_dir(spark, "live-poison", fresh=True)
    log = _landed(spark, base_dir, root)
    view = M.live_poison_rate(SI.read_log_stream(spark, log), watermark="1 minute")
    M.start_window_sink(view, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return M.read_windows(spark, f"{root}/out", M.POISON_SCHEMA, "minute")


def overdue_messages(spark: SparkSession, base_dir: str, limit: dt.timedelta = O.LIMIT) -> DataFrame:
    """Messages that were stored later than ``limit`` after they were enqueued, or not
    at all, found while log and store are read as streams."""
    root = work_dir(spark, "overdue", fresh=True)
    log = spark.readStream.schema(schemas.ENVELOPES).parquet(table_path(base_dir, "envelopes*"))
    stored = spark.readStream.schema(schemas.EVENT_LOGS).parquet(table_path(base_dir, "event_logs*"))
    O.start_overdue_watch(log, stored, f"{root}/out", f"{root}/checkpoint", limit).awaitTermination()
    return O.read_overdue(spark, f"{root}/out")


def reader_positions(spark: SparkSession, base_dir: str, stops: dict[str, dt.datetime | None] | None = None) -> DataFrame:
    """How far three readers of the log, of which two were stopped, have got in each
    partition, and what still waits for them."""
    root = work_dir(spark, "positions", fresh=True)
    stops = stops or STOPS
    positions.read_until(table(spark, base_dir, "envelopes"), root, stops)
    return positions.reader_positions(spark, root, list(stops))


def fan_out_consumers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three independent readers of one log (store, monitoring, archive), each
    with its own checkpoint; returns what each read and wrote."""
    root = work_dir(spark, "fan-out", fresh=True)
    log = _landed(spark, base_dir, root)
    base = table(spark, base_dir, "event_logs")
    targets = I.IngestTargets.under(f"{root}/store", indexed=True)
    store = SI.start_ingest_stream(spark, log, base, targets, f"{root}/store/checkpoint",
                                   max_files_per_trigger=sinks.files_per_trigger(spark, log, MICRO_BATCHES))
    monitor = M.start_window_sink(M.live_throughput(SI.read_log_stream(spark, log)),
                                  f"{root}/monitor/out", f"{root}/monitor/checkpoint")

    archive_name = sinks.stream_key(spark, f"{root}/archive/checkpoint")

    def archive_batch(batch, epoch_id):
        files.write_archive(batch, f"{root}/archive/out", run_key(archive_name, epoch_id))

    archive = (SI.read_log_stream(spark, log, sinks.files_per_trigger(spark, log, MICRO_BATCHES))
               .writeStream.foreachBatch(archive_batch)
               .option("checkpointLocation", f"{root}/archive/checkpoint")
               .trigger(availableNow=True).start())
    for query in (store, monitor, archive):
        query.awaitTermination()
    # Counts come from what each consumer recorded for every micro-batch.
    runs = I.read_runs(spark, targets.metrics, I.METRICS_SCHEMA)
    windows = M.read_windows(spark, f"{root}/monitor/out", M.THROUGHPUT_SCHEMA, "window_start")
    epochs = spark.read.parquet(f"{root}/monitor/out").select("query", "epoch").distinct()
    archived = files.archived_runs(spark, f"{root}/archive/out")
    return spark.createDataFrame([
        ("store", runs.agg(F.sum("received")).first()[0], runs.select("run").distinct().count(),
         read_store(spark, targets.store).count()),
        ("monitoring", windows.agg(F.sum("events")).first()[0], epochs.count(), windows.count()),
        ("archive", archived.count(), archived.select("run").distinct().count(),
         files.read_archive(spark, f"{root}/archive/out").count()),
    ], "consumer string, rows_read long, batches long, rows_written long")
