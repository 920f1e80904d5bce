"""Producer-side batching: send batches by count and time, sends by bytes.

``assign_batches`` is the deterministic form of the producer's in-memory
batcher: each producer's events are grouped per fixed timer tick (aligned to
the Unix epoch) and split every ``max_events`` in arrival order, losing none.
``pack_by_bytes`` splits each batch, in order, into sends whose total bytes
stay within the cap; an event too large for an empty send is flagged
``oversize`` and skipped.  Packing is sequential within a batch, so it runs
as an ``aggregate`` fold over the batch's sorted sizes; a batch holds at most
``max_events`` events, which bounds the fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions import guid_from
from logweir.operators.ordinal import with_ordinal

MAX_EVENTS = 500
MAX_WAIT_MS = 100
MAX_BYTES = 1_000_000


def tick_start(ts, width_ms: int) -> F.Column:
    """``ts`` floored to a multiple of ``width_ms`` milliseconds since the epoch."""
    width = int(width_ms) * 1000
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def assign_batches(events: DataFrame, max_events: int = MAX_EVENTS,
                   max_wait_ms: int = MAX_WAIT_MS) -> DataFrame:
    """Per accepted event: its producer's tick, batch number within the tick
    (every ``max_events`` in arrival order) and the batch's correlation id.

    An event's position in its (producer, tick) group is its dense rank in
    the global order minus the rank of the group's first event.  The global
    rank comes from range partitioning, so even a tick holding a large share
    of all events is numbered by many tasks, not gathered into one.
    """
    ticked = events.withColumn("tick_start", tick_start("event_time", max_wait_ms))
    numbered = with_ordinal(
        ticked, ["producer_id", "tick_start", "event_time", "request_id", "pos"], "_ord")
    firsts = numbered.groupBy("producer_id", "tick_start").agg(F.min("_ord").alias("_first"))
    numbered = numbered.join(firsts, ["producer_id", "tick_start"]).withColumn(
        "batch_no",
        F.call_function("div", F.col("_ord") - F.col("_first"), F.lit(int(max_events)))
        .cast("int")).drop("_ord", "_first")
    return numbered.withColumn(
        "correlation_id", guid_from("batch", "producer_id", F.unix_micros("tick_start"),
                                    "batch_no"))


def pack_by_bytes(batched: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Per event: its send within the batch (``send_no``, from 0), its UTF-8
    size, and ``oversize`` when it exceeds the cap on its own."""
    cap = F.lit(int(max_bytes)).cast("long")
    sized = batched.select("correlation_id", "event_time", "request_id", "pos",
                           F.octet_length("body").cast("long").alias("size_bytes"))
    per_batch = sized.groupBy("correlation_id").agg(F.array_sort(F.collect_list(
        F.struct("event_time", "request_id", "pos", "size_bytes"))).alias("_items"))
    start = F.struct(F.lit(-1).alias("send"), F.lit(0).cast("long").alias("total"),
                     F.array().cast("array<int>").alias("sends"))

    def step(acc, item):
        size = item["size_bytes"]
        over = size > cap
        fits = (acc["send"] >= 0) & (acc["total"] + size <= cap)
        send = F.when(over, acc["send"]).when(fits, acc["send"]).otherwise(acc["send"] + 1)
        total = F.when(over, acc["total"]).when(fits, acc["total"] + size).otherwise(size)
        label = F.when(over, F.lit(None).cast("int")).otherwise(send)
        return F.struct(send.alias("send"), total.alias("total"),
                        F.concat(acc["sends"], F.array(label)).alias("sends"))

    packed = per_batch.select(
        "correlation_id", "_items",
        F.aggregate("_items", start, step, lambda acc: acc["sends"]).alias("_sends"))
    return (packed.select("correlation_id",
                          F.explode(F.arrays_zip("_items", "_sends")).alias("_z"))
            .select(F.col("_z._items.request_id").alias("request_id"),
                    F.col("_z._items.pos").alias("pos"), "correlation_id",
                    F.col("_z._sends").alias("send_no"),
                    F.col("_z._items.size_bytes").alias("size_bytes"),
                    (F.col("_z._items.size_bytes") > cap).alias("oversize")))


def publish_outcomes(packed: DataFrame) -> DataFrame:
    """Per producer batch: events, sent (not oversize), failed (oversize) and
    the number of sends; only what was sent counts as succeeded."""
    return packed.groupBy("correlation_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.col("oversize")).alias("succeeded"),
        F.count_if(F.col("oversize")).alias("failed"),
        F.count_distinct("send_no").alias("sends"))
