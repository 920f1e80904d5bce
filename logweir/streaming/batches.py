"""Each API instance's events, collected into send batches while requests stream in.

The batch that an instance has open is state of the stream.  It closes with its last
free place, or when its tick is over: because a later event came, or because
nothing came for as long as a tick lasts.  Closed batches are handed on once and never
opened again; an event that comes late for its tick starts a further batch of it.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from logweir.functions import guid_from
from logweir.operators.admission import accepted_events
from logweir.operators.batching import MAX_EVENTS, MAX_WAIT_MS, tick_start
from logweir.session import with_settings
from logweir.streaming import sinks

# Executors get the processor itself and need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPEN = "tick long, batch_no int, request_ids array<long>, positions array<int>"
CLOSED = f"producer_id int, {OPEN}, closed_by string"
BATCHES = T.StructType([
    T.StructField("producer_id", T.IntegerType()), T.StructField("tick_start", T.TimestampType()),
    T.StructField("batch_no", T.IntegerType()), T.StructField("correlation_id", T.StringType()),
    T.StructField("request_ids", T.ArrayType(T.LongType())), T.StructField("positions", T.ArrayType(T.IntegerType())),
    T.StructField("closed_by", T.StringType())])
# How long the number of a tick's next batch is remembered for late events.
LATE_MS = 3_600_000
ROCKSDB = {"spark.sql.streaming.stateStore.providerClass":
           "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


class Batcher(StatefulProcessor):
    """The open batch of one API instance."""

    def __init__(self, max_events: int, max_wait_ms: int):
        self.max_events, self.max_wait_ms = max_events, max_wait_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", OPEN)
        self.next_no = handle.getMapState("next_no", "tick long", "batch_no int", LATE_MS)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(rows)).sort_values(["tick", "event_micros", "request_id", "pos"])
        closed, kept = [], self.open.get() if self.open.exists() else None
        for tick, events in arrived.groupby("tick", sort=True):
            requests, positions = events["request_id"].tolist(), events["pos"].tolist()
            if kept and kept[0] == tick:
                number, requests, positions = kept[1], [*kept[2], *requests], [*kept[3], *positions]
                kept = None
            else:
                if kept and kept[0] < tick:
                    closed.append((*kept, "time"))
                    kept = None
                number = self.next_no.getValue((tick,))[0] if self.next_no.containsKey((tick,)) else 0
            while len(requests) >= self.max_events:
                closed.append((tick, number, requests[:self.max_events], positions[:self.max_events], "size"))
                requests, positions, number = requests[self.max_events:], positions[self.max_events:], number + 1
            self.next_no.updateValue((tick,), (number + bool(requests),))
            if requests and kept:  # late for its tick, while a later one is open
                closed.append((tick, number, requests, positions, "time"))
            elif requests:
                kept = (tick, number, requests, positions)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if kept:
            self.open.update(tuple(kept))
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.max_wait_ms)
        else:
            self.open.clear()
        yield self._rows(key, closed)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        closed = [(*self.open.get(), "time")] if self.open.exists() else []
        self.open.clear()
        yield self._rows(key, closed)

    @staticmethod
    def _rows(key, closed: list[tuple]) -> pd.DataFrame:
        columns = ["producer_id", "tick", "batch_no", "request_ids", "positions", "closed_by"]
        return pd.DataFrame([(key[0], *(list(v) if isinstance(v, (list, tuple)) else v for v in row)) for row in closed],
                            columns=columns)

    def close(self) -> None:
        pass


def _as_batches(rows: DataFrame) -> DataFrame:
    return rows.select(
        "producer_id", F.timestamp_micros("tick").alias("tick_start"), "batch_no",
        guid_from("batch", "producer_id", "tick", "batch_no").alias("correlation_id"), "request_ids", "positions",
        "closed_by")


def start_batch_stream(requests: DataFrame, out: str, checkpoint: str, max_events: int = MAX_EVENTS,
                       max_wait_ms: int = MAX_WAIT_MS) -> StreamingQuery:
    """Collect the accepted events of streamed ``requests``; closed batches go to ``out``.

    The stream runs until it is stopped, because its timers need no input to fire.
    """
    spark = requests.sparkSession
    events = accepted_events(requests, with_producer=True).select(
        "producer_id", "request_id", "pos", F.unix_micros("event_time").alias("event_micros"),
        F.unix_micros(tick_start("event_time", max_wait_ms)).alias("tick"))
    closed = events.groupBy("producer_id").transformWithStateInPandas(
        Batcher(max_events, max_wait_ms), CLOSED, "Append", "ProcessingTime")
    key = sinks.stream_key(spark, checkpoint)

    def each(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_epoch(batch, out, key, epoch_id)

    with with_settings(spark, ROCKSDB):  # the query keeps them
        return (_as_batches(closed).writeStream.outputMode("append").foreachBatch(each)
                .option("checkpointLocation", checkpoint).trigger(processingTime="1 second").start())


def stop_when_idle(query: StreamingQuery) -> None:
    """Stop ``query`` after a micro-batch without input.  The first doesn't count: after a
    restart it may repeat one from before."""
    try:
        while query.isActive and all(p["numInputRows"] for p in query.recentProgress[1:]):
            time.sleep(0.2)
    finally:
        query.stop()
    if query.exception():
        raise query.exception()


def read_batches(spark: SparkSession, out: str, checkpoint: str, ended: bool = False) -> DataFrame:
    """The closed batches.  Once the input has ``ended``, those still open count as closed, too."""
    closed = sinks.read_epochs(spark, out, BATCHES)
    if not ended:
        return closed
    kept = spark.read.format("statestore").option("stateVarName", "open").load(checkpoint)
    return closed.unionByName(_as_batches(
        kept.select(F.col("key.producer_id").alias("producer_id"), "value.*", F.lit("time").alias("closed_by"))))
