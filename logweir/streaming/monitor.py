"""Live views of the log for the monitoring reader.

Windowed counts on enqueue time with a watermark: state for a window is
dropped once the watermark passes it, so memory stays bounded on an endless
stream.  The stream runs in update mode and its sink keeps, per window, the
row of the latest micro-batch: read as one stream the result holds every
window, and a window can only lack rows that arrived after the watermark had
passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logweir.operators import decode as D
from logweir.streaming import sinks

THROUGHPUT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("events", T.LongType()), T.StructField("events_per_sec", T.DoubleType())])
POISON_SCHEMA = T.StructType([
    T.StructField("minute", T.TimestampType()), T.StructField("received", T.LongType()),
    T.StructField("poison", T.LongType()), T.StructField("poison_pct", T.DoubleType())])


def live_throughput(envelopes: DataFrame, seconds: int = 10,
                    watermark: str = "1 minute") -> DataFrame:
    """Envelope rows per window of ``seconds`` on enqueue time (repeats counted)."""
    return (envelopes.withWatermark("enqueued_at", watermark)
            .groupBy(F.window("enqueued_at", f"{int(seconds)} seconds"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "events",
                    (F.col("events") / F.lit(float(seconds))).alias("events_per_sec")))


def live_poison_rate(envelopes: DataFrame, now=None, watermark: str = "1 minute") -> DataFrame:
    """Per minute of enqueue time: rows received, poison rows, poison percent."""
    classified = D.classify_envelopes(envelopes, now or "1970-01-01 00:00:00")
    return (classified.withWatermark("enqueued_at", watermark)
            .groupBy(F.window("enqueued_at", "1 minute"))
            .agg(F.count(F.lit(1)).alias("received"),
                 F.count_if(F.col("poison_reason").isNotNull()).alias("poison"))
            .select(F.col("window.start").alias("minute"), "received", "poison",
                    (F.lit(100.0) * F.col("poison") / F.col("received")).alias("poison_pct")))


def start_window_sink(view: DataFrame, root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Run a windowed view in update mode, each epoch to its own folder."""
    key = sinks.stream_key(view.sparkSession, checkpoint)

    def each(batch: DataFrame, epoch_id: int) -> None:
        sinks.write_epoch(batch, root, key, epoch_id)

    writer = (view.writeStream.outputMode("update").foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_windows(spark: SparkSession, root: str, schema, key: str) -> DataFrame:
    return sinks.latest_per_key(spark, root, schema, key)
