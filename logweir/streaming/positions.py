"""How far each independent reader of the log has got.

    <root>/log/<part>/            the log's messages, which readers stream from
    <root>/segments/              for each log file and partition: its messages and their times
    <root>/read/<reader>/         the log files that a reader has finished, by micro-batch
    <root>/checkpoint/<reader>/   the reader's own checkpoint

Readers share the log and nothing else.  Positions come from the two small lists, so
asking for them reads neither the log nor what the readers made of it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logweir.streaming import sinks

MESSAGES = "partition_id int, sequence_number long, enqueued_at timestamp"
_SEGMENTS = "file string, partition_id int, messages long, last_sequence long, first_enqueued timestamp"
_READ = T.StructType([T.StructField("file", T.StringType())])


def messages_of(envelopes: DataFrame) -> DataFrame:
    """Each message once, at its first enqueue time, however often it was delivered."""
    return envelopes.groupBy("partition_id", "sequence_number").agg(F.min("enqueued_at").alias("enqueued_at"))


def append_messages(messages: DataFrame, root: str) -> None:
    """Append ``messages`` to the log, in a new folder, and list the files that they are in."""
    part = f"{root}/log/{uuid.uuid4().hex}"
    messages.select("partition_id", "sequence_number", "enqueued_at").write.parquet(part)
    (messages.sparkSession.read.schema(MESSAGES).parquet(part)
     .groupBy(F.col("_metadata.file_name").alias("file"), "partition_id")
     .agg(F.count(F.lit(1)).alias("messages"), F.max("sequence_number").alias("last_sequence"),
          F.min("enqueued_at").alias("first_enqueued"))
     .write.mode("append").parquet(f"{root}/segments"))


def start_reader(spark: SparkSession, root: str, reader: str, work: Callable[[DataFrame], None] | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start ``reader`` where it stopped last time.  ``work`` gets the messages of each
    micro-batch; the position moves on once it has returned."""
    checkpoint = f"{root}/checkpoint/{reader}"
    name = sinks.stream_key(spark, checkpoint)

    def each(batch: DataFrame, epoch_id: int) -> None:
        if work is not None:
            work(batch.drop("file"))
        sinks.write_epoch(batch.select("file").distinct(), f"{root}/read/{reader}", name, epoch_id)

    log = (spark.readStream.schema(MESSAGES).parquet(f"{root}/log/*")
           .select("*", F.col("_metadata.file_name").alias("file")))
    writer = log.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def reader_positions(spark: SparkSession, root: str, readers: list[str]) -> DataFrame:
    """Per reader and partition: messages read, the last of them, and what still waits."""
    segments = spark.read.schema(_SEGMENTS).parquet(f"{root}/segments")
    read = None
    for reader in readers:
        files = (sinks.read_epochs(spark, f"{root}/read/{reader}", _READ).distinct()
                 .select("file", F.lit(True).alias("done")))
        own = segments.join(files, "file", "left").withColumn("reader", F.lit(reader))
        read = own if read is None else read.unionByName(own)
    done = F.col("done").isNotNull()
    return read.groupBy("reader", "partition_id").agg(
        F.coalesce(F.sum(F.when(done, F.col("messages"))), F.lit(0)).alias("messages_read"),
        F.max(F.when(done, F.col("last_sequence"))).alias("last_sequence"),
        F.coalesce(F.sum(F.when(~done, F.col("messages"))), F.lit(0)).alias("waiting"),
        F.min(F.when(~done, F.col("first_enqueued"))).alias("waiting_since"))


def read_until(envelopes: DataFrame, root: str, stops: dict[str, dt.datetime | None]) -> None:
    """Let the log grow to each time in ``stops`` in turn and run the readers that
    haven't stopped by then; None means that a reader never stops."""
    spark = envelopes.sparkSession
    times = sorted({stop for stop in stops.values() if stop is not None})
    # The stretch of the log, between two stops, that each message belongs to.
    stretch = sum((F.coalesce(F.col("enqueued_at") >= F.lit(t), F.lit(True)).cast("int") for t in times), F.lit(0))
    staged = f"{root}/staged"
    messages_of(envelopes).withColumn("stretch", stretch).write.partitionBy("stretch").parquet(staged)
    for number, until in enumerate([*times, None]):
        append_messages(spark.read.schema(f"{MESSAGES}, stretch int").parquet(staged)
                        .where(F.col("stretch") == number), root)
        going = [reader for reader, stop in stops.items() if stop is None or until is not None and stop >= until]
        for query in [start_reader(spark, root, reader) for reader in going]:
            query.awaitTermination()
