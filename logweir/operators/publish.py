"""Publishing admitted events to the partitioned log, as the consumer reads it.

Events go out in the producers' send batches.  A batch goes to one partition, so
its events keep their order, and positions rise over the whole log.  Events that
the log already holds are skipped, so publishing again appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweir import schemas
from logweir.functions import md5_partition
from logweir.operators.admission import accepted_events, parse_requests, rejected_events
from logweir.operators.batching import MAX_BYTES, assign_batches
from logweir.session import keep
from logweir.sources.stored import path_exists
from logweir.operators.ordinal import with_ordinal

LOG_PARTITIONS = 24
PUBLISHED = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("pos", T.IntegerType())]
    + [f for f in schemas.ENVELOPES.fields if f.name != "batch_id"])
REFUSED = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("pos", T.IntegerType()),
                        T.StructField("reject_reason", T.StringType())])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The log with the request and position behind each envelope."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], PUBLISHED)
    return spark.read.schema(PUBLISHED).parquet(path)


def publish_events(requests: DataFrame, log_path: str, refused_path: str, now) -> None:
    """Append the accepted events of ``requests`` to the log.  Rejected events, and those
    over the size of a send, are written to ``refused_path`` instead, once, with their reason."""
    # Parsing takes most of the time: it is spread over all tasks and done once.
    parsed = keep(parse_requests(requests.repartition("request_id")))
    try:
        _publish(parsed, log_path, refused_path, now)
    finally:
        parsed.unpersist()


def _publish(parsed: DataFrame, log_path: str, refused_path: str, now) -> None:
    spark = parsed.sparkSession
    log = read_published(spark, log_path)
    events = accepted_events(parsed, with_producer=True, parsed=parsed).dropDuplicates(["request_id", "pos"])
    fresh = events.join(log.select("request_id", "pos"), ["request_id", "pos"], "left_anti")
    oversize = F.octet_length("body") > MAX_BYTES
    refused = rejected_events(parsed, parsed).unionByName(
        fresh.where(oversize).select("request_id", "pos", F.lit("oversize").alias("reject_reason"))).distinct()
    if path_exists(spark, refused_path):
        known = spark.read.schema(REFUSED).parquet(refused_path).alias("known")
        refused = refused.alias("new").join(
            known, (F.col("new.request_id") == F.col("known.request_id"))
            & F.col("new.pos").eqNullSafe(F.col("known.pos")), "left_anti")
    refused.write.mode("append").parquet(refused_path)
    # Numbering writes a checkpoint, so the rows are fixed before the log changes.
    sent = with_ordinal(assign_batches(fresh.where(~oversize)),
                        ["tick_start", "producer_id", "batch_no", "event_time", "request_id", "pos"], "_nth")
    last = log.agg(F.max("sequence_number")).first()[0]
    position = F.col("_nth") + F.lit(0 if last is None else last + 1)
    (sent.select("request_id", "pos", "body", md5_partition("correlation_id", LOG_PARTITIONS).cast("int")
                 .alias("partition_id"), F.lit(None).cast("string").alias("partition_key"),
                 position.alias("sequence_number"), position.alias("log_offset"),
                 F.lit(now).cast("timestamp").alias("enqueued_at"), "correlation_id")
     .write.mode("append").parquet(log_path))


def as_envelopes(published: DataFrame) -> DataFrame:
    """The log as the consumer reads it: each send batch is a delivery batch."""
    return (published.withColumn("batch_id", F.xxhash64("correlation_id"))
            .select(*schemas.ENVELOPE_COLUMNS))
