"""Sources for raw input as it lands: request bodies as files, log records from Kafka.

Landed requests: one file per HTTP request, holding the raw body, under
``<root>/producer_id=<n>/endpoint=<single|batch>/<request_id>.json``.  The
file's modification time is the arrival time.  Read in batch or as a stream,
they have the ``requests`` table's columns, so admission runs on them as on
the table.

Kafka: the Kafka source's columns map onto the envelope columns: the value
is the body, the record key the partition key, the Kafka partition and offset
the log position, the record timestamp the enqueue time, and a
``correlation_id`` header the producer batch.  The delivery batch is the
micro-batch that read the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweir import schemas

LANDED_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("producer_id", T.IntegerType()),
    T.StructField("endpoint", T.StringType()),
])


def _requests_of(files: DataFrame) -> DataFrame:
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(\d+)", 1)
    return files.select(
        F.when(name != "", name.cast("long")).alias("request_id"),
        "producer_id", "endpoint",
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"))


def read_landed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Landed request files as rows of the ``requests`` table."""
    files = (spark.read.schema(LANDED_SCHEMA).option("wholetext", True)
             .option("basePath", root).text(root))
    return _requests_of(files)


def read_landed_request_stream(spark: SparkSession, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed request files as a stream; a micro-batch takes whole files."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _requests_of(reader.text(root))


def _header(name: str) -> Column:
    matches = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.get(matches, 0)["value"].cast("string")


def envelopes_from_kafka(records: DataFrame, batch_id: Column | int | None = None) -> DataFrame:
    """Kafka records (``key``, ``value``, ``partition``, ``offset``,
    ``timestamp``, optional ``headers``) as envelopes.  ``batch_id`` names the
    delivery batch (in ``foreachBatch``, the micro-batch id)."""
    if batch_id is None:
        batch = F.lit(None).cast("long")
    elif isinstance(batch_id, int):
        batch = F.lit(batch_id).cast("long")
    else:
        batch = batch_id.cast("long")
    correlation = _header("correlation_id") if "headers" in records.columns else \
        F.lit(None).cast("string")
    out = records.select(
        F.col("value").cast("string").alias("body"),
        F.col("partition").cast("int").alias("partition_id"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("offset").cast("long").alias("sequence_number"),
        F.col("offset").cast("long").alias("log_offset"),
        F.col("timestamp").cast("timestamp").alias("enqueued_at"),
        correlation.alias("correlation_id"),
        batch.alias("batch_id"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ENVELOPES.fields])
