"""Explicit schemas of every table the jobs read or write.  Nothing is inferred."""

from pyspark.sql import types as T

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("producer_id", T.IntegerType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ENVELOPES = T.StructType([
    T.StructField("body", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("correlation_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

EVENT_LOGS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("event_key", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("sequence_number", T.LongType()),
])

LEGACY_LOGS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

SAMPLES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("event_count", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
])

RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("planned_seconds", T.IntegerType()),
    T.StructField("sources", T.ArrayType(T.StringType())),
    T.StructField("api_instances", T.IntegerType()),
    T.StructField("consumer_instances", T.IntegerType()),
    T.StructField("note", T.StringType()),
])

DELIVERIES = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("consumer_id", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

TABLES = {
    "requests": REQUESTS,
    "envelopes": ENVELOPES,
    "deliveries": DELIVERIES,
    "event_logs": EVENT_LOGS,
    "legacy_logs": LEGACY_LOGS,
    "samples": SAMPLES,
    "runs": RUNS,
}

# Column order of the stored table, used by every job that writes it.
STORED_COLUMNS = [f.name for f in EVENT_LOGS.fields]
ENVELOPE_COLUMNS = [f.name for f in ENVELOPES.fields]

# Length limits of the stored table, in UTF-16 code units.
KEY_MAX = 256
SOURCE_MAX = 100
LEVEL_MAX = 50
PARTITION_KEY_MAX = 100
